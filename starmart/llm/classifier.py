"""Quality classifier: logistic regression over hashed word n-grams.

A text becomes a sparse vector: runs of letters and runs of punctuation count as
words, and so do their forms (capitals, length, whether the same word stood just
before), so that layouts of words never seen in training still count.  ``fit``
learns the weights with the follow-the-regularised-leader update on a bounded
sample of labelled texts; ``score`` is a sparse dot product per text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import BYTE_VALUES, SPACE, RangeHash, chunks, frugal, mix

SLOT_BITS = 18
SHARDS = 4
ROUNDS = 6

LETTER, MARK = 1, 2
#: Class of each byte: white space 0, letters, digits and bytes of longer characters 1, other characters 2.
CLASSES = np.full(256, MARK, np.uint8)
CLASSES[[b for b in range(256) if b >= 128 or chr(b).isalnum()]] = LETTER
CLASSES[SPACE] = 0
UPPER = np.zeros(256, bool)
UPPER[ord("A"):ord("Z") + 1] = True
DIGIT = np.zeros(256, bool)
DIGIT[ord("0"):ord("9") + 1] = True


@dataclass
class Model:
    weights: np.ndarray
    bias: float


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots and values of the texts' n-grams, and n + 1 offsets.

    Values of one text have length 1 as a vector; a text without words has none.
    """
    kind = CLASSES[data]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = kind[1:] != kind[:-1]
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    starts, ends = edges[:-1], edges[1:]
    real = kind[starts] > 0 if len(starts) else np.zeros(0, bool)
    starts, ends = starts[real], ends[real]
    text = np.searchsorted(offsets, starts, "right") - 1
    words = RangeHash(BYTE_VALUES[data])(starts, ends)

    def inside(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags[data])))
        return sums[ends] - sums[starts]

    length, capitals = ends - starts, inside(UPPER)
    form = kind[starts].astype(np.int64) + 4 * np.minimum(capitals, 2) + 16 * (capitals == length) + 32 * (inside(DIGIT) > 0) \
        + 64 * np.minimum(length, 15) * (kind[starts] == MARK)
    for back in (1, 2):
        form[back:] += 1024 * back * ((words[back:] == words[:-back]) & (text[back:] == text[:-back]))
    forms = mix(form.astype(np.uint64) + np.uint64(1))
    grams, owner = [], []
    for seed, (items, order) in enumerate(((words, 1), (words, 2), (forms, 1), (forms, 2), (forms, 3))):
        gram = items[:len(items) - order + 1]
        for i in range(1, order):
            gram = mix(gram * np.uint64(3) + items[i:len(items) - order + 1 + i])
        whole = text[order - 1:] == text[:len(gram)]
        grams.append(mix(gram[whole] + np.uint64(seed)) >> np.uint64(64 - SLOT_BITS))
        owner.append(text[:len(gram)][whole])
    key, count = np.unique((np.concatenate(owner) << SLOT_BITS) | np.concatenate(grams).astype(np.int64), return_counts=True)
    of, value = key >> SLOT_BITS, count.astype(float)
    norm = np.sqrt(np.bincount(of, value * value, minlength=len(offsets) - 1))
    return key & ((1 << SLOT_BITS) - 1), value / norm[of], np.searchsorted(of, np.arange(len(offsets)))


class Leader:
    """Follow-the-regularised-leader state: per slot the adjusted gradient sum
    and the sum of squared gradients.  The last slot is the bias."""

    def __init__(self, z: np.ndarray | None = None, n: np.ndarray | None = None, rate: float = 0.5, l1: float = 0.02, l2: float = 0.02):
        self.z = np.zeros((1 << SLOT_BITS) + 1, np.float32) if z is None else z
        self.n = np.zeros((1 << SLOT_BITS) + 1, np.float32) if n is None else n
        self.rate, self.l1, self.l2 = rate, l1, l2

    def weights(self, slots: np.ndarray | slice) -> np.ndarray:
        z = self.z[slots]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((1 + np.sqrt(self.n[slots])) / self.rate + self.l2)

    def learn(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        slots, values = np.append(slots, 1 << SLOT_BITS), np.append(values, 1.0)
        w = self.weights(slots)
        gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
        n = self.n[slots]
        self.z[slots] += gradient - (np.sqrt(n + gradient * gradient) - np.sqrt(n)) / self.rate * w
        self.n[slots] = n + gradient * gradient


def draw(labels: DataFrame, key: str = "doc_id", max_rows: int = 20_000) -> DataFrame:
    """About ``max_rows`` rows, drawn by the hash of ``key``: few enough to broadcast."""
    share = min(1.0, max_rows / max(1, labels.count()))
    return labels.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000)


def fit(labelled: DataFrame, text: str = "text", label: str = "quality", max_rows: int = 20_000) -> Model:
    """Weights from about ``max_rows`` of the labelled texts, drawn by hash.

    Rows without a text or label are left out, and copies of a text with the same
    label count once.  In each round SHARDS tasks learn from their share of the
    sample, starting from the mean of all states of the round before.  Without
    any row every score is one half.
    """
    spark = labelled.sparkSession
    rows = labelled.select(F.col(text).cast("string").alias("text"), F.col(label).cast("int").alias("label")).dropna()
    share = min(1.0, max_rows / max(1, rows.count()))
    key = F.xxhash64("text")
    sample = rows.withColumn("key", key).where(F.pmod("key", F.lit(1_000_000)) < share * 1_000_000).repartition(SHARDS, "key") \
        .groupBy("key", "label").agg(F.first("text").alias("text")).sortWithinPartitions("key", "label").select("text", "label").checkpoint()
    state = Leader()
    for _ in range(ROUNDS):
        shared = spark.sparkContext.broadcast((state.z, state.n))

        @frugal
        def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            leader, seen = Leader(*(x.copy() for x in shared.value)), 0
            for batch in batches:
                labels = batch.column(1).to_numpy()
                for first, end, data, offsets in chunks(batch.column(0)):
                    slots, values, bounds = features(data, offsets)
                    for i in range(end - first):
                        leader.learn(slots[bounds[i]:bounds[i + 1]], values[bounds[i]:bounds[i + 1]], labels[first + i])
                seen += len(labels)
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array([leader.z.tobytes()]), pa.array([leader.n.tobytes()])], ["z", "n"])

        total, z, n = 0, 0, 0
        for row in sample.mapInArrow(learn, "z binary, n binary").toLocalIterator():
            total, z, n = total + 1, z + np.frombuffer(row["z"], np.float32), n + np.frombuffer(row["n"], np.float32)
        shared.unpersist()
        if not total:
            break
        state = Leader(z / np.float32(total), n / np.float32(total))
    weights = state.weights(slice(None))
    return Model(weights[:-1].astype(np.float32), float(weights[-1]))


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``score`` (0 to 1, higher: better quality).

    Every row stays, repeated ones too.  A text that is null or has no words
    scores by the bias alone.  A column named score is replaced.
    """
    docs = docs.drop("score")
    names = docs.columns
    at = names.index(text)
    kept = [f for f in docs.schema.fields if f.name != text]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @frugal
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = []
            for _, _, data, offsets in chunks(batch.column(at)):
                slots, values, bounds = features(data, offsets)
                sums = np.concatenate(([0.0], np.cumsum(model.weights[slots] * values)))[bounds]
                scores.append(1 / (1 + np.exp(-model.bias - np.diff(sums))))
            yield pa.RecordBatch.from_arrays([*(c for i, c in enumerate(batch.columns) if i != at), pa.array(np.concatenate(scores or [[]]), pa.float64())],
                                             [*(f.name for f in kept), "score"])

    return docs.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "score double"]))
