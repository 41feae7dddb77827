"""Language identification: multinomial naive Bayes over hashed character trigrams.

``train`` counts trigrams per language on a bounded sample of labelled texts;
``identify`` broadcasts the log-probability matrix (slots x languages, a few
megabytes at most) and scores every text as the sum of its trigrams' rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import frugal

SLOT_BITS = 16
CHUNK_CHARS = 1 << 20
UNKNOWN = "und"


@dataclass
class Model:
    languages: list[str]
    log_prior: np.ndarray
    log_probability: np.ndarray  # slots x languages


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all trigrams of the lower-cased texts, and n + 1 offsets.

    Each text is set between two spaces, so one letter already has a trigram.
    """
    padded = [f" {t.lower()} " if t else "   " for t in texts]
    chars = np.frombuffer("".join(padded).encode("utf-32-le", "replace"), np.uint32)
    ends = np.cumsum([len(t) for t in padded])
    a, b, c = (chars[i:len(chars) - 2 + i].astype(np.uint32) for i in range(3))
    slots = (a * np.uint32(0x9E3779B1) ^ b * np.uint32(0x85EBCA77) ^ c * np.uint32(0xC2B2AE3D))
    slots = (slots * np.uint32(0x27D4EB2F)) >> np.uint32(32 - SLOT_BITS)
    inside = np.ones(len(slots), bool)
    cut = ends[:-1]
    inside[cut - 2] = inside[cut - 1] = False
    lengths = np.array([len(t) - 2 for t in padded])
    return slots[inside], np.concatenate(([0], np.cumsum(lengths)))


def _portions(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of about CHUNK_CHARS in all; a longer one stands alone."""
    part: list[str] = []
    size = 0
    for t in texts:
        if part and size + len(t) > CHUNK_CHARS:
            yield part
            part, size = [], 0
        part.append(t)
        size += len(t)
    if part:
        yield part


def train(labelled: DataFrame, text: str = "text", language: str = "lang", max_rows: int = 20_000,
          smoothing: float = 0.1, tasks: int = 16) -> Model:
    """Fit on about ``max_rows`` of the labelled rows, drawn by the text's hash.

    Rows without a text or a language are left out.  Each task returns one count
    vector per language, so the driver receives at most tasks x languages x
    2**SLOT_BITS counts.  Without any labelled row the model knows no language.
    """
    rows = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    share = min(1.0, max_rows / max(1, rows.count()))
    sample = rows.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < share * 1_000_000)

    @frugal
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        texts_of: dict[str, int] = {}
        for batch in batches:
            by_language: dict[str, list[str]] = {}
            for label, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_language.setdefault(label, []).append(t)
            for label, texts in by_language.items():
                total = totals.setdefault(label, np.zeros(1 << SLOT_BITS, np.int64))
                texts_of[label] = texts_of.get(label, 0) + len(texts)
                for part in _portions(texts):
                    total += np.bincount(_trigrams(part)[0], minlength=len(total))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.string()), pa.array(list(texts_of.values()), pa.int64()),
             pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["lang", "n", "counts"])

    found: dict[str, tuple[int, np.ndarray]] = {}
    counted = sample.select(F.col(language).cast("string"), F.col(text).cast("string")).coalesce(tasks) \
        .mapInArrow(count, "lang string, n bigint, counts binary")
    for row in counted.toLocalIterator():
        n, total = found.get(row["lang"], (0, 0))
        found[row["lang"]] = (n + row["n"], total + np.frombuffer(row["counts"], np.int64))
    languages = sorted(found)
    if not languages:
        return Model([], np.zeros(0), np.zeros((1 << SLOT_BITS, 0), np.float32))
    counts = np.stack([found[x][1] for x in languages], axis=1) + smoothing
    texts = np.array([found[x][0] for x in languages], float)
    return Model(languages, np.log(texts / texts.sum()), np.log(counts / counts.sum(axis=0)).astype(np.float32))


def classify(texts: list[str | None], model: Model) -> tuple[list[str], np.ndarray]:
    """The likeliest language and its posterior; UNKNOWN and 0 without a letter."""
    names: list[str] = []
    scores: list[float] = []
    for part in _portions([t or "" for t in texts]):
        letters = [any(map(str.isalpha, t)) for t in part]
        if not model.languages:
            names += [UNKNOWN] * len(part)
            scores += [0.0] * len(part)
            continue
        slots, offsets = _trigrams(part)
        sums = np.add.reduceat(model.log_probability[slots], offsets[:-1], axis=0, dtype=np.float64) + model.log_prior
        best = sums.argmax(axis=1)
        posterior = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        names += [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)]
        scores += np.where(letters, posterior, 0.0).tolist()
    return names, np.array(scores, float)


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Adds lang_pred and score (0 to 1) to ``docs``, replacing columns so named.

    A null text, or one without any letter, is UNKNOWN with score 0.
    """
    docs = docs.drop("lang_pred", "score")
    names, at = docs.columns, docs.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @frugal
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = classify(batch.column(at).to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                             [*names, "lang_pred", "score"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields),
                        "lang_pred string", "score double"])
    return docs.mapInArrow(run, schema)
