"""Copies of benchmark items in training texts, edited ones included.

Every run of SEED words of an item is a seed.  One pass over the texts finds the
passages around any seed, and each passage meets all items that it shares a seed
with.  A word-level Smith-Waterman alignment then scores each pair as a share of
the item; only pairs whose common words are too few for ``min_score`` skip it.
In scripts written without spaces each character counts as a word.

Items are a query set: they are broadcast in blocks of ``block_words`` words, one
pass over the texts per block, so a benchmark of any size fits in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starmart.llm.arrays import RangeHash, Words, chunks, frugal, window_starts

SEED = 3
FILTER_BITS = 22
ALIGN_CELLS = 1 << 20

#: Words are runs of ASCII letters and digits and of anything beyond ASCII.
SEPARATOR = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def _lower(column: pa.Array) -> pa.Array:
    """Texts in lower case, with spaces around each character of an unspaced script."""
    return pc.replace_substring_regex(pc.utf8_lower(column.cast(pa.large_string())), UNSPACED, r" \1 ")


def _seeds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, their bounds per text, and the starts and hashes of all seeds."""
    words = Words(data, offsets, SEPARATOR)
    hashes = words.hashes(data)
    starts = window_starts(words.bounds, SEED)
    return hashes.astype(np.uint32), words.bounds, starts, RangeHash(hashes).windows(SEED)[starts]


def align(passages: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Best local alignment scores of row pairs: match 1, mismatch and gap -1.

    Rows are padded with -1 (passages) and -2 (items).
    """
    at = np.arange(passages.shape[1], dtype=np.int32)
    row = np.zeros(passages.shape, np.int32)
    best = np.zeros(len(passages), np.int32)
    for word in items.T:
        diagonal = np.where(passages == word[:, None], 1, -1).astype(np.int32)
        diagonal[:, 1:] += row[:, :-1]
        row = np.maximum(np.maximum(diagonal, row - 1), 0)
        row = np.maximum.accumulate(row + at, axis=1) - at  # gaps in the passage
        best = np.maximum(best, row.max(axis=1))
    return best


def most(passage: np.ndarray, items: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Upper bounds of the scores that ``align`` gives the passage with each item.

    An item's word scores 1 at most, and -1 inside an alignment if the passage
    lacks it, so no score exceeds the best sum over a run of the item's words.
    ``items`` holds the words of all items, one after the other; none is empty.
    """
    total = np.cumsum(np.where(np.isin(items, passage), 1, -1))
    before = np.concatenate(([0], total[:-1]))
    # Each item's sums are set below those of the items before it.
    drop = np.repeat(np.arange(len(lengths)) * (2 * len(items) + 1), lengths)
    least = np.minimum.accumulate(before - drop) + drop
    return np.maximum.reduceat(total - least, np.cumsum(lengths) - lengths)


def _padded(rows: list[np.ndarray], fill: int) -> np.ndarray:
    out = np.full((len(rows), max(map(len, rows))), fill, np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def _passages(docs: DataFrame, doc_id: str, text: str, seeds: np.ndarray, margin: int) -> DataFrame:
    """(id, seeds, words): runs of words around seed hits, ``margin`` words beyond them."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(np.sort(seeds))
    id_type = docs.schema[doc_id].dataType.simpleString()

    @frugal
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        mask = np.uint64((1 << FILTER_BITS) - 1)
        likely = np.zeros(1 << FILTER_BITS, bool)
        likely[known & mask] = True
        for batch in batches:
            rows, found_seeds, found_words = [], [], []
            for first, _, data, offsets in chunks(_lower(batch.column(1))):
                words, bounds, starts, hashes = _seeds(data, offsets)
                maybe = np.flatnonzero(likely[hashes & mask])
                near = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
                hits = maybe[known[near] == hashes[maybe]]
                if not len(hits):
                    continue
                at, text_of = starts[hits], np.searchsorted(bounds, starts[hits], "right") - 1
                new = np.concatenate(([True], (np.diff(at) > 2 * margin) | (np.diff(text_of) > 0), [True]))
                edges = np.flatnonzero(new)
                for a, b in zip(edges[:-1], edges[1:]):
                    t = text_of[a]
                    rows.append(first + t)
                    found_seeds.append(hashes[hits[a:b]].tobytes())
                    found_words.append(words[max(bounds[t], at[a] - margin):min(bounds[t + 1], at[b - 1] + SEED + margin)].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(found_seeds, pa.binary()),
                                              pa.array(found_words, pa.binary())], ["id", "seeds", "words"])

    return docs.select(doc_id, text).mapInArrow(run, f"id {id_type}, seeds binary, words binary")


def find_contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", min_score: float = 0.5, block_words: int = 1_000_000) -> DataFrame:
    """(doc_id, item_id, score) for each document that holds a copy of an item.

    ``score`` is the best alignment score over the item's length; 1 is a full
    copy.  A copy has at least one run of SEED words in common with its item, so
    items of fewer words match nothing.  Null and empty texts hold nothing.
    Repeated rows count once.
    """
    spark = docs.sparkSession
    total = items.agg(F.sum(F.length(item_text))).first()[0] or 0
    blocks = 1 + total // (5 * block_words)
    types = docs.schema[doc_id].dataType.simpleString(), items.schema[item_id].dataType.simpleString()
    results = []
    for block in range(blocks):
        rows = items.where(F.col(item_text).isNotNull() & (F.pmod(F.xxhash64(item_text), F.lit(blocks)) == block)) \
            .select(item_id, item_text).distinct().collect()
        column = _lower(pa.array([r[1] for r in rows], pa.string()))
        words: list[np.ndarray] = []
        seeds: list[np.ndarray] = []
        for _, _, data, offsets in chunks(column):
            hashes, bounds, starts, found = _seeds(data, offsets)
            of_text = np.searchsorted(starts, bounds)
            words += [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            seeds += [np.unique(found[a:b]).view(np.int64) for a, b in zip(of_text[:-1], of_text[1:])]
        every = np.unique(np.concatenate([np.zeros(0, np.int64), *seeds]))
        if not len(every):
            continue
        # A copy has at most (1 - min_score) times the item's length in added words.
        margin = math.ceil((2 - min_score) * max(map(len, words)))
        passages = _passages(docs, doc_id, text, every.view(np.uint64), margin)
        items_of: dict[int, list[int]] = {}
        for i, own in enumerate(seeds):
            for seed in own.tolist():
                items_of.setdefault(seed, []).append(i)
        results.append(_score(passages, types, to_arrow_type(items.schema[item_id].dataType), spark.sparkContext.broadcast(([r[0] for r in rows], words, items_of)), min_score))
    if not results:
        return spark.createDataFrame([], f"`{doc_id}` {types[0]}, `{item_id}` {types[1]}, score double")
    union = results[0]
    for more in results[1:]:
        union = union.unionByName(more)
    return union.groupBy("id", "item").agg(F.max("score").alias("score")) \
        .select(F.col("id").alias(doc_id), F.col("item").alias(item_id), "score")


def _score(passages: DataFrame, types: tuple[str, str], item_type: pa.DataType, shared, min_score: float) -> DataFrame:
    @frugal
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, words, items_of = shared.value
        for batch in batches:
            passage = [np.frombuffer(w, np.uint32) for w in batch.column(2).to_pylist()]
            pairs = []
            for row, found in enumerate(batch.column(1).to_pylist()):
                near = list({i for s in set(np.frombuffer(found, np.int64).tolist()) for i in items_of[s]})
                lengths = np.array([len(words[i]) for i in near])
                able = most(passage[row], np.concatenate([words[i] for i in near]), lengths) >= min_score * lengths
                pairs += [(row, item) for item, ok in zip(near, able.tolist()) if ok]
            pairs.sort(key=lambda p: (len(passage[p[0]]), len(words[p[1]])))
            out = []
            while pairs:
                part = max(1, ALIGN_CELLS // max(1, len(passage[pairs[-1][0]])))
                part, pairs = pairs[-part:], pairs[:-part]
                best = align(_padded([passage[r] for r, _ in part], -1), _padded([words[i] for _, i in part], -2))
                out += [(r, i, s / len(words[i])) for (r, i), s in zip(part, best.tolist()) if s >= min_score * len(words[i])]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array([r for r, _, _ in out], pa.int64())),
                                              pa.array([ids[i] for _, i, _ in out], item_type), pa.array([s for *_, s in out], pa.float64())],
                                             ["id", "item", "score"])

    return passages.mapInArrow(run, f"id {types[0]}, item {types[1]}, score double")
