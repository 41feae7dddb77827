"""Removes strings of bytes that already occur earlier in the corpus.

Method: a suffix sort of the candidate passages.  Prefix polynomial hashes tell
whether two ranges are equal, so a binary search finds how far two suffixes agree
and one comparison takes a logarithmic number of steps.  A mergesort on those
comparisons brings equal strings together.  Neighbours taken as equal are compared
byte by byte; after a hash collision the sort runs again with another base.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.arrays import BYTE_VALUES, RangeHash, frugal, runs, spread
from starmart.llm.repeats import Passages, flags_of, with_repeats

WIDTH = 100
GRAM = 36
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0xAF251AF3B0F025B5)


def _agreement(hashes: RangeHash, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """Length of the common prefix of the suffixes at a and b, ``limit`` at most."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), limit)
    for _ in range(limit.bit_length()):
        middle = (low + high + 1) // 2
        equal = hashes.raw(a, a + middle) == hashes.raw(b, b + middle)
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    return low


def _sort(data: np.ndarray, hashes: RangeHash, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes by their first ``width`` bytes, then by index, and
    the first place of each one's run of equal first bytes.

    Runs of equal leading bytes come from a plain sort; a mergesort orders each.
    Two blocks that are in order already stay as they are, so long runs of one
    byte take few steps.
    """

    def precedes(one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether suffix one comes before suffix two, by index if equal."""
        a, b = starts[one], starts[two]
        same = _agreement(hashes, a, b, width)
        end = np.minimum(same, width - 1)
        return np.where(same == width, one < two, data[a + end] < data[b + end])

    lead = min(8, width)
    key = np.zeros(len(starts), np.uint64)
    for i in range(lead):
        key = (key << np.uint64(8)) | data[starts + i]
    order = np.argsort(key, kind="stable")
    new = np.concatenate(([True], key[order][1:] != key[order][:-1]))
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    tail = np.append(np.flatnonzero(new), len(order))[np.cumsum(new)]
    block = 1
    while True:
        at = np.flatnonzero(tail - head > block)
        if not len(at):
            return order, head
        first = at[(at - head[at]) % (2 * block) == 0]
        first = first[first + block < tail[first]]
        first = first[~precedes(order[first + block - 1], order[first + block])]
        at = spread(first, np.minimum(2 * block, tail[first] - first))
        own = (at - head[at]) // block
        low = np.minimum(head[at] + (own ^ 1) * block, tail[at])
        high, first = np.minimum(low + block, tail[at]), low.copy()
        me = order[at]
        for _ in range(block.bit_length()):
            open_ = np.flatnonzero(low < high)
            middle = (low[open_] + high[open_]) // 2
            before = precedes(order[middle], me[open_])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        order[head[at] + (own & ~1) * block + (at - head[at]) % block + low - first] = me
        block *= 2


def repeated_suffixes(p: Passages, width: int) -> np.ndarray:
    """Flags of the windows whose bytes also start earlier."""
    begins = np.cumsum(p.size) - p.size
    starts = np.repeat(begins - (np.cumsum(p.count) - p.count), p.count) + np.arange(int(p.count.sum()))
    for base in BASES:
        hashes = RangeHash(BYTE_VALUES[p.data], base)
        order, head = _sort(p.data, hashes, starts, width)
        a, b = starts[order[:-1]], starts[order[1:]]
        equal = np.flatnonzero((head[1:] == head[:-1]) & (hashes.raw(a, a + width) == hashes.raw(b, b + width)))
        if all(np.array_equal(p.data[a[equal] + i], p.data[b[equal] + i]) for i in range(width)):
            flags = np.zeros(len(starts), bool)
            flags[order[equal + 1]] = True
            return flags
    raise RuntimeError("hashes of different strings collide under every base")


def remove_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each text's UTF-8 bytes without
    those of any ``width``-byte string that also starts earlier, in a document of
    smaller id or before it in the same one.

    ``kept`` is binary, since a cut may split a character.  ``n_spans`` counts
    maximal removed runs.  Ids are integers, unique but for exact copies of a row,
    which give equal results.  A null text is empty; a document without an id
    stays whole and removes nothing.
    """

    @frugal
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, count, kept = [], [], [], []
            for body, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = (body or "").encode()
                total.append(len(data))
                gone = flags_of(spans, len(data)) if spans else np.zeros(0, bool)
                removed.append(int(gone.sum()))
                count.append(len(runs(gone)[0]))
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes() if spans else data)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in (total, removed, count)), pa.array(kept, pa.binary())],
                                             [doc_id, "n_bytes", "n_removed", "n_spans", "kept"])

    return with_repeats(docs, doc_id, text, width, min(GRAM, width), False, True, repeated_suffixes) \
        .mapInArrow(cut, f"`{doc_id}` bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
