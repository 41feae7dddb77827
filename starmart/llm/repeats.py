"""Finds every string of a given length that occurs in more than one place.

The shared frame of the two exact substring operators, which differ in their
unit (words or bytes) and in how they compare candidate passages:

1. Each window of ``width`` units picks one short gram in it, the one of smallest
   hash, so equal windows pick equal grams.  Grams that occur once in the corpus
   rule their windows out; this leaves a few percent of the text.
2. The remaining windows travel, as passages around their gram, to the bucket of
   that gram.  There the operator's own method finds windows that repeat.
3. Their spans return to the documents.

Entries move as packed arrays, a row per bucket.  Before each exchange a task
keeps one of several equal passages and settles the others itself, so a text that
fills a third of the corpus reaches its bucket once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import BYTE_VALUES, RangeHash, Words, chunks, frugal, mix, repeated, spread, window_starts
from starmart.operators.lookups import estimated_bytes

FLUSH_ENTRIES = 1 << 20
FLUSH_BYTES = 1 << 22
#: A bucket is held whole by one task, so their number grows with the corpus.
BUCKET_BYTES = 1 << 21
UNKNOWN_BYTES = 1 << 60


@dataclass
class Passages:
    """Runs of windows that share a gram, ordered by document and start."""

    doc: np.ndarray
    start: np.ndarray  # first window, in units from the text's start
    count: np.ndarray  # windows
    gram: np.ndarray
    size: np.ndarray  # bytes
    data: np.ndarray

    def take(self, index: np.ndarray) -> Passages:
        begins = np.cumsum(self.size) - self.size
        return Passages(self.doc[index], self.start[index], self.count[index], self.gram[index], self.size[index],
                        self.data[spread(begins[index], self.size[index])])


def _ordered(p: Passages) -> Passages:
    """By document and start.  A row that occurs twice counts once, or its two
    copies would repeat each other."""
    order = np.lexsort((p.start, p.doc))
    doc, start = p.doc[order], p.start[order]
    new = np.concatenate(([True], (doc[1:] != doc[:-1]) | (start[1:] != start[:-1])))[:len(order)]
    return p.take(order[new])


def bucket_count(docs: DataFrame) -> int:
    """Buckets for the size that Spark estimates; four per shuffle partition where it knows none."""
    partitions, size = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), estimated_bytes(docs)
    return 4 * partitions if size >= UNKNOWN_BYTES else max(partitions, size // BUCKET_BYTES)


#: Gets passages whose gram another one shares; returns flags of the windows, passage after passage, that repeat an earlier one.
Method = Callable[[Passages, int], np.ndarray]


def pack(keys: np.ndarray, columns: list[np.ndarray], blob: tuple[np.ndarray, np.ndarray] | None = None) -> list[pa.Array]:
    """One row per distinct key: the key, then each column's entries as bytes.

    ``blob`` holds bytes of any length per entry: (sizes, data in entry order).
    """
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    edges = np.concatenate((np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(keys) else [], [len(keys)])).astype(np.int64)

    def binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]) \
            .cast(pa.binary())

    out = [pa.array(ordered[edges[:-1]], pa.int64()), *(binary(c[order], edges * c.itemsize) for c in columns)]
    if blob is not None:
        sizes, data = blob
        begins = np.cumsum(sizes) - sizes
        out.append(binary(data[spread(begins[order], sizes[order])], np.concatenate(([0], np.cumsum(sizes[order])))[edges]))
    return out


def unpack(column: pa.ChunkedArray, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _units(data: np.ndarray, offsets: np.ndarray, words: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash values, bounds per text, and the byte range of each unit."""
    if words:
        found = Words(data, offsets)
        return found.hashes(data), found.bounds, found.starts, found.ends
    at = np.arange(len(data) + 1)
    return BYTE_VALUES[data], offsets, at[:-1], at[1:]


def _grams(values: np.ndarray, bounds: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows' starts, the place of each one's gram, and the grams' hashes."""
    starts = window_starts(bounds, width)
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64)
    hashes = RangeHash(values).windows(gram)
    mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    least = (hashes & ~mask) | np.arange(len(hashes), dtype=np.uint64)
    span, choices = 1, width - gram + 1
    while 2 * span <= choices:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if choices > span:
        least = np.minimum(least[:span - choices], least[choices - span:])
    return starts, (least[starts] & mask).astype(np.int64), hashes


def _first_of_each(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, np.int64)


def _shared_grams(docs: DataFrame, buckets: int, width: int, gram: int, words: bool) -> DataFrame:
    """(id, marks): places of the grams that occur elsewhere too, per document."""

    def emit(hashes: np.ndarray, doc: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        # From the third of equal grams on, the bucket would learn nothing new.
        third = np.concatenate(([False, False], same[1:] & same[:-1]))[:len(order)]
        key = (hashes % np.uint64(buckets)).astype(np.int64)
        settled = np.zeros(len(order), np.uint8)
        settled[order[third]] = 1
        key[order[third]] = doc[order[third]] % buckets
        return pa.RecordBatch.from_arrays(pack(key, [hashes, doc, at.astype(np.int32), settled]), ["bucket", "gram", "doc", "at", "settled"])

    @frugal
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        size = 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, end, data, offsets in chunks(batch.column(1)):
                values, bounds, _, _ = _units(data, offsets, words)
                _, places, hashes = _grams(values, bounds, width, gram)
                places = places[_first_of_each(places)]
                text = np.searchsorted(bounds, places, "right") - 1
                held.append((hashes[places], ids[first:end][text], places - bounds[text]))
                size += len(places)
                if size >= FLUSH_ENTRIES:
                    yield emit(*map(np.concatenate, zip(*held)))
                    held, size = [], 0
        if size:
            yield emit(*map(np.concatenate, zip(*held)))

    def match(group: pa.Table) -> pa.Table:
        grams, doc, at, settled = (unpack(group.column(i), t) for i, t in enumerate((np.uint64, np.int64, np.int32, np.uint8), 1))
        open_ = settled == 0
        shared = ~open_
        shared[open_] = repeated(grams[open_])
        return pa.Table.from_arrays(pack(doc[shared], [at[shared]]), ["id", "marks"])

    return docs.mapInArrow(scan, "bucket bigint, gram binary, doc binary, at binary, settled binary") \
        .groupBy("bucket").applyInArrow(match, "id bigint, marks binary") \
        .groupBy("id").agg(F.collect_list("marks").alias("marks"))


def _collapse(p: Passages, within: bool) -> tuple[np.ndarray, np.ndarray]:
    """(kept, settled) indexes: of equal passages the earliest stays.

    ``within``: whether a repeat inside one document counts; if not, all copies
    in the earliest document stay.  Bytes are compared, not only hashes.
    """
    begins = np.cumsum(p.size) - p.size
    key = mix(RangeHash(BYTE_VALUES[p.data]).raw(begins, begins + p.size)) + mix(p.size.astype(np.uint64))
    _, first, group = np.unique(key, return_index=True, return_inverse=True)
    first = first[group]
    later = np.flatnonzero((first != np.arange(len(first))) & (p.size == p.size[first]) & (within | (p.doc != p.doc[first])))
    a, b = spread(begins[later], p.size[later]), spread(begins[first[later]], p.size[later])
    differs = np.concatenate(([0], np.cumsum(p.data[a] != p.data[b])))
    ends = np.cumsum(p.size[later])
    later = later[differs[ends] == differs[ends - p.size[later]]]
    kept = np.ones(len(first), bool)
    kept[later] = False
    return np.flatnonzero(kept), later


def _repeated_spans(marked: DataFrame, buckets: int, width: int, gram: int, words: bool, within: bool, method: Method) -> DataFrame:
    """(id, spans): starts and ends, in units, of runs of repeated windows."""
    fields = ["bucket", "doc", "start", "count", "gram", "size", "data"]

    def emit(held: list[Passages]) -> pa.RecordBatch:
        p = _ordered(Passages(*(np.concatenate([getattr(h, f) for h in held]) for f in ("doc", "start", "count", "gram", "size", "data"))))
        kept, settled = _collapse(p, within)
        q = p.take(np.concatenate((kept, settled)))
        key = (q.gram % np.uint64(buckets)).astype(np.int64)
        key[len(kept):] = q.doc[len(kept):] % buckets
        size = q.size.copy()
        size[len(kept):] = 0
        begins = int(q.size[:len(kept)].sum())
        return pa.RecordBatch.from_arrays(
            pack(key, [q.doc, q.start.astype(np.int32), q.count.astype(np.int32), q.gram, size.astype(np.int32)], (size, q.data[:begins])), fields)

    @frugal
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Passages] = []
        total = 0
        for batch in batches:
            ids = pc.fill_null(batch.column(0), 0).to_numpy()
            marks = [np.frombuffer(b"".join(m or ()), np.int32) for m in batch.column(2).to_pylist()]
            for first, end, data, offsets in chunks(batch.column(1)):
                values, bounds, begins, ends = _units(data, offsets, words)
                starts, places, hashes = _grams(values, bounds, width, gram)
                shared = np.zeros(len(values) + 1, bool)
                for i, m in enumerate(marks[first:end]):
                    shared[bounds[i] + m[m < bounds[i + 1] - bounds[i]]] = True
                live = shared[places]
                starts, places = starts[live], places[live]
                if not len(starts):
                    continue
                # A passage is a run of neighbouring windows with equal grams, in one place or in several.
                same = (hashes[places[1:]] == hashes[places[:-1]]) & (starts[1:] == starts[:-1] + 1)
                cut = np.concatenate(([True], ~same, [True]))
                edges = np.flatnonzero(cut)
                head, count = starts[edges[:-1]], np.diff(edges)
                text = np.searchsorted(bounds, head, "right") - 1
                low, size = begins[head], ends[head + count + width - 2] - begins[head]
                held.append(Passages(ids[first:end][text], head - bounds[text], count, hashes[places[edges[:-1]]], size, data[spread(low, size)]))
                total += int(size.sum())
                if total >= FLUSH_BYTES:
                    yield emit(held)
                    held, total = [], 0
        if held:
            yield emit(held)

    def match(group: pa.Table) -> pa.Table:
        p = Passages(*(unpack(group.column(i), t).astype(t2) for i, (t, t2) in enumerate(
            ((np.int64, np.int64), (np.int32, np.int64), (np.int32, np.int64), (np.uint64, np.uint64), (np.int32, np.int64), (np.uint8, np.uint8)), 1)))
        done = p.size == 0
        doc, start, end = [p.doc[done]], [p.start[done]], [p.start[done] + p.count[done] + width - 1]
        p = _ordered(p.take(np.flatnonzero(~done)))
        kept, settled = _collapse(p, within)
        doc.append(p.doc[settled])
        start.append(p.start[settled])
        end.append(p.start[settled] + p.count[settled] + width - 1)
        p = p.take(kept)
        p = p.take(np.flatnonzero(repeated(p.gram) | (within & (p.count > 1))))
        if len(p.doc):
            flags = method(p, width)
            of = np.repeat(np.arange(len(p.doc)), p.count)[flags]
            at = spread(p.start, p.count)[flags]
            head = np.concatenate(([True], (of[1:] != of[:-1]) | (at[1:] != at[:-1] + 1), [True])) if len(at) else np.zeros(1, bool)
            edges = np.flatnonzero(head)
            if len(edges):
                doc.append(p.doc[of[edges[:-1]]])
                start.append(at[edges[:-1]])
                end.append(at[edges[1:] - 1] + width)
        spans = np.stack((np.concatenate(start), np.concatenate(end)), axis=1).astype(np.int32)
        return pa.Table.from_arrays(pack(np.concatenate(doc), [spans.reshape(-1).view(np.int64)]), ["id", "spans"])

    return marked.mapInArrow(scan, "bucket bigint, doc binary, start binary, count binary, gram binary, size binary, data binary") \
        .groupBy("bucket").applyInArrow(match, "id bigint, spans binary") \
        .groupBy("id").agg(F.collect_list("spans").alias("spans"))


def with_repeats(docs: DataFrame, doc_id: str, text: str, width: int, gram: int, words: bool, within: bool, method: Method) -> DataFrame:
    """(id, text, spans): every document, with the spans of its repeated windows."""
    buckets = bucket_count(docs)
    rows = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    known = rows.where(F.col("id").isNotNull())
    marks = _shared_grams(known, buckets, width, gram, words)
    # Both joins are outer ones, so they share one exchange of the texts.
    marked = rows.join(marks.hint("shuffle_hash"), "id", "left") \
        .select("id", F.when(F.col("marks").isNotNull(), F.col("text")).alias("text"), "marks")
    spans = _repeated_spans(marked, buckets, width, gram, words, within, method)
    return rows.join(spans.hint("shuffle_hash"), "id", "left")


def flags_of(spans: list[bytes] | None, n: int) -> np.ndarray:
    """Flags of the n units that lie in any of the packed spans."""
    delta = np.zeros(n + 1, np.int64)
    if spans:
        pairs = np.frombuffer(b"".join(spans), np.int32).reshape(-1, 2)
        np.add.at(delta, np.minimum(pairs[:, 0], n), 1)
        np.add.at(delta, np.minimum(pairs[:, 1], n), -1)
    return np.cumsum(delta[:n]) > 0
