"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

The split pattern cuts a text into pieces; pieces repeat a lot, so each worker
encodes a piece once and keeps the ids in a bounded cache.  New pieces of
similar length form a padded matrix of byte tokens.  In every round each row
merges its leftmost pair of lowest rank, found in a hashed pair table, and is
compacted by one place; rows without a mergeable pair are finished.  Rare
pieces over LONG_PIECE bytes are merged with a heap instead, as a row's rounds
grow with its length.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from starmart.llm.arrays import frugal, spread

#: The split pattern of the byte_bpe vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHE_PIECES = 1 << 20
CHUNK_CHARS = 1 << 20
LONG_PIECE = 256
NONE = np.int32(2**31 - 1)


def read_ranks(spark, path: str) -> dict[bytes, int]:
    """Token bytes -> rank from a file of ``base64 rank`` lines, by any path Spark reads."""
    rows = spark.read.text(path).collect()
    return {base64.b64decode(token): int(rank) for token, rank in (r.value.split() for r in rows if r.value.strip())}


class Vocabulary:
    """Pair table and token bytes of a rank dictionary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        ordered = sorted(ranks.items(), key=lambda x: x[1])
        size = ordered[-1][1] + 1
        self.lengths = np.zeros(size, np.int64)
        for token, rank in ordered:
            self.lengths[rank] = len(token)
        self.offsets = np.concatenate(([0], np.cumsum(self.lengths)[:-1]))
        self.data = np.frombuffer(b"".join(t for t, _ in ordered), np.uint8)
        pairs = {(ranks[t[:i]] << 32) | ranks[t[i:]]: rank for t, rank in ordered for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks}
        self._fill(np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32))

    def _fill(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Open addressing: each round places the keys whose slot is still free."""
        self.bits = max(4, int(4 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NONE, np.int32)
        slots, self.probes = self._slot(keys), 1
        while True:
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], slots[~placed]
            if not len(keys):
                return
            slots = (slots + 1) & ((1 << self.bits) - 1)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank (and id) of each merged pair, NONE if there is none; padding is negative."""
        keys = (left.astype(np.int64) << 32) | right
        keys[(left < 0) | (right < 0)] = -2
        slots = self._slot(keys)
        found = np.where(self.keys[slots] == keys, self.values[slots], NONE)
        for _ in range(self.probes - 1):
            open_ = np.nonzero((found == NONE) & (self.keys[slots] != -1) & (keys != -2))
            if not len(open_[0]):
                break
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            at = slots[open_]
            found[open_] = np.where(self.keys[at] == keys[open_], self.values[at], NONE)
        return found

    def encode_pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of each piece."""
        out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if (whole := self.ranks.get(piece)) is not None:
                out[i] = np.array([whole], np.int32)
            elif len(piece) > LONG_PIECE:
                out[i] = self._merge_long(piece)
            else:
                buckets.setdefault((len(piece) - 1).bit_length(), []).append(i)
        for members in buckets.values():
            for at in range(0, len(members), 1 << 14):
                self._merge_rows(pieces, members[at:at + (1 << 14)], out)
        return out

    def _merge_rows(self, pieces: list[bytes], members: list[int], out: list[np.ndarray]) -> None:
        lengths = np.array([len(pieces[i]) for i in members])
        rows = np.full((len(members), lengths.max()), -1, np.int32)
        inside = np.arange(rows.shape[1]) < lengths[:, None]
        rows[inside] = self.of_byte[np.frombuffer(b"".join(pieces[i] for i in members), np.uint8)]
        ids = np.array(members)
        while len(ids):
            ranks = self.pair_ranks(rows[:, :-1], rows[:, 1:]) if rows.shape[1] > 1 else np.full((len(ids), 1), NONE)
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(ids)), at]
            done = best == NONE
            for i, row, n in zip(ids[done], rows[done], lengths[done]):
                out[i] = row[:n].copy()
            ids, rows, lengths, at, best = ids[~done], rows[~done], lengths[~done] - 1, at[~done], best[~done]
            if len(ids):
                rows[np.arange(len(ids)), at] = best
                columns = np.arange(rows.shape[1] - 1)
                rows = np.take_along_axis(rows, columns + (columns > at[:, None]), axis=1)[:, :lengths.max()]

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece: a heap of pairs over a linked list."""
        ids = self.of_byte[np.frombuffer(piece, np.uint8)]
        first = self.pair_ranks(ids[:-1], ids[1:])
        heap = [(int(r), i) for i, r in enumerate(first) if r != NONE]
        heapq.heapify(heap)
        tokens, n = ids.tolist(), len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        text = [bytes([b]) for b in piece]
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if tokens[i] < 0 or j >= n or self.ranks.get(text[i] + text[j]) != rank:
                continue
            tokens[i], text[i], tokens[j] = rank, text[i] + text[j], -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < n:
                    r = self.ranks.get(text[left] + text[after[left]])
                    if r is not None:
                        heapq.heappush(heap, (r, left))
        return np.array([t for t in tokens if t >= 0], np.int32)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ids, one after the other."""
        return self.data[spread(self.offsets[ids], self.lengths[ids])]


class Encoder:
    """Encodes texts with a cache from piece to token ids."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = PATTERN):
        self.vocabulary = vocabulary
        self.split = regex.compile(pattern).findall
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and n + 1 offsets."""
        split = [self.split(t) for t in texts]
        new = set().union(*split) - self.rows.keys()
        if len(self.rows) + len(new) > CACHE_PIECES:
            self._clear()
            new = set().union(*split)
        if new:
            pieces = list(new)
            encoded = self.vocabulary.encode_pieces([p.encode() for p in pieces])
            self.rows.update(zip(pieces, range(len(self.rows), len(self.rows) + len(pieces))))
            lengths = np.array([len(e) for e in encoded])
            self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(lengths) - lengths))
            self.lengths = np.concatenate((self.lengths, lengths))
            self.ids = np.concatenate((self.ids, *encoded))
        at = np.fromiter((self.rows[p] for s in split for p in s), np.int64, sum(map(len, split)))
        sizes = np.concatenate(([0], np.cumsum(self.lengths[at])))
        return self.ids[spread(self.starts[at], self.lengths[at])], sizes[np.concatenate(([0], np.cumsum([len(s) for s in split])))]


def tokenize(docs: DataFrame, ranks_path: str | None = None, text: str = "text", ids: str | None = "ids",
             digests: bool = False) -> DataFrame:
    """Token ids of every text, without special tokens; a null text is empty.

    ``ids`` names the array column added (None: leave the ids out).  ``digests``
    adds n_tokens, ids_sha256 (over little-endian unsigned 32-bit ids) and
    decoded_sha256 (over the bytes that the ids decode to).  Columns of ``docs``
    with such names are replaced.  ``ranks_path`` defaults to the 50k vocabulary
    in the folder TOKENIZER_DIR.
    """
    path = ranks_path or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.tiktoken"
    added = {**({ids: "array<int>"} if ids else {}),
             **({"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"} if digests else {})}
    docs = docs.select("*", docs[text].alias("__text")).drop(*added)
    kept = docs.schema.fields[:-1]
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(docs.sparkSession, path))

    @frugal
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(shared.value))
        for batch in batches:
            texts = [t or "" for t in batch.column(len(kept)).to_pylist()]
            start = 0
            while start < len(texts):
                end, size = start + 1, len(texts[start])
                while end < len(texts) and size + len(texts[end]) <= CHUNK_CHARS:
                    size += len(texts[end])
                    end += 1
                found, offsets = encoder.encode(texts[start:end])
                columns = []
                if ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found, pa.int32())))
                if digests:
                    bounds = list(zip(offsets[:-1], offsets[1:]))
                    columns += [pa.array(np.diff(offsets), pa.int64()),
                                pa.array([hashlib.sha256(found[a:b].astype("<u4").data).hexdigest() for a, b in bounds]),
                                pa.array([hashlib.sha256(encoder.vocabulary.decode(found[a:b]).data).hexdigest() for a, b in bounds])]
                yield pa.RecordBatch.from_arrays([*(c.slice(start, end - start) for c in batch.columns[:len(kept)]), *columns],
                                                 [*(f.name for f in kept), *added])
                start = end

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"`{k}` {v}" for k, v in added.items())])
    return docs.mapInArrow(run, schema)
