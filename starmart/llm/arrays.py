"""Vectorised views of a batch of texts: bytes, words, and hashes of ranges.

Texts are handled as one UTF-8 array with offsets, a few megabytes at a time,
so the work per word is a handful of numpy operations and memory stays bounded.
A word is a run of bytes outside space, tab, line feed, vertical tab, form feed
and carriage return.
"""

from __future__ import annotations

import ctypes
import functools
import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
#: Longer ranges get a cryptographic hash: sums modulo 2**64 agree for some regular strings of about 1,000 values.
LONG_RANGE = 256

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range; a bijection."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i up to n at least."""
    if base not in _powers or len(_powers[base][0]) <= n:
        size = max(n + 1, 2 * CHUNK_BYTES)
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            t = np.full(size, b, np.uint64)
            t[0] = 1
            tables.append(np.cumprod(t, dtype=np.uint64))
        _powers[base] = (tables[0], tables[1])
    return _powers[base]


def release() -> None:
    """Drop the power tables and give freed memory back to the system."""
    _powers.clear()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def frugal(run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run``, with its freed memory given back at the end of a task.

    Spark keeps Python workers for later tasks; without this each one holds on to
    the most memory that any task in it ever used.  The wrapper refers to nothing
    large, since it is sent to every task.
    """

    @functools.wraps(run)
    def inner(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        release()

    return inner


class RangeHash:
    """64-bit hashes of any range of ``values`` from prefix polynomial sums.

    Equal ranges hash alike wherever they stand.  The base must be odd.  Calls
    settle ranges over LONG_RANGE by a cryptographic hash of their values; ``raw``
    and ``windows`` do not.
    """

    def __init__(self, values: np.ndarray, base: int = 0x9E3779B97F4A7C15):
        self._values = values
        power, self._inverse = _power_tables(base, len(values))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[: len(values)], out=self._sums[1:])

    def raw(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse[starts]

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out = mix(self.raw(starts, ends))
        for i in np.flatnonzero(ends - starts > LONG_RANGE):
            out[i] = int.from_bytes(hashlib.blake2b(self._values[starts[i]:ends[i]], digest_size=8).digest(), "little")
        return out

    def windows(self, width: int) -> np.ndarray:
        """Hashes of every run of ``width`` values."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[width:] - self._sums[:-width]) * self._inverse[:n])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and n + 1 offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of about ``size`` bytes each; a
    longer text stands alone."""
    data, offsets = text_bytes(column)
    row, n = 0, len(offsets) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


class Words:
    """Word bounds in a chunk: ``starts`` and ``ends`` in bytes, and the index
    of each text's first word in ``bounds`` (one more entry than texts)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = SPACE):
        inside = ~separator[data]
        start, end = inside.copy(), inside.copy()
        if len(data):
            start[1:] &= ~inside[:-1]
            end[:-1] &= ~inside[1:]
            cut = offsets[1:-1]
            first = cut[cut < len(data)]
            start[first] = inside[first]
            last = cut[cut > 0] - 1
            end[last] = inside[last]
        self.starts = np.flatnonzero(start)
        self.ends = np.flatnonzero(end) + 1
        self.bounds = np.searchsorted(self.starts, offsets)

    def hashes(self, data: np.ndarray) -> np.ndarray:
        return RangeHash(BYTE_VALUES[data])(self.starts, self.ends)


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` within each text."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets])


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Starts of all runs of ``width`` items that stay within one text."""
    n = int(bounds[-1])
    ok = np.zeros(n + 1, np.int8)
    long = np.diff(bounds) >= width
    np.add.at(ok, bounds[:-1][long], 1)
    np.add.at(ok, bounds[1:][long] - width + 1, -1)
    return np.flatnonzero(np.cumsum(ok[:n], dtype=np.int64) > 0)


def covered(starts: np.ndarray, width: int | np.ndarray, n: int) -> np.ndarray:
    """Flags of the n items that lie in a run from one of ``starts``."""
    delta = np.zeros(n + 1, np.int64)
    np.add.at(delta, starts, 1)
    np.add.at(delta, starts + width, -1)
    return np.cumsum(delta[:n]) > 0


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true flags."""
    edge = np.diff(np.concatenate(([0], flags.astype(np.int8), [0])))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes start, start + 1, ... of ranges, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Flags of the keys that occur twice or more."""
    if not len(keys):
        return np.zeros(0, bool)
    ordered = np.sort(keys)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.isin(keys, np.unique(again)) if len(again) else np.zeros(len(keys), bool)
