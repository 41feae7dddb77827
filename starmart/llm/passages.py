"""Removes passages of words that an earlier document already has.

Method: fixed-block anchors.  Each candidate passage is cut into non-overlapping
blocks of half a window, which form an index; every rolling window of that length
probes it.  A full window always holds a whole block of any passage it repeats,
so windows without a hit are unique.  Hits are extended to the full window width,
and neighbouring repeated windows join into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.arrays import RangeHash, Words, covered, frugal, repeated
from starmart.llm.repeats import Passages, flags_of, with_repeats

WIDTH = 50
GRAM = 16


def anchored_repeats(p: Passages, width: int) -> np.ndarray:
    """Flags of the windows that also start in a document of smaller id."""
    offsets = np.concatenate(([0], np.cumsum(p.size)))
    words = Words(p.data, offsets)
    hashes, first = words.hashes(p.data), words.bounds[:-1]
    starts = np.repeat(first - (np.cumsum(p.count) - p.count), p.count) + np.arange(int(p.count.sum()))
    doc = np.repeat(p.doc, p.count)

    block = (width + 1) // 2
    rolling = RangeHash(hashes).windows(block)
    of = np.repeat(np.arange(len(first)), np.diff(words.bounds))[:len(rolling)]
    at = np.arange(len(rolling)) - first[of]
    inside = at + block <= np.diff(words.bounds)[of]
    anchors = inside & ((p.start[of] + at) % block == 0)
    hits = np.flatnonzero(inside & np.isin(rolling, rolling[anchors]))
    hits = hits[repeated(rolling[hits])]
    # A window holds a hit if one starts in its first width - block + 1 words.
    near = covered(np.maximum(hits - (width - block), 0), np.minimum(hits, width - block) + 1, len(hashes) + 1)
    index = np.flatnonzero(near[starts])

    one, two = (RangeHash(hashes, base).windows(width)[starts[index]] for base in (0x9E3779B97F4A7C15, 0xD1342543DE82EF95))
    order = np.lexsort((doc[index], two, one))
    new = np.concatenate(([True], (one[order][1:] != one[order][:-1]) | (two[order][1:] != two[order][:-1])))[:len(order)]
    smallest = doc[index][order][new][np.cumsum(new) - 1] if len(order) else order
    flags = np.zeros(len(starts), bool)
    flags[index[order]] = doc[index][order] > smallest
    return flags


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """(doc_id, n_words, n_removed, text): each text without the words of any
    ``width``-word window that also starts in a document with a smaller id.

    Kept words are joined by single spaces.  Ids are integers, unique but for
    exact copies of a row, which give equal results.  A null text has no words; a
    document without an id stays whole and removes nothing.
    """

    @frugal
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for body, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = (body or "").encode().split()
                total.append(len(words))
                if spans:
                    words = [words[i] for i in np.flatnonzero(~flags_of(spans, len(words)))]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             [doc_id, "n_words", "n_removed", "text"])

    return with_repeats(docs, doc_id, text, width, min(GRAM, width), True, False, anchored_repeats) \
        .mapInArrow(cut, f"`{doc_id}` bigint, n_words bigint, n_removed bigint, text string")
