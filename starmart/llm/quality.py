"""Quality rules whose cutoffs carry a guarantee on wrongly rejected documents.

``measure`` counts, per text, what heuristic filters look at.  ``calibrate``
picks the cutoff of each rule in each stratum from labelled documents: going
from the most lenient cutoff to stricter ones, it stops before the first whose
exact (Clopper-Pearson) upper bound on the share of good documents rejected
passes the limit.  That fixed order needs no correction within a rule; across
rules and strata the error is split evenly (Bonferroni).  ``judge`` applies
them.  A stratum with too few labels to prove a cutoff gets none, so its
documents are only subject to the base rule.  The bound needs independent draws, so
labelled copies of one text count as one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import BYTE_VALUES, RangeHash, Words, chunks, covered, frugal, mix, per_text, repeated, window_starts

REPEAT_WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks")

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
UPPER = np.zeros(256, bool)
UPPER[ord("A"):ord("Z") + 1] = True
MARKS = np.zeros(256, bool)
MARKS[list(b"!?")] = True

#: Each rule rejects a document whose ratio is above a cutoff: numerator and denominator.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "repeats": ("n_repeat_words", "n_words"),
    "capitals": ("n_upper", "word_chars"),
    "marks": ("n_marks", "n_words"),
}
#: Candidate cutoffs from lenient to strict.
GRID = [round(1.0 - 0.05 * i, 2) for i in range(20)]


def _count(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    words = Words(data, offsets)
    n_words = np.diff(words.bounds)
    n = len(words.starts)
    text_of_word = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words)
    starts = window_starts(words.bounds, REPEAT_WINDOW)
    keys = RangeHash(words.hashes(data)).windows(REPEAT_WINDOW)[starts] + mix(text_of_word[starts] + np.uint64(1))
    repeats = covered(starts[repeated(keys)], REPEAT_WINDOW, n)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - (data[line_ends - 1] == 10) if len(line_ends) else line_ends
    text_of_line = np.searchsorted(offsets, line_starts, "right") - 1
    with_word = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
    line_starts, line_ends, text_of_line = line_starts[with_word], line_ends[with_word], text_of_line[with_word]
    line_keys = RangeHash(BYTE_VALUES[data])(line_starts, line_ends) + mix(text_of_line.astype(np.uint64) + np.uint64(1))
    first = np.zeros(len(line_keys), bool)
    first[np.unique(line_keys, return_index=True)[1]] = True

    inside = np.ones(len(data), bool)
    inside[(data & 0xC0) == 0x80] = False
    inside[(data == 32) | ((data >= 9) & (data <= 13))] = False
    return [n_words, per_text(inside, offsets), per_text(SYMBOLS[data], offsets),
            np.bincount(text_of_line[~first], minlength=len(n_words)), per_text(repeats, words.bounds),
            per_text(UPPER[data], offsets), per_text(MARKS[data], offsets)]


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` but for the text, then the counts of COUNTS (long).

    Words are runs of anything but ASCII white space; a repeated row gives a
    repeated result; a null or empty text has zero of everything.
    """
    keep = [f for f in docs.schema.fields if f.name != text and f.name not in COUNTS]

    @frugal
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_count(data, offsets) for _, _, data, offsets in chunks(batch.column(len(keep)))]
            counts = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts)] if parts else \
                [pa.array([], pa.int64())] * len(COUNTS)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *counts],
                                             [*(f.name for f in keep), *COUNTS])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in keep), *(f"{c} bigint" for c in COUNTS)])
    return docs.select(*(F.col(f"`{f.name}`") for f in keep), F.col(text).alias("__text")).mapInArrow(run, schema)


def base_failed() -> F.Column:
    """Fewer than 20 words, or over 30 % of the words in repeated 8-word windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _ratio(rule: str) -> F.Column:
    over, under = RULES[rule]
    return F.col(over) / F.greatest(F.col(under), F.lit(1))


def at_most(k: int, n: int, p: float) -> float:
    """The probability of ``k`` or fewer hits in ``n`` draws of chance ``p``, for k <= n * p.

    Terms are added from the greatest down until they no longer count, which takes
    about as many as the square root of ``n``.
    """
    if k >= n or p <= 0:
        return 1.0
    if p >= 1:
        return 0.0
    total = term = 1.0
    for i in range(k, 0, -1):
        term *= i * (1 - p) / ((n - i + 1) * p)
        total += term
        if term < 1e-17 * total:
            break
    return min(1.0, total * exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(p) + (n - k) * log1p(-p)))


def upper_bound(k: int, n: int, error: float) -> float:
    """The largest share p for which k or fewer hits in n draws still have
    probability ``error``: the exact one-sided binomial bound."""
    if k >= n:
        return 1.0
    low, high = k / n, 1.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if at_most(k, n, mid) > error else (low, mid)
    return high


def calibrate(measured: DataFrame, stratum: str, good: F.Column, limit: float = 0.05,
              error: float = 0.05) -> dict[tuple[str, str], float]:
    """(stratum, rule) -> cutoff, from the labelled rows of ``measured``.

    With probability 1 - ``error``, in every stratum all rules together reject
    at most ``limit`` of good documents.  Only counts per stratum, rule and grid
    step reach the driver.
    """
    failing = [F.sum((_ratio(r) > c).cast("long")).alias(f"{r}_{i}") for r in RULES for i, c in enumerate(GRID)]
    rows = measured.where(good & ~base_failed()).groupBy(F.coalesce(F.col(stratum), F.lit("")).alias("stratum")) \
        .agg(F.count("*").alias("n"), *failing).collect()
    share, level = limit / len(RULES), error / max(1, len(rows) * len(RULES))
    cutoffs = {}
    for row in rows:
        for rule in RULES:
            for i, cutoff in enumerate(GRID):
                k = row[f"{rule}_{i}"]
                # The upper bound of k passes the share where k or fewer hits are still likely at it.
                if k > share * row["n"] or at_most(k, row["n"], share) > level:
                    break
                cutoffs[row["stratum"], rule] = cutoff
    return cutoffs


def judge(measured: DataFrame, stratum: str, cutoffs: dict[tuple[str, str], float]) -> DataFrame:
    """Adds base_failed, failed_rules (names) and kept."""
    tests = [F.when((F.coalesce(F.col(stratum), F.lit("")) == s) & (_ratio(rule) > cutoff), F.lit(rule))
             for (s, rule), cutoff in sorted(cutoffs.items())]
    failed = F.array_compact(F.array(*tests)) if tests else F.array().cast("array<string>")
    return measured.withColumn("base_failed", base_failed()).withColumn("failed_rules", failed) \
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def filter_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", stratum: str = "lang",
                   quality: str = "quality") -> DataFrame:
    """Measure, calibrate on ``labels`` (1: good) and judge every document.

    The counts are written once to the checkpoint folder, so the texts are read
    a single time.  Labels that repeat for an id or a text count once, as good if
    any says so.
    """
    measured = measure(docs.select(doc_id, stratum, "text", F.xxhash64("text").alias("__copy"))).checkpoint()
    marked = labels.groupBy(doc_id).agg(F.max(quality).alias("__good"))
    texts = measured.join(marked, doc_id).groupBy(stratum, "__copy", *COUNTS).agg(F.max("__good").alias("__good"))
    cutoffs = calibrate(texts, stratum, F.col("__good") == 1)
    return judge(measured.drop("__copy"), stratum, cutoffs)
