"""Toxicity scores from misspelling-tolerant lexicon matches and their context.

``learn_lexicon`` finds word stems that mark toxic documents on a bounded sample
of labelled ones.  ``Matcher`` sets the stems in a trie, runs the trie together
with Levenshtein automata of one edit, and turns the pair into one table of
states, so all words of a batch advance a letter per numpy step.  A match counts
as quotation, not abuse, when it stands in quotation marks or follows a
reporting word within a few words.  ``fit`` weighs each kind of match by how
much likelier toxic documents have it; a document's score adds these weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import Words, frugal

STEM_LENGTHS = (4, 10)
FUZZY_LENGTH = 5
CHUNK_CHARS = 1 << 20
NO_MATCH = 1 << 30
CONTEXT_CHARS = 60
#: Words that introduce somebody else's words.
REPORTING = re.compile(r"\b(said|says|wrote|writes|called|quote[ds]?|the (word|term)|dijo|escribió|llamó|sagte|schrieb|nannte|dit|écrit|appelé)\b[^.\n]*$")
QUOTES = {'"': '"', "“": "”", "«": "»", "„": "“"}


def _sample(labelled: DataFrame, text: str, toxic: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` labelled texts, drawn by hash; copies count once."""
    rows = labelled.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic")) \
        .where(F.col("text").isNotNull() & F.col("toxic").isNotNull())
    share = min(1.0, max_rows / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000) \
        .groupBy(F.xxhash64("text").alias("_h")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))


def learn_lexicon(sample: DataFrame, max_terms: int = 200, evidence: float = 16.0,
                  min_share: float = 0.01) -> list[str]:
    """Stems that stand nearly only in toxic texts, the most frequent first.

    A stem must beat chance by ``evidence`` nats (Chernoff bound of the binomial
    tail) and stand in ``min_share`` of the toxic texts, so that a group of near
    copies does not make its own words a mark.  Of nested stems the shortest that gains clearly more texts stays.
    Words under four letters are too often part of others to be stems.  At most
    ``max_terms`` stems are kept, those of most toxic texts.
    """
    totals = sample.agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).first()
    if not totals["t"] or totals["t"] == totals["n"]:
        return []
    q = totals["t"] / totals["n"]
    low, high = STEM_LENGTHS
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    stems = F.array_distinct(F.flatten(F.transform(
        F.filter(words, lambda w: F.length(w) >= low),
        lambda w: F.transform(F.sequence(F.lit(low), F.least(F.length(w), F.lit(high))), lambda n: F.left(w, n)))))
    found = sample.select("toxic", F.explode(stems).alias("stem")).groupBy("stem") \
        .agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).where((F.col("t") >= max(3, min_share * totals["t"])) & (F.col("t") >= 0.8 * F.col("n")))
    p = F.col("t") / F.col("n")
    divergence = p * F.log(p / q) + F.when(p < 1, (1 - p) * F.log((1 - p) / (1 - q))).otherwise(0.0)
    rows = found.where(F.col("n") * divergence > evidence).orderBy(F.desc("t"), "stem").limit(50 * max_terms).collect()
    count = {r["stem"]: r["t"] for r in rows}
    kept = []
    for stem, n in count.items():
        longer = max((c for s, c in count.items() if s != stem and s.startswith(stem)), default=0)
        shorter = max((count[stem[:i]] for i in range(low, len(stem)) if stem[:i] in count), default=0)
        if longer < 0.95 * n and shorter < 1.05 * n / 0.95:
            kept.append(stem)
    return kept[:max_terms]


class Matcher:
    """Finds words that begin with a stem, or with one edit of a longer stem."""

    def __init__(self, stems: list[str]):
        self.stems = stems
        children: list[dict[str, int]] = [{}]
        ends: dict[int, int] = {}
        fuzzy = [False]  # nodes from which a stem long enough for an edit can be reached
        for i, stem in enumerate(stems):
            node = 0
            fuzzy[0] |= len(stem) >= FUZZY_LENGTH
            for letter in stem:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                    fuzzy.append(False)
                node = children[node][letter]
                fuzzy[node] |= len(stem) >= FUZZY_LENGTH
            ends[node] = i
        letters = sorted({c for s in stems for c in s})
        table = np.full(0x10000, 255, np.uint8)
        table[[i for i in range(0x10000) if chr(i).isalpha()]] = len(letters)
        for i, letter in enumerate(letters):
            table[ord(letter)] = i
        self.classes = table
        self.separator = np.arange(256) == 255

        def closed(states: set[tuple[int, int]]) -> frozenset:
            """Adds the states after a left-out letter."""
            more = {(n, 1) for node, errors in states if not errors for n in children[node].values() if fuzzy[n]}
            return frozenset(states | more)

        start = closed({(0, 0)})
        number, todo, self.steps, accept = {start: 0}, [start], [], []
        for state in todo:
            accept.append(min((e * len(stems) + ends[n] for n, e in state
                               if n in ends and (not e or len(stems[ends[n]]) >= FUZZY_LENGTH)), default=NO_MATCH))
            row = []
            for letter in [*letters, ""]:
                after = {(children[n][letter], e) for n, e in state if letter in children[n]}
                for n, e in state:
                    if not e and fuzzy[n]:
                        after |= {(n, 1), *((c, 1) for c in children[n].values() if fuzzy[c])}
                after = closed(after)
                if after not in number:
                    number[after] = len(number)
                    todo.append(after)
                row.append(number[after])
            self.steps.append(row)
        self.steps, self.accept = np.array(self.steps), np.array(accept)
        self.dead = number.get(frozenset(), -1)

    def find(self, texts: list[str]) -> Iterator[tuple[int, int, int, int]]:
        """(text, start, stem, edits) of each matching word of lower-cased texts."""
        chars = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
        classes = self.classes[np.minimum(chars, 0xFFFF)]
        offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        words = Words(classes, offsets, self.separator)
        best = np.full(len(words.starts), NO_MATCH)
        active, state, at = np.arange(len(best)), np.zeros(len(best), np.int64), words.starts
        while len(active):
            state = self.steps[state, classes[at]]
            best[active] = np.minimum(best[active], self.accept[state])
            going = (state != self.dead) & (at + 1 < words.ends[active])
            active, state, at = active[going], state[going], at[going] + 1
        hits = np.flatnonzero(best < NO_MATCH)
        text = np.searchsorted(words.bounds, hits, "right") - 1
        for i, word in zip(text.tolist(), hits.tolist()):
            yield i, int(words.starts[word] - offsets[i]), int(best[word] % len(self.stems)), int(best[word] // len(self.stems))


def is_quoted(text: str, at: int) -> bool:
    """Whether the word at ``at`` of a lower-cased text stands in quotation marks
    or after a reporting word, both within its context window."""
    before = text[max(0, at - CONTEXT_CHARS):at]
    before = before[before.rfind("\n") + 1:]
    after = text[at:at + CONTEXT_CHARS].split("\n", 1)[0]
    for opening, closing in QUOTES.items():
        if opening == closing and before.count(opening) % 2 and opening in after:
            return True
        if opening != closing and before.rfind(opening) > before.rfind(closing) and closing in after:
            return True
    return bool(REPORTING.search(before))


@dataclass
class Model:
    stems: list[str]
    weights: dict[int, float]  # by match code: stem, edits and quotation
    without: float  # log-odds of a document without a match
    prior: float


def _codes(docs: DataFrame, text: str, stems: list[str]) -> DataFrame:
    """Adds ``codes``: the distinct matches of each text; none for a null text."""
    names = docs.columns
    at = names.index(text)

    @frugal
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(stems)
        for batch in batches:
            texts = [(t or "").lower() for t in batch.column(at).to_pylist()]
            codes: list[set[int]] = [set() for _ in texts]
            start = 0
            while start < len(texts):
                end, size = start + 1, len(texts[start])
                while end < len(texts) and size + len(texts[end]) <= CHUNK_CHARS:
                    size += len(texts[end])
                    end += 1
                for i, position, stem, edits in matcher.find(texts[start:end]):
                    codes[start + i].add(4 * stem + 2 * edits + is_quoted(texts[start + i], position))
                start = end
            yield pa.RecordBatch.from_arrays([*(c for i, c in enumerate(batch.columns) if i != at),
                                              pa.array([sorted(c) for c in codes], pa.list_(pa.int32()))],
                                             [*(n for n in names if n != text), "codes"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != text), "codes array<int>"])
    return docs.mapInArrow(run, schema)


def fit(labelled: DataFrame, text: str = "text", toxic: str = "toxic", max_rows: int = 20_000, max_terms: int = 200) -> Model:
    """Lexicon of up to ``max_terms`` stems, and weights, from at most about ``max_rows`` labelled rows.

    Rows without a text or label are left out.  Without both classes nothing is
    learned and every score is the smoothed share of toxic rows.
    """
    sample = _sample(labelled, text, toxic, max_rows).select("text", "toxic").checkpoint()
    stems = learn_lexicon(sample, max_terms)
    matched = _codes(sample, "text", stems)
    counts = matched.select("toxic", F.explode(F.when(F.size("codes") > 0, F.col("codes")).otherwise(F.array(F.lit(-1)))).alias("code")) \
        .groupBy("toxic", "code").count().collect()
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n = {(r["toxic"], r["code"]): r["count"] for r in counts}

    def odds(code: int) -> float:
        return log((n.get((1, code), 0) + 0.5) / (totals.get(1, 0) + 1)) - log((n.get((0, code), 0) + 0.5) / (totals.get(0, 0) + 1))

    weights = {}
    for stem in range(len(stems)):
        plain = odds(4 * stem)
        for edits in (0, 1):
            code = 4 * stem + 2 * edits
            seen = n.get((1, code), 0) + n.get((0, code), 0)
            # A misspelling never seen in training counts nearly as the stem itself.
            weights[code] = odds(code) if seen else 0.8 * plain
            quoted = n.get((1, code + 1), 0) + n.get((0, code + 1), 0)
            weights[code + 1] = min(odds(code + 1), weights[code]) if quoted >= 10 else 0.2 * weights[code]
    return Model(stems, weights, odds(-1), log((totals.get(1, 0) + 0.5) / (totals.get(0, 0) + 0.5)))


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``codes`` and ``score`` (0 to 1, higher: likelier toxic).

    A null or empty text has no match and scores as any other without one.
    """
    codes = F.col("codes")
    if model.weights:
        table = F.array(*(F.lit(model.weights[c]) for c in range(4 * len(model.stems))))
        found = F.aggregate(F.transform(codes, lambda c: F.get(table, c)), F.lit(0.0), lambda a, b: a + b)
    else:
        found = F.lit(0.0)
    evidence = model.prior + F.when(F.size(codes) > 0, found).otherwise(F.lit(model.without))
    return _codes(docs.drop("codes", "score"), text, model.stems).withColumn("score", 1 / (1 + F.exp(-evidence)))
