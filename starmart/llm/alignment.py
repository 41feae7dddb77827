"""Aligns the tokens that two tokenizers give the same texts.

Byte offsets where tokens of both end cut a text into groups; the two tokens that
end at such an offset are linked.  Links are counted over the whole corpus, so each
text can tell how many of its links join a token to its usual partner.

Any byte range of a text yields a fragment: the tokens before its first common end,
its closed groups, and the tokens after its last one.  ``join`` puts neighbouring
fragments together and does not depend on their grouping.  Most texts are one
fragment.  Very long ones are cut into ranges that different tasks encode, and a
tree of joins, one level per shuffle, makes them whole again.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import frugal, spread
from starmart.llm.tokens import PATTERN
from starmart.session import scratch_path

PART_CHARS = 1 << 16
FAN_IN = 16
FLUSH_CHARS = 1 << 20
#: A token never spans these places: before a space or line break between visible characters, and before a space there.
BYTE_CUT = regex.compile(r"(?<=[!-~])[ \n](?=[!-~])")
PIECE_CUT = regex.compile(r"(?<=[!-~]) (?=[!-~])")
SPACE_MARK = "▁"


class Pair:
    """Both tokenizers, and the bytes of their tokens.

    The first gets a space and the text, the second the text, to which it adds
    that space itself.  Special tokens' strings in a text are plain text.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        described = json.loads(byte_level)
        special = {t["id"] for t in described["added_tokens"]}
        # Byte-level tokens are written with a visible character for each byte.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
        ranks = {bytes(of[c] for c in token): i for token, i in described["model"]["vocab"].items() if i not in special}
        self.bytes_encoder = tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.piece_encoder = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.piece_encoder.id_to_piece(i) for i in range(self.piece_encoder.get_piece_size())]
        second = [bytes([int(n[3:5], 16)]) if regex.fullmatch("<0x[0-9A-F]{2}>", n) else n.replace(SPACE_MARK, " ").encode() for n in names]
        self.lengths = [np.zeros(max(ranks.values()) + 1, np.int64), np.array([len(t) for t in second])]
        for token, i in ranks.items():
            self.lengths[0][i] = len(token)
        self.piece_data = np.frombuffer(b"".join(second), np.uint8)
        self.piece_starts = np.cumsum(self.lengths[1]) - self.lengths[1]
        self.n_pieces = len(second)
        size = max(map(len, self.lengths))
        digits = [str(i).encode() for i in range(size)]
        self.width = len(digits[-1])
        self.digits = np.frombuffer(b"".join(d.ljust(self.width) for d in digits), np.uint8).reshape(size, self.width)
        self.n_digits = np.array([len(d) for d in digits])

    def encode(self, first: list[str], second: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        a = self.bytes_encoder.encode_ordinary_batch(first, num_threads=1)
        return [np.array(x, np.int64) for x in a], [np.array(x, np.int64) for x in self.piece_encoder.encode(second, num_threads=1)]

    def spells(self, a: np.ndarray, b: np.ndarray, first: bytes, second: bytes) -> bool:
        """Whether the tokens' bytes are those of the texts they came from."""
        if self.lengths[0][a].sum() != len(first) or self.lengths[1][b].sum() != len(second):
            return False
        return self.piece_data[spread(self.piece_starts[b], self.lengths[1][b])].tobytes() == second

    def common_ends(self, a: np.ndarray, b: np.ndarray, lead: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of the tokens that end together; b starts ``lead`` bytes after a."""
        ends, others = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b]) + lead
        at = np.searchsorted(others, ends)
        same = at < len(others)
        same[same] = others[at[same]] == ends[same]
        return np.flatnonzero(same), at[same]

    def links(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * self.n_pieces + b).astype(np.uint32 if len(self.lengths[0]) * self.n_pieces < 1 << 32 else np.uint64)

    def write(self, a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All groups as text, a1,a2|b1;a3|b2; and the end of each token in it.

        i and j hold the last token of each group; no token follows the last group.
        """
        group_a, group_b = (np.repeat(np.arange(len(x)), np.diff(x, prepend=-1)) for x in (i, j))
        ids, mark = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        at_a = np.arange(len(a)) + np.concatenate(([0], j + 1))[group_a]
        at_b = np.arange(len(b)) + i[group_b] + 1
        ids[at_a], ids[at_b] = a, b
        mark[at_a[i]], mark[at_b[j]] = ord("|"), ord(";")
        rows = np.empty((len(ids), self.width + 1), np.uint8)
        rows[:, :-1] = self.digits[ids]
        size = self.n_digits[ids]
        rows[np.arange(len(ids)), size] = mark
        return rows[np.arange(self.width + 1) <= size[:, None]], np.cumsum(size + 1)


NOTHING = np.zeros(0, np.int64)


@dataclass
class Fragment:
    """What a byte range of a text tells about its groups.

    ``bounded``: whether a common end lies in it (the text's start is one too).  If
    not, all its tokens are in ``head``.  ``lead``: bytes from the start of the
    first head token of a to that of b.  ``links`` and ``groups`` are the closed groups'.
    """

    bounded: bool
    lead: int
    head: tuple[np.ndarray, np.ndarray]
    tail: tuple[np.ndarray, np.ndarray]
    links: np.ndarray
    groups: bytes
    n: tuple[int, int]  # tokens in closed groups
    valid: bool = True


def _settle(pair: Pair, bounded: bool, lead: int, a: np.ndarray, b: np.ndarray) -> Fragment:
    """The fragment of two runs of tokens; ``bounded`` if they start at a common end."""
    i, j = pair.common_ends(a, b, lead)
    if not len(i):
        return Fragment(bounded, lead, (NOTHING, NOTHING) if bounded else (a, b), (a, b) if bounded else (NOTHING, NOTHING), NOTHING, b"", (0, 0))
    tail = a[i[-1] + 1:], b[j[-1] + 1:]
    skip = (0, 0) if bounded else (i[0] + 1, j[0] + 1)
    head = a[:skip[0]], b[:skip[1]]
    a, b = a[skip[0]:i[-1] + 1], b[skip[1]:j[-1] + 1]
    i, j = (x[0 if bounded else 1:] - s for x, s in zip((i, j), skip))
    groups = pair.write(a, b, i, j)[0].tobytes() if len(i) else b""
    return Fragment(True, 0 if bounded else lead, head, tail, pair.links(a[i], b[j]), groups, (len(a), len(b)))


def join(pair: Pair, left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges; associative."""
    start = left.tail if left.bounded else left.head
    a, b = (np.concatenate((x, y)) for x, y in zip(start, right.head))
    middle = _settle(pair, left.bounded, 0 if left.bounded else left.lead, a, b)
    out = replace(middle, valid=left.valid and right.valid)
    if left.bounded:
        out.head, out.lead = left.head, left.lead
    out.links = np.concatenate([x.astype(np.int64) for x in (left.links, middle.links, right.links)])
    out.groups = left.groups + middle.groups + right.groups
    out.n = tuple(map(sum, zip(left.n, middle.n, right.n)))
    if right.bounded:
        out.bounded, out.tail = True, right.tail
    return out


def ranges(text: str, size: int) -> Iterator[tuple[str, str, int]]:
    """(text for the first tokenizer, for the second, lead) of consecutive ranges
    of about ``size`` characters.  Each tokenizer's cuts lie where its tokens end
    anyway, so they may differ; without such a place a range runs on."""
    cuts = [(0, 0)]
    for at in range(size, len(text), size):
        found = [p.search(text, max(at, last)) for p, last in zip((BYTE_CUT, PIECE_CUT), cuts[-1])]
        cut = tuple(m.start() if m else len(text) for m in found)
        if cut != cuts[-1]:
            cuts.append(cut)
    if cuts[-1] != (len(text), len(text)):
        cuts.append((len(text), len(text)))
    for (a, b), (a2, b2) in zip(cuts, cuts[1:]):
        lead = len(text[a:b].encode()) - len(text[b:a].encode())
        yield (" " if not a else "") + text[a:a2], text[b + (b > 0):b2], lead


def fragment(pair: Pair, first: str, second: str, lead: int, starts: bool) -> Fragment:
    """The fragment of one range; ``starts``: whether the text starts with it."""
    (a,), (b,) = pair.encode([first], [second])
    whole = f" {second}".encode() if second or starts else b""
    return replace(_settle(pair, starts, lead, a, b), valid=pair.spells(a, b, first.encode(), whole))


FIELDS = ["links", "n_a", "n_b", "groups_sha256", "groups"]
SCHEMA = "links binary, n_a bigint, n_b bigint, groups_sha256 string, groups string"
FRAGMENT = "key string, part bigint, bounded boolean, lead bigint, head_a binary, head_b binary, tail_a binary, tail_b binary, " \
           "links binary, groups binary, n_a bigint, n_b bigint, valid boolean"


def _fragment_row(f: Fragment) -> dict:
    arrays = {"head_a": f.head[0], "head_b": f.head[1], "tail_a": f.tail[0], "tail_b": f.tail[1], "links": f.links}
    return {"bounded": f.bounded, "lead": int(f.lead), **{k: v.astype(np.int64).tobytes() for k, v in arrays.items()},
            "groups": f.groups, "n_a": int(f.n[0]), "n_b": int(f.n[1]), "valid": f.valid}


def _row_fragment(row: dict) -> Fragment:
    a, b, c, d, links = (np.frombuffer(row[k], np.int64) for k in ("head_a", "head_b", "tail_a", "tail_b", "links"))
    return Fragment(row["bounded"], row["lead"], (a, b), (c, d), links, row["groups"], (row["n_a"], row["n_b"]), row["valid"])


def _whole_texts(pair: Pair, texts: list[str], keep_groups: bool) -> list[tuple]:
    """FIELDS of each text; all are settled at once, as each starts and ends at a common end."""
    encoded = pair.encode([" " + t for t in texts], texts)
    valid = [bool(t) and pair.spells(a, b, body, body) for t, a, b in zip(texts, *encoded) for body in [f" {t}".encode()]]
    kept = [[x for x, ok in zip(e, valid) if ok] for e in encoded]
    a, b = (np.concatenate(e or [NOTHING]) for e in kept)
    i, j = pair.common_ends(a, b)
    links = pair.links(a[i], b[j])
    written, ends = pair.write(a, b, i, j) if len(i) else (np.zeros(0, np.uint8), NOTHING)
    stops = [np.cumsum([len(x) for x in e], dtype=np.int64) for e in kept]
    link_stops = np.searchsorted(i, stops[0])
    out, at, before, done = [], 0, 0, 0
    for ok in valid:
        if not ok:
            out.append((b"", 0, 0, "", "" if keep_groups else None))
            continue
        end = int(ends[stops[0][at] + stops[1][at] - 1])
        groups = written[before:end - 1].tobytes()
        out.append((links[done:link_stops[at]].tobytes(), len(kept[0][at]), len(kept[1][at]), hashlib.sha256(groups).hexdigest(),
                    groups.decode() if keep_groups else None))
        at, before, done = at + 1, end, int(link_stops[at])
    return out


def _batch(rows: list[tuple], names: list[str], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)


def _load(spark: SparkSession, path: str) -> bytes:
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def align(docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text", byte_level: str | None = None, pieces: str | None = None,
          groups: bool = True, part_chars: int = PART_CHARS) -> DataFrame:
    """Per row of ``docs``: its id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256 and, with ``groups``, the groups as text.

    A link's count is how often the corpus has it.  n_best counts the text's links
    whose count is the highest of their second token's; count_sum adds all counts.
    Texts that are null, empty or not spelled by their tokens have none: zeros and
    an empty string.  Repeated rows each count and each stay.

    ``byte_level`` and ``pieces`` are paths of the tokenizers' files, by default
    those in the folder TOKENIZER_DIR.  ``folder`` is a new shared folder for the
    aligned texts.  Tokens that end together spell each other's ends, so the
    vocabularies bound the number of different links, whose counts are broadcast.
    """
    spark = docs.sparkSession
    base = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}" if not (byte_level and pieces) else ""
    files = spark.sparkContext.broadcast((_load(spark, byte_level or f"{base}/byte_bpe_50k.json").decode(), _load(spark, pieces or f"{base}/piece_bpe_32k.model")))
    id_type = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))

    @frugal
    def first_pass(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, task, number = Pair(*files.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            schema = pa.schema([batch.schema.field(0), *((n, t) for n, t in zip(
                FIELDS, (pa.binary(), pa.int64(), pa.int64(), pa.string(), pa.string()))), ("key", pa.string()), ("part", pa.int32()), ("first", pa.string()),
                ("second", pa.string()), ("lead", pa.int64())])
            ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            held: list[int] = []
            size = 0
            for i, t in enumerate(texts):
                number += 1
                if len(t) > part_chars:
                    for part, (a, b, lead) in enumerate(ranges(t, part_chars)):
                        yield _batch([(ids[i], *[None] * 5, f"{task}-{number}", part, a, b, lead)], schema.names, schema)
                    continue
                held.append(i)
                size += len(t)
                if size > FLUSH_CHARS:
                    yield _batch([(ids[k], *f) for k, f in zip(held, _whole_texts(pair, [texts[k] for k in held], groups))], schema.names, schema)
                    held, size = [], 0
            if held:
                yield _batch([(ids[k], *f) for k, f in zip(held, _whole_texts(pair, [texts[k] for k in held], groups))], schema.names, schema)

    @frugal
    def encode_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = Pair(*files.value)
        for batch in batches:
            for r in batch.to_pylist():
                f = fragment(pair, r["first"], r["second"], r["lead"], r["part"] == 0)
                yield pa.RecordBatch.from_pylist([{"key": r["key"], "part": r["part"], **_fragment_row(f)}])

    def join_ranges(group: pa.Table) -> pa.Table:
        pair, rows = Pair(*files.value), sorted(group.to_pylist(), key=lambda r: r["part"])
        whole = _row_fragment(rows[0])
        for r in rows[1:]:
            whole = join(pair, whole, _row_fragment(r))
        return pa.Table.from_pylist([{"key": rows[0]["key"], "part": rows[0]["part"] // FAN_IN, **_fragment_row(whole)}])

    @frugal
    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                f = _row_fragment(r)
                text = f.groups[:-1] if f.valid else b""
                yield pa.RecordBatch.from_pylist([{
                    "key": r["key"], "links": f.links.astype(link_type).tobytes() if f.valid else b"", "n_a": f.n[0] * f.valid, "n_b": f.n[1] * f.valid,
                    "groups_sha256": hashlib.sha256(text).hexdigest() if f.valid else "", "groups": text.decode() if groups else None}],
                    pa.schema([("key", pa.string()), ("links", pa.binary()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("groups_sha256", pa.string()), ("groups", pa.string())]))

    rows.mapInArrow(first_pass, f"id {id_type}, {SCHEMA}, key string, part int, first string, second string, lead bigint").write.parquet(f"{folder}/texts")
    table = spark.read.parquet(f"{folder}/texts")
    pair = Pair(*files.value)
    link_type, n_pieces, n_links = pair.links(NOTHING, NOTHING).dtype, pair.n_pieces, len(pair.lengths[1])
    aligned = table.where("key IS NULL").select("id", *FIELDS)
    long = table.where("key IS NOT NULL")
    last = long.agg(F.max("part")).first()[0]
    if last is not None:
        joined = long.select("key", "part", "first", "second", "lead").repartition("key", "part").mapInArrow(encode_ranges, FRAGMENT)
        while last:
            joined = joined.groupBy("key", F.floor(F.col("part") / FAN_IN).alias("up")).applyInArrow(join_ranges, FRAGMENT)
            last //= FAN_IN
        joined.mapInArrow(finish, f"key string, {SCHEMA}").write.parquet(f"{folder}/long_texts")
        whole = long.where("part = 0").select("id", "key").join(spark.read.parquet(f"{folder}/long_texts"), "key")
        aligned = aligned.unionByName(whole.select("id", *FIELDS))

    @frugal
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, times = np.zeros(0, link_type), NOTHING
        for batch in batches:
            links, n = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), link_type), return_counts=True)
            found, where = np.unique(np.concatenate((found, links)), return_inverse=True)
            times = np.bincount(where, np.concatenate((times, n)), len(found)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(times)], ["link", "n"])

    counted = aligned.select("links").mapInArrow(count, "link bigint, n bigint").groupBy("link").agg(F.sum("n").alias("n")).toArrow()
    links, times = counted.column(0).to_numpy(), counted.column(1).to_numpy()
    order = np.argsort(links)
    links, times = links[order], times[order]
    highest = np.zeros(n_links, np.int64)
    np.maximum.at(highest, links % n_pieces, times)
    shared = spark.sparkContext.broadcast((links, times, times == highest[links % n_pieces]))

    @frugal
    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, times, best = shared.value
        for batch in batches:
            own = [np.frombuffer(x, link_type) for x in batch.column(1).to_pylist()]
            at = np.searchsorted(links, np.concatenate([*own, NOTHING]).astype(np.int64))
            ends = np.cumsum([0, *map(len, own)])
            n_best, total = (np.diff(np.concatenate(([0], np.cumsum(x[at], dtype=np.int64)))[ends]) for x in (best, times))
            n = pa.array(np.diff(ends))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), batch.column(3), n, n, pa.array(n_best), pa.array(total), *batch.columns[4:]],
                                             [doc_id, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", *FIELDS[3:]][:7 + len(batch.columns) - 4])

    columns = ["id", "links", "n_a", "n_b", "groups_sha256", *(["groups"] if groups else [])]
    return aligned.select(*columns).mapInArrow(rate, f"`{doc_id}` {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                                                     f"count_sum bigint, groups_sha256 string{', groups string' if groups else ''}")
