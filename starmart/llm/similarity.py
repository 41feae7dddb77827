"""Near-duplicate documents: groups linked by the Jaccard similarity of their shingles.

Method: adaptive multi-match prefixes.  All shingles get one global order, rare
ones first.  If two sets are similar enough, their first few shingles in that
order must share one; with a prefix longer by m - 1 they must share m.  Each
document takes the m whose prefix promises the fewest candidates, by the estimated
frequency of its shingles, and a pair is compared only if it shares the smaller m.

Copies with equal sets are one class from the start.  Each class is compared with
a central member of its candidates first, and later pairs only while they are in
different groups.  Prefixes cannot tell the members of a large group of near copies
apart, since they all share most shingles.  Such members are described by their
difference from one central set instead: two of them can only be similar if their
differences overlap, and those are short and mostly rare.  So no link between groups
is lost, and a large group never needs all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import BYTE_VALUES, RangeHash, Words, chunks, frugal, mix, spread, window_starts
from starmart.llm.repeats import FLUSH_ENTRIES, bucket_count, pack, unpack
from starmart.operators.graph import connected_components

SLOT_BITS = 18
SLOT_PARTS = 64
MAX_MATCHES = 4
#: Larger groups around one central set are compared by their differences from it.
DIRECT_MEMBERS = 64
#: Copies of each central set, so that the members of one group spread over tasks.
LANES = 32
#: Words of 64 bits in the parity map of a difference.
PARITY_WORDS = 8
#: Stands for members outside the large groups.
FREE = -(1 << 63)
#: Up to so many ids (16 MB at most) are broadcast to the texts.
BROADCAST_IDS = 1 << 21

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, text after text and sorted, and their bounds."""
    words = Words(data, offsets)
    hashes = RangeHash(BYTE_VALUES[LOWER[data]])(words.starts, words.ends)
    ranges, bounds = RangeHash(hashes), words.bounds
    starts = window_starts(bounds, size)
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < size))
    text = np.concatenate((np.searchsorted(bounds, starts, "right") - 1, short))
    keys = np.concatenate((ranges(starts, starts + size), ranges(bounds[short], bounds[short + 1])))
    order = np.lexsort((keys, text))
    text, keys = text[order], keys[order]
    new = np.concatenate(([True], (text[1:] != text[:-1]) | (keys[1:] != keys[:-1])))[:len(keys)]
    return keys[new], np.searchsorted(text[new], np.arange(len(offsets)))


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _signatures(keys: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums over each set, equal for equal sets."""
    out = []
    for salt in (0x9E3779B97F4A7C15, 0xD1342543DE82EF95):
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(keys ^ np.uint64(salt)))))
        out.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
    return out[0], out[1]


def _summaries(rows: DataFrame, size: int) -> DataFrame:
    """A row per document (id, n, a, b), and per task the counts of shingles by slot."""

    @frugal
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n", "a", "b", "part", "counts"]
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column(1)):
                keys, bounds = shingle_sets(data, offsets, size)
                total += np.bincount(_slots(keys), minlength=len(total))
                a, b = _signatures(keys, bounds)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], *(pa.array(x, pa.int64()) for x in (np.diff(bounds), a, b)),
                                                  pa.nulls(end - first, pa.int32()), pa.nulls(end - first, pa.binary())], names)
        parts = total.reshape(SLOT_PARTS, -1)
        yield pa.RecordBatch.from_arrays([*[pa.nulls(SLOT_PARTS, pa.int64())] * 4, pa.array(range(SLOT_PARTS), pa.int32()),
                                          pa.array([p.tobytes() for p in parts], pa.binary())], names)

    return rows.mapInArrow(run, "id bigint, n bigint, a bigint, b bigint, part int, counts binary").checkpoint()


def _frequencies(summaries: DataFrame) -> np.ndarray:
    """Counts of all documents' shingles by slot, added up in two steps."""

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.int64) for c in group.column("counts").to_pylist())
        return pa.table({"part": group.column("part")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "part int, counts binary"
    lanes = summaries.where("part is not null").select("part", "counts", (F.spark_partition_id() % 64).alias("lane"))
    rows = lanes.groupBy("part", "lane").applyInArrow(add, schema).groupBy("part").applyInArrow(add, schema).collect()
    total = np.zeros((SLOT_PARTS, (1 << SLOT_BITS) // SLOT_PARTS), np.int64)
    for r in rows:
        total[r["part"]] = np.frombuffer(r["counts"], np.int64)
    return total.reshape(-1)


def prefixes(keys: np.ndarray, bounds: np.ndarray, frequency: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of each set's prefix shingles, and the matches that each set asks for.

    ``frequency`` estimates in how many other sets a shingle of a slot stands.
    """
    n = np.diff(bounds)
    common = frequency[_slots(keys)]
    order = np.lexsort((keys, common, np.repeat(np.arange(len(n)), n)))
    cost = np.concatenate(([0.0], np.cumsum(common[order] + 1)))
    shortest = n - -(-percent * n // 100)
    best, matches = np.full(len(n), np.inf), np.ones(len(n), np.int64)
    for m in range(1, MAX_MATCHES + 1):
        length = shortest + m
        candidates = np.where(length <= n, (cost[np.minimum(bounds[:-1] + length, bounds[1:])] - cost[bounds[:-1]]) / m**2, np.inf)
        better = candidates < best
        best, matches = np.where(better, candidates, best), np.where(better, m, matches)
    return order[spread(bounds[:-1], np.minimum(shortest + matches, n))], matches


def _shared_prefixes(rows: DataFrame, frequency: np.ndarray, size: int, percent: int, buckets: int) -> DataFrame:
    """(token, a, m): prefix shingles that stand in several classes, by signature."""
    shared = rows.sparkSession.sparkContext.broadcast(np.maximum(frequency - np.median(frequency), 0))

    def distinct(token: np.ndarray, a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order of the distinct pairs by token, and each one's place among its token's."""
        order = np.lexsort((a, token))
        t, s = token[order], a[order]
        order = order[np.concatenate(([True], (t[1:] != t[:-1]) | (s[1:] != s[:-1])))[:len(order)]]
        t = token[order]
        head = np.flatnonzero(np.concatenate(([True], t[1:] != t[:-1])))[:len(t)]
        return order, np.arange(len(t)) - np.repeat(head, np.diff(np.append(head, len(t))))

    def emit(token: np.ndarray, a: np.ndarray, m: np.ndarray) -> pa.RecordBatch:
        order, place = distinct(token, a)
        token, a, m = token[order], a[order], m[order]
        # Two classes per token tell its bucket that it is shared; the others are settled here.
        settled = place >= 2
        key = np.where(settled, a % buckets, (token % np.uint64(buckets)).astype(np.int64))
        return pa.RecordBatch.from_arrays(pack(key, [token, a, m.astype(np.uint8), settled]), ["bucket", "token", "a", "m", "settled"])

    @frugal
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        total = 0
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(1)):
                keys, bounds = shingle_sets(data, offsets, size)
                index, matches = prefixes(keys, bounds, shared.value, percent)
                text = np.searchsorted(bounds, index, "right") - 1
                held.append((keys[index], _signatures(keys, bounds)[0][text], matches[text]))
                total += len(index)
                if total >= FLUSH_ENTRIES:
                    yield emit(*map(np.concatenate, zip(*held)))
                    held, total = [], 0
        if total:
            yield emit(*map(np.concatenate, zip(*held)))

    def match(group: pa.Table) -> pa.Table:
        token, a, m, settled = (unpack(group.column(i), t) for i, t in enumerate((np.uint64, np.int64, np.uint8, np.bool_), 1))
        open_ = np.flatnonzero(~settled)
        order, place = distinct(token[open_], a[open_])
        several = np.isin(token[open_][order], token[open_][order][place > 0])
        keep = np.concatenate((np.flatnonzero(settled), open_[order][several]))
        return pa.table({"token": token[keep].view(np.int64), "a": a[keep], "m": m[keep].astype(np.int32)})

    return rows.mapInArrow(scan, "bucket bigint, token binary, a binary, m binary, settled binary") \
        .groupBy("bucket").applyInArrow(match, "token bigint, a bigint, m int").distinct()


def _with_sets(rows: DataFrame, size: int) -> DataFrame:
    """(id, set): each document's sorted shingle hashes as bytes."""

    @frugal
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column(1)):
                keys, bounds = shingle_sets(data, offsets, size)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.array(
                    [keys[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())], ["id", "set"])

    return rows.mapInArrow(run, "id bigint, set binary")


def _sets_of(ids: DataFrame, rows: DataFrame, size: int) -> DataFrame:
    """(id, set) of some documents.  Few ids are broadcast, so only their texts leave the scan."""
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return _with_sets(rows.join(ids, "id"), size).checkpoint()


def _similar(pairs: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (x, y) whose sets are similar enough, by exact intersection."""
    sets = _sets_of(pairs.select(F.explode(F.array("x", "y")).alias("id")).distinct(), rows, size)

    @frugal
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                both = np.sort(np.concatenate((np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64))))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["x", "y"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(sets.select(F.col("id").alias("x"), F.col("set").alias("one")), "x") \
        .join(sets.select(F.col("id").alias("y"), F.col("set").alias("two")), "y") \
        .select("x", "y", "one", "two").mapInArrow(run, "x bigint, y bigint")


def _promising(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs (x, y) that share enough prefix shingles and are of similar size."""
    return pairs.groupBy("x", "y").agg(F.count("*").alias("shared"), F.min(F.least("mx", "my")).alias("m"),
                                       F.first("nx").alias("nx"), F.first("ny").alias("ny")) \
        .where((F.col("shared") >= F.col("m")) & (100 * F.least("nx", "ny") >= percent * F.greatest("nx", "ny")))


def _leaders(placed: DataFrame, percent: int) -> DataFrame:
    """(x, y): for each class the heaviest class of one of its tokens, the one with most tokens in common."""
    heaviest = placed.groupBy("token").agg(F.max(F.struct("weight", "id", "m", "n")).alias("l"))
    pairs = placed.join(heaviest, "token").where("id != l.id") \
        .select(F.col("id").alias("x"), F.col("l.id").alias("y"), F.col("m").alias("mx"), F.col("l.m").alias("my"),
                F.col("n").alias("nx"), F.col("l.n").alias("ny"))
    best = F.max(F.struct("shared", "y"))["y"]
    return _promising(pairs, percent).groupBy("x").agg(best.alias("y"))


def _large_groups(labels: DataFrame, leaders: DataFrame) -> DataFrame:
    """(id, component, centre, home): members of large groups around one central class.

    A component belongs to that of its heaviest member's leader, and so on for a few
    steps; leaders are always heavier.  ``home`` is the component of the centre.
    """
    tops = labels.groupBy("component").agg(F.max(F.struct("weight", "node"))["node"].alias("top"))
    above = leaders.join(labels.select(F.col("node").alias("y"), F.col("component").alias("above")), "y").select(F.col("x").alias("top"), "above")
    parents = tops.join(above, "top", "left").select("component", F.coalesce("above", "component").alias("home")).checkpoint()
    further = parents.select(F.col("component").alias("home"), F.col("home").alias("next"))
    for _ in range(3):
        parents = parents.join(further, "home").select("component", F.col("next").alias("home"))
    members = labels.join(parents, "component").join(tops.select(F.col("component").alias("home"), F.col("top").alias("centre")), "home") \
        .select(F.col("node").alias("id"), "component", "centre", "home").checkpoint()
    large = members.groupBy("centre").agg(F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high")) \
        .where((F.col("members") > DIRECT_MEMBERS) & (F.col("low") != F.col("high")))
    return members.join(large.select("centre"), "centre").select("id", "component", "centre", "home").checkpoint()


def difference_prefix(own: np.ndarray, centre: np.ndarray, frequency: np.ndarray, percent: int, at_home: bool) -> tuple[np.ndarray, int, int, bool, bool]:
    """How a set is found by its difference from a central one: (the difference in
    the order of its centre, short prefix, long prefix, linked, outside).

    A set is outside if it neither links to the centre nor is ``at_home``, in the
    centre's component.  Of two similar sets in different components one is outside.
    Then the short prefix of one meets the long prefix of another one that is
    outside; if both are, the short prefix is that of the smaller difference.
    ``percent`` must be over 50.
    """
    n, m = len(own), len(centre)
    difference = np.setxor1d(own, centre, assume_unique=True)
    d = len(difference)
    # Additions first, rare ones leading; then what the set lacks, seldom missing shingles leading.
    common = frequency[_slots(difference)]
    lacking = np.isin(difference, centre, assume_unique=True)
    order = np.lexsort((difference, np.where(lacking, -common, common), lacking))
    shared = (n + m - d) // 2
    linked = 100 * shared >= percent * (n + m - shared)
    outside = not linked and not at_home
    if outside:
        # A similar set differs from this one in so many shingles at most.
        limit = n * (100 - percent) // percent
        short, long = min(d, limit // 2 + 1), min(d, limit + 1)
    else:
        overlap = (d * (100 + percent) + (m - n) * (100 - percent)) // (2 * (100 + percent)) + 1
        short = long = max(0, d - overlap + 1)
    return difference[order], short, long, linked, outside


def parity_map(difference: np.ndarray) -> np.ndarray:
    """Whether each slot holds an odd number of items.  Two maps differ in no more bits than the sets in items."""
    odd = np.bincount((difference & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _pairs_by_difference(members: DataFrame, rows: DataFrame, frequency: np.ndarray, size: int, percent: int) -> DataFrame:
    """Candidate pairs (x, y) in different components of the same large group."""
    counts = rows.sparkSession.sparkContext.broadcast(frequency)
    sets = _sets_of(members.select("id").union(members.select("centre")).distinct(), rows, size)
    lanes = F.explode(F.array(*map(F.lit, range(LANES)))).alias("lane")
    centres = members.select("centre").distinct().join(sets.withColumnsRenamed({"id": "centre", "set": "base"}), "centre").select("centre", "base", lanes)
    parity = [f"p{i}" for i in range(PARITY_WORDS)]
    names = ["id", "component", "centre", "token", "short", "outside", "n", "d", *parity]

    @frugal
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, lengths, facts = [], [], []
            shorts, links = [], []
            for r in batch.to_pylist():
                own, base = (np.frombuffer(r[c], np.uint64) for c in ("set", "base"))
                at_home = r["component"] == r["home"]
                difference, short, long, linked, outside = difference_prefix(own, base, counts.value, percent, at_home)
                link = linked and not at_home
                tokens.append(difference[:long])
                shorts.append(np.arange(long) < short)
                lengths.append(long)
                facts.append((r["id"], r["component"], r["centre"], outside, len(own), len(difference), *parity_map(difference)))
                links.append(link)
            if not facts:
                continue
            table = np.array(facts, np.int64)
            index = np.repeat(np.arange(len(facts)), lengths)
            to_centre = np.flatnonzero(links)
            every = np.concatenate((index, to_centre))
            token = pa.array(np.concatenate((*tokens, np.zeros(len(to_centre), np.uint64))).view(np.int64), mask=np.arange(len(every)) >= len(index))
            short = pa.array(np.concatenate((*shorts, np.zeros(len(to_centre), bool))))
            column = [pa.array(c) for c in table[every].T]
            yield pa.RecordBatch.from_arrays([*column[:3], token, short, column[3].cast(pa.bool_()), *column[4:]], names)

    schema = "id bigint, component bigint, centre bigint, token bigint, short boolean, outside boolean, n bigint, d bigint, " + ", ".join(f"{p} bigint" for p in parity)
    found = members.join(sets, "id").withColumn("lane", F.pmod(F.xxhash64("id"), F.lit(LANES)).cast("int")).join(centres, ["centre", "lane"]) \
        .select("id", "component", "centre", "home", "set", "base").mapInArrow(run, schema).checkpoint()
    prefixes_ = found.where("token is not null")
    one = prefixes_.where("short").withColumnsRenamed({c: f"{c}x" for c in names if c not in ("centre", "token")})
    two = prefixes_.where("outside").withColumnsRenamed({c: f"{c}y" for c in names if c not in ("centre", "token")})
    apart = sum((F.bit_count(F.col(f"{p}x").bitwiseXOR(F.col(f"{p}y"))) for p in parity), F.lit(0))
    pairs = one.join(two, ["centre", "token"]).where(
        (F.col("componentx") != F.col("componenty"))
        & (~F.col("outsidex") | (F.struct("dx", "idx") < F.struct("dy", "idy")))
        & (100 * F.least("nx", "ny") >= percent * F.greatest("nx", "ny"))
        & (apart * (100 + percent) <= (F.col("nx") + F.col("ny")) * (100 - percent)))
    return pairs.select(F.col("idx").alias("x"), F.col("idy").alias("y")) \
        .unionByName(found.where("token is null").select(F.col("id").alias("x"), F.col("centre").alias("y")))


def _pairs_by_prefix(placed: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (x, y) in different components that are not in the same large group."""
    families = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.collect_set("centre").alias("centres")) \
        .where((F.col("low") != F.col("high")) & ((F.size("centres") > 1) | F.array_contains("centres", F.lit(FREE)))).select("token", "centres")
    partners = F.filter("centres", lambda c: (c > F.col("centre")) | ((c == FREE) & (F.col("centre") == FREE)))
    columns = ("id", "component", "m", "n")
    one = placed.join(families, "token").select("token", *(F.col(c).alias(f"{c}x") for c in columns), F.explode(partners).alias("centre"))
    two = placed.select("token", *(F.col(c).alias(f"{c}y") for c in columns), "centre")
    pairs = one.join(two, ["token", "centre"]).where(
        (F.col("componentx") != F.col("componenty")) & ((F.col("centre") != FREE) | (F.col("idx") < F.col("idy")))
        & (100 * F.least("nx", "ny") >= percent * F.greatest("nx", "ny")))
    pairs = pairs.select(F.least("idx", "idy").alias("x"), F.greatest("idx", "idy").alias("y"), "mx", "my", "nx", "ny")
    return _promising(pairs, percent).select("x", "y")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Two documents link when their sets of ``size``-word shingles (A-Z lower-cased)
    have a Jaccard similarity of ``percent`` or more; a component is all that links
    reach, named by its smallest id.  A text of fewer words is one shingle; one
    without words, or null, links with nothing.  Ids are integers, unique but for
    copies of a row; a document without an id has no component.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    summaries = _summaries(rows, size)
    documents = summaries.where("part is null").select("id", "n", "a", "b")
    classes = documents.where("n > 0 and id is not null").groupBy("a", "b", "n").agg(F.min("id").alias("id"))
    buckets = bucket_count(docs)
    frequency = _frequencies(summaries)
    tokens = _shared_prefixes(rows.where(F.col("id").isNotNull()), frequency, size, percent, buckets)
    postings = tokens.join(classes.select("a", "n", "id"), "a").select("token", "id", "m", "n").checkpoint()
    # Whoever shares fewer tokens than any of its partners asks for has no candidate.
    asked = postings.groupBy("token").agg(F.min("m").alias("least"))
    members = postings.join(asked, "token").groupBy("id").agg(F.count("*").alias("weight"), F.min("least").alias("least")) \
        .where("weight >= least").select("id", "weight").checkpoint()
    postings = postings.join(members.select("id"), "id").checkpoint()
    tested = spark.createDataFrame([], "x bigint, y bigint")
    labels = members.select(F.col("id").alias("node"), F.col("id").alias("component"), "weight")

    def compare(pairs: DataFrame) -> None:
        """Test new pairs and merge the components that they link."""
        nonlocal tested, labels
        found = pairs.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct() \
            .join(tested, ["x", "y"], "left_anti").checkpoint()
        tested = tested.unionByName(found)
        new = _similar(found, rows, size, percent).checkpoint()
        if not new.isEmpty():
            # A link from each member to its component stands for all earlier ones.
            known = labels.where("node != component").select(F.col("node").alias("x"), F.col("component").alias("y"))
            merged = connected_components(known.unionByName(new), "x", "y", unroll=2)
            labels = members.withColumnRenamed("id", "node").join(merged, "node", "left") \
                .select("node", F.coalesce("component", "node").alias("component"), "weight").checkpoint()

    leaders = _leaders(postings.join(members, "id"), percent).checkpoint()
    compare(leaders)
    # Up to 50 %, similar sets may differ from a centre in different shingles, so all pairs go by prefixes.
    large = _large_groups(labels, leaders) if percent > 50 else members.limit(0).selectExpr("id", "id component", "id centre", "id home")
    compare(_pairs_by_difference(large, rows, frequency, size, percent))
    placed = postings.join(labels.withColumnRenamed("node", "id"), "id").join(large.select("id", "centre"), "id", "left")
    compare(_pairs_by_prefix(placed.drop("weight").fillna(FREE, ["centre"]).checkpoint(), percent))
    component = labels.select(F.col("node").alias("class"), "component")
    named = classes.withColumnRenamed("id", "class").join(component, "class", "left") \
        .select("a", "b", "n", F.coalesce("component", "class").alias("component"))
    return documents.join(named, ["a", "b", "n"], "left") \
        .select(F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
