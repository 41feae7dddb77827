"""Prefix trie of conversations, with totals over every subtree.

Conversations that start with the same turns share a node for each of them, so a
node's members tell how often its prefix is repeated and what a cache would save.

Subtree totals come from a parallel contraction of the tree.  Each round first
compresses: every unary chain is skipped by pointer doubling, in a logarithmic
number of joins.  Then it rakes: all leaves are settled and added to their parents.
At least half of the nodes leave per round, however deep the tree.  Afterwards the
rounds are undone from last to first, which gives the skipped nodes their totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from starmart.operators.keys import assign_dense_keys
from starmart.session import checkpoint_dir

BLOCK_TURNS = 1024
FLUSH_BYTES = 1 << 20


def subtree_totals(tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """(node, *values): each value summed over the node and all below it.

    ``tree`` holds one row per node: ``node``, its ``parent`` (NULL at a root)
    and the non-NULL values.  Every parent is a node, and there are no cycles.
    """
    checkpoint_dir(tree.sparkSession)

    def plus(other: str) -> list[Column]:
        return [(F.col(v) + F.coalesce(F.col(f"{other}{v}"), F.lit(0))).alias(v) for v in values]

    live = tree.select("node", "parent", *values).checkpoint()
    settled, skipped = [], []
    while not live.isEmpty():
        children = live.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n"), F.min("node").alias("child"))
        state = live.join(children, "node", "left").checkpoint()
        unary = state.where("n = 1 AND parent IS NOT NULL")
        rest = state.where("n IS NULL OR n > 1 OR parent IS NULL")
        chains = _skip_chains(unary, values)
        if chains is not None:
            skipped.append(chains.select("node", "next", *values))
            # The first node of a chain hands its parent and the chain's sum to the node below the chain.
            first = chains.join(unary.select(F.col("child").alias("node")), "node", "left_anti") \
                .select(F.col("next").alias("node"), F.col("parent").alias("above"), *(F.col(v).alias(f"chain_{v}") for v in values))
            rest = rest.join(first, "node", "left").withColumn("parent", F.coalesce("above", "parent"))
        else:
            rest = rest.select("*", *(F.lit(0).alias(f"chain_{v}") for v in values))
        rest = rest.checkpoint()
        settled.append(rest.where("n IS NULL").select("node", *values))
        passed = rest.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
            *(F.sum(F.coalesce(F.col(f"chain_{v}"), F.lit(0)) + F.when(F.col("n").isNull(), F.col(v)).otherwise(0)).alias(f"below_{v}") for v in values))
        live = rest.where("n IS NOT NULL").select("node", "parent", *values).join(passed, "node", "left").select("node", "parent", *plus("below_")).checkpoint()
    totals = tree.select("node", *values).limit(0)
    for part in settled:
        totals = totals.unionByName(part)
    for chains in reversed(skipped):
        below = totals.select(F.col("node").alias("next"), *(F.col(v).alias(f"next_{v}") for v in values))
        totals = totals.unionByName(chains.join(below, "next").select("node", *plus("next_"))).checkpoint()
    return totals


def _skip_chains(unary: DataFrame, values: Sequence[str]) -> DataFrame | None:
    """Per node with one child: the first node below without just one (``next``),
    and the values from the node down to there.  None if there is no such node."""
    if unary.isEmpty():
        return None
    chains = unary.select("node", "parent", F.col("child").alias("next"), *values, F.lit(False).alias("done"))
    while True:
        ahead = chains.select(F.col("node").alias("next"), F.col("next").alias("beyond"), *(F.col(v).alias(f"next_{v}") for v in values))
        open_ = chains.where("NOT done").join(ahead, "next", "left")
        moved = open_.select("node", "parent", F.coalesce("beyond", "next").alias("next"),
                             *((F.col(v) + F.coalesce(F.col(f"next_{v}"), F.lit(0))).alias(v) for v in values), F.col("beyond").isNull().alias("done"))
        chains = chains.where("done").unionByName(moved).checkpoint()
        if chains.where("NOT done").isEmpty():
            return chains


def number_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conversation, position, turns, role, text): turns numbered from 1 in order
    of ``turn``, NULL first, then role and text.  Missing roles and texts are empty.

    Numbers come from one global order over ranges, so a conversation that holds
    much of the table is spread over many tasks.
    """
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = assign_dense_keys(rows, ["conversation", "turn", "role", "text"], "rank", num_partitions=tasks)
    first = ranked.groupBy("conversation").agg(F.min("rank").alias("first"), F.count("*").alias("turns"))
    return ranked.join(first, "conversation").select("conversation", (F.col("rank") - F.col("first") + 1).alias("position"), "turns", "role", "text")


def _prefixes(numbered: DataFrame) -> DataFrame:
    """Adds the key of the prefix that ends with each turn (k1, k2) and of the one before (p1, p2).

    A key is the XOR of hashes of (position, turn).  Keys are built block by
    block, so that a long conversation needs no task of its own.
    """
    digest = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    block = F.floor((F.col("position") - 1) / BLOCK_TURNS)
    rows = numbered.select("conversation", "position", "turns", digest.alias("digest"), F.octet_length("text").cast("long").alias("size"), block.alias("block")) \
        .select("*", F.xxhash64("position", "digest").alias("h1"), F.xxhash64("digest", "position").alias("h2"))
    sums = rows.groupBy("conversation", "block").agg(*(F.bit_xor(h).alias(h) for h in ("h1", "h2")))
    before = Window.partitionBy("conversation").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("conversation", "block", *(F.coalesce(F.bit_xor(h).over(before), F.lit(0)).alias(f"s{h[1]}") for h in ("h1", "h2")))
    within = Window.partitionBy("conversation", "block").orderBy("position")
    keys = rows.select("*", *(F.bit_xor(h).over(within).alias(f"w{h[1]}") for h in ("h1", "h2"))).join(starts, ["conversation", "block"])
    return keys.select("conversation", "position", "turns", "digest", "size", *(F.col(f"s{i}").bitwiseXOR(F.col(f"w{i}")).alias(f"k{i}") for i in (1, 2)), "h1", "h2") \
        .select("*", *(F.col(f"k{i}").bitwiseXOR(F.col(f"h{i}")).alias(f"p{i}") for i in (1, 2)))


def _end_digests(ends: DataFrame) -> DataFrame:
    """(k1, k2, depth, ends_sha256): digest of each node's ascending ids, joined by commas.

    Ids are packed in order, range by range, so a node at which a third of all
    conversations end sends a few long strings and is digested as a stream.
    """
    keys = ["k1", "k2", "depth"]

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, first, held, size = None, None, [], 0

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{**dict(zip(keys, node)), "first": first, "ids": ",".join(held)}],
                                              pa.schema([("k1", pa.int64()), ("k2", pa.int64()), ("depth", pa.int64()), ("first", pa.int64()), ("ids", pa.string())]))

        for batch in batches:
            for *key, conversation in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (key != node or size > FLUSH_BYTES):
                    yield out()
                    held, size = [], 0
                if not held:
                    node, first = key, conversation
                held.append(str(conversation))
                size += len(held[-1])
        if held:
            yield out()

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("k1", pa.int64()), ("k2", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
        node, state, done = None, None, []
        for batch in batches:
            for *key, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append({**dict(zip(keys, node)), "ends_sha256": state.hexdigest()})
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
        if node is not None:
            yield pa.RecordBatch.from_pylist([{**dict(zip(keys, node)), "ends_sha256": state.hexdigest()}], schema)

    order = [*keys, "conversation"]
    packed = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order) \
        .mapInArrow(pack, "k1 bigint, k2 bigint, depth bigint, first bigint, ids string")
    return packed.repartition(*keys).sortWithinPartitions(*keys, "first").mapInArrow(digest, "k1 bigint, k2 bigint, depth bigint, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn",
                      role: str = "role", text: str = "text") -> DataFrame:
    """One row per node of the trie of all conversations.

    A node is a distinct sequence of first turns; its members are the conversations
    that start with it.  Columns: conv_id, the smallest member, and depth, which
    name the node; parent_conv_id; n_convs; n_children; n_leaves, the childless nodes
    in its subtree; saved_tokens, summed over its subtree: members but one times the
    bytes of the last text; ends_sha256, digest of the members that end there.

    Ids are integers; turns without one are left out.  Turns are ordered by
    ``turn``, NULL first, then by role and text; repeated turns all count.
    ``conversations`` may name more conversations, without any turn: members of the
    root alone.  Without any conversation there is no node.  Other columns are ignored.
    """
    checkpoint_dir(turns.sparkSession)
    turns = turns.where(F.col(conversation).isNotNull())
    rows = _prefixes(number_turns(turns, conversation, turn, role, text)).checkpoint()
    lone = turns.select(F.col(conversation).alias("conversation"))
    if conversations is not None:
        lone = lone.unionByName(conversations.select(F.col(conversation).alias("conversation")).dropna())
    everyone = lone.distinct()
    root = everyone.agg(F.min("conversation").alias("conversation"), F.count("*").alias("n_convs")).where("n_convs > 0") \
        .select(F.lit(0).cast("long").alias("depth"), *(F.lit(0).cast("long").alias(k) for k in ("k1", "k2")),
                *(F.lit(None).cast("long").alias(k) for k in ("p1", "p2")), "conversation", "n_convs", F.lit(0).cast("long").alias("size"))
    same = F.when(F.min("digest") != F.max("digest"), F.raise_error(F.lit("different turns share a prefix key")).cast("long"))
    nodes = rows.groupBy(F.col("position").alias("depth"), "k1", "k2").agg(
        F.min("p1").alias("p1"), F.min("p2").alias("p2"), F.min("conversation").alias("conversation"), F.count("*").alias("n_convs"),
        F.coalesce(same, F.max("size")).alias("size")).unionByName(root)
    nodes = nodes.withColumn("node", F.struct("conversation", "depth")).checkpoint()
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("node").alias("parent"))
    tree = nodes.join(above, ["depth", "p1", "p2"], "left").checkpoint()

    children = tree.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = tree.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).checkpoint()
    totals = subtree_totals(tree.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                                        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    silent = everyone.join(rows.select("conversation").distinct(), "conversation", "left_anti") \
        .select("conversation", *(F.lit(0).cast("long").alias(k) for k in ("depth", "k1", "k2")))
    ends = rows.where("position = turns").select("conversation", F.col("position").alias("depth"), "k1", "k2").unionByName(silent)
    return tree.join(totals, "node").join(_end_digests(ends), ["k1", "k2", "depth"], "left").select(
        F.col("conversation").alias("conv_id"), "depth", F.col("parent.conversation").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
