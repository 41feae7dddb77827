"""The conversation trie against plain recursion, on turns made up for the test."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from starmart.llm import tries
from starmart.llm.tries import conversation_trie, subtree_totals


def _turns():
    """(conv_id, turn, role, text) of conversations that share beginnings."""
    rng = random.Random(2)
    rows = []
    for c in range(40):
        length = rng.choice([1, 2, 3, 5, 8]) if c else 60
        rows += [(c, t, rng.choice(["user", "user", None]), rng.choice(["hello", "hello", "héllo", "", None])) for t in range(length)]
    return rows + [(50, None, "user", "hello"), (50, 0, "user", "x"), (50, 0, "user", "x"), (50, 0, "user", "a"), (None, 1, "user", "hello")]


def _expected(rows, silent=()):
    of = defaultdict(list)
    for c, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        of[c].append((role or "", text or ""))
    of |= {c: [] for c in silent}
    members = defaultdict(list)
    for c, turns in of.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals, out = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
        ends = ",".join(str(c) for c in sorted(members[node]) if len(of[c]) == len(node))
        out[min(members[node]), len(node)] = (min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), *totals[node],
                                              hashlib.sha256(ends.encode()).hexdigest())
    return out


def _found(df):
    return {(r.conv_id, r.depth): tuple(r[2:]) for r in df.collect()}


def test_trie_matches_recursion(spark, monkeypatch):
    monkeypatch.setattr(tries, "BLOCK_TURNS", 7)
    turns = spark.createDataFrame([(*r, "other") for r in _turns()], "conv_id bigint, turn int, role string, text string, depth string").repartition(5)
    assert _found(conversation_trie(turns)) == _expected(_turns())
    more = spark.createDataFrame([(3,), (70,), (71,), (None,)], "conv_id bigint")
    assert _found(conversation_trie(turns, more)) == _expected(_turns(), silent=(70, 71))


def test_no_conversations_give_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")).count() == 0


def test_totals_of_a_long_chain_with_side_branches(spark):
    # Node i hangs under i - 1; every tenth one has a leaf of its own.
    chain = spark.range(500).select(F.col("id").alias("node"), F.when(F.col("id") > 0, F.col("id") - 1).alias("parent"), F.lit(1).cast("long").alias("v"))
    leaves = spark.range(0, 500, 10).select((F.col("id") + 1000).alias("node"), F.col("id").alias("parent"), F.lit(5).cast("long").alias("v"))
    got = {r.node: r.v for r in subtree_totals(chain.unionByName(leaves), ["v"]).collect()}
    assert len(got) == 550
    assert all(got[i] == 500 - i + 5 * sum(k >= i for k in range(0, 500, 10)) for i in range(500))
