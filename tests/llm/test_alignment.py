"""Aligned tokens against groups found one by one, on texts made up for the test."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from starmart.llm.alignment import Pair, align, fragment, join, ranges

TEXTS = ["One token, two tokens; naïve café 12345.", "line one\nline two\n\n  indented  twice ", "日本語 and русский mixed", "<|endoftext|> is plain text here",
         "x", " ", "don't won't I'll", "aaaa" * 50, None, "", "a ▁ mark that reads as a space", "x", "word " * 400]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def _groups(files, text):
    """Groups as lists of ids, walking both token sequences."""
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    pair = Pair(open(files[0]).read(), open(files[1], "rb").read())
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    groups, i, j, end_a, end_b = [([], [])], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if end_a <= end_b and i < len(a):
            groups[-1][0].append(a[i])
            end_a, i = end_a + int(pair.lengths[0][a[i]]), i + 1
        else:
            groups[-1][1].append(b[j])
            end_b, j = end_b + int(pair.lengths[1][b[j]]), j + 1
        if end_a == end_b:
            groups.append(([], []))
    return groups[:-1]


@pytest.mark.parametrize("part_chars", [1 << 16, 30])
def test_groups_and_counts_match_a_walk(spark, tmp_path, files, part_chars):
    rows = [(i, t, "other") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, links string").repartition(3)
    expected = {i: _groups(files, t) if t and "▁" not in t else [] for i, t, _ in rows}
    links = {i: [(a[-1], b[-1]) for a, b in g] for i, g in expected.items()}
    count = Counter(x for found in links.values() for x in found)
    highest = {b: max(n for (_, b2), n in count.items() if b2 == b) for _, b in count}
    got = {r.doc_id: r for r in align(docs, str(tmp_path / "aligned"), part_chars=part_chars).collect()}
    assert len(got) == len(rows)
    for i, groups in expected.items():
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        r = got[i]
        assert (r.groups, r.groups_sha256) == (text, hashlib.sha256(text.encode()).hexdigest() if text else "")
        assert (r.n_a, r.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert r.n_groups == r.n_links == len(groups)
        assert r.n_best == sum(count[x] == highest[x[1]] for x in links[i])
        assert r.count_sum == sum(count[x] for x in links[i])


def test_fragments_join_in_any_order(files):
    pair = Pair(open(files[0]).read(), open(files[1], "rb").read())
    rng = random.Random(3)
    text = " ".join("".join(rng.choice("abé1.,\n") for _ in range(rng.randint(1, 9))) for _ in range(300))
    whole = fragment(pair, " " + text, text, 0, True)
    for size in (5, 40, 333):
        parts = [fragment(pair, a, b, lead, i == 0) for i, (a, b, lead) in enumerate(ranges(text, size))]
        assert len(parts) > 3
        while len(parts) > 1:
            at = rng.randrange(len(parts) - 1)
            parts[at:at + 2] = [join(pair, *parts[at:at + 2])]
        assert (parts[0].groups, parts[0].n, parts[0].valid) == (whole.groups, whole.n, True)
        assert parts[0].links.tolist() == whole.links.tolist()


def test_nothing_to_align(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert align(empty, str(tmp_path / "none")).count() == 0
    silent = spark.createDataFrame([(None, None), (2, "")], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.n_a, r.groups_sha256) for r in align(silent, str(tmp_path / "silent")).collect()) == [(0, 0, ""), (2, 0, "")]
