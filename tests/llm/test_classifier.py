"""The quality classifier on texts made up for the test."""

import random

from starmart.llm.classifier import fit, score

WORDS = ["river", "stone", "walks", "green", "under", "morning", "letter", "quiet"]


def _text(rng, good):
    words = [rng.choice(WORDS) for _ in range(40)]
    return " ".join(words) + "." if good else " ".join(w + "###" for w in words)


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(5)
    rows = [(i, _text(rng, i % 3 > 0), int(i % 3 > 0)) for i in range(240)]
    rows += [(900, None, 1), (901, "text without a label", None), (0, *rows[0][1:])]
    model = fit(spark.createDataFrame(rows, "doc_id bigint, text string, quality int"))
    new = [(i, _text(rng, i % 2), str(i % 2)) for i in range(60)] + [(70, None, ""), (71, "", ""), (72, " \n", ""), (73, "###" * 300_000, ""), (74, "x", ""), (74, "x", "")]
    docs = spark.createDataFrame(new, "doc_id bigint, text string, score string")
    got = [(r.doc_id, r.score) for r in score(docs, model).collect()]
    assert len(got) == len(new) and all(0 <= s <= 1 for _, s in got)
    assert all((s >= 0.5) == bool(i % 2) for i, s in got if i < 60)
    by_id = dict(got)
    assert by_id[70] == by_id[71] == by_id[72]
    assert score(docs.limit(0), model).count() == 0


def test_without_labels_every_score_is_one_half(spark):
    model = fit(spark.createDataFrame([], "text string, quality int"))
    assert [r.score for r in score(spark.createDataFrame([("a b",)], "text string"), model).collect()] == [0.5]
