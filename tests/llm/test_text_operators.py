"""The text operators against brute-force versions, on small texts made up here."""

import base64
import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import with_language
from starmart.llm.contamination import align, find_contamination, most
from starmart.llm.language import identify, train
from starmart.llm.passages import remove_repeated_passages
from starmart.llm.private import assign_surrogates, pseudonymize
from starmart.llm.quality import GRID, at_most, calibrate, filter_quality, measure, upper_bound
from starmart.llm.secrets import find_secrets, span_text
from starmart.llm.similarity import near_duplicates
from starmart.llm.suffixes import remove_repeated_bytes
from starmart.llm.tokens import tokenize
from starmart.llm.toxicity import Matcher, fit, is_quoted, score


def _texts(seed=1):
    """Random words with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéñ") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    base = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(5, 200))) for _ in range(25)]
    texts = list(base)
    for _ in range(25):
        words = rng.choice(base).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(rng.choice(["", "intro words\n"]) + " ".join(words))
    return texts + [None, "", " \t\n", "one", "one", "One two", "a " * 300, "x" * 500]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "de" if i % 2 else None) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, lang string")


def test_passages_match_brute_force(docs, nothing):
    texts = [(t or "").split() for t in _texts()]
    first = {}
    for i, words in enumerate(texts):
        for k in range(len(words) - 19):
            first.setdefault(tuple(words[k:k + 20]), i)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs, width=20).collect()}
    for i, words in enumerate(texts):
        gone = {j for k in range(len(words) - 19) if first[tuple(words[k:k + 20])] < i for j in range(k, k + 20)}
        assert got[i] == (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    assert remove_repeated_passages(nothing).count() == 0


def test_bytes_match_brute_force(docs, nothing):
    seen, expected = set(), {}
    for i, text in enumerate(_texts()):
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - 49):
            if data[k:k + 50] in seen:
                gone.update(range(k, k + 50))
            seen.add(data[k:k + 50])
        expected[i] = (len(data), len(gone), bytes(b for j, b in enumerate(data) if j not in gone))
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in remove_repeated_bytes(docs, width=50).collect()}
    assert got == expected
    assert remove_repeated_bytes(nothing).count() == 0


@pytest.mark.parametrize("tasks", [1, 7])
def test_rows_that_occur_twice_do_not_repeat_themselves(docs, tasks):
    twice = docs.union(docs).repartition(tasks)
    for remove in (remove_repeated_bytes, remove_repeated_passages):
        once = [tuple(r) for r in remove(docs, width=20).collect()]
        assert sorted(once * 2) == sorted(tuple(r) for r in remove(twice, width=20).collect())


def _linked_groups(texts, size, percent):
    """(shingles, smallest linked index) of each text, from all pairs."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_groups_match_all_pairs(docs, size, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, size=size, percent=percent).collect()}
    assert got == _linked_groups(_texts(), size, percent)


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (2, 50)])
def test_large_groups_of_near_copies_match_all_pairs(spark, size, percent):
    """Copies with one to fifteen changed words, and copies of those: many are just about similar enough."""
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(2000)]
    texts = []
    for length in (150, 90):
        family = [[rng.choice(vocabulary) for _ in range(length)]]
        for _ in range(200):
            words = list(family[0] if rng.random() < 0.7 else rng.choice(family))
            for _ in range(rng.randint(1, length // 10)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            family.append(words[:rng.choice([length, length, length - 8])])
        texts += [" ".join(words) for words in family]
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, size=size, percent=percent).collect()}
    assert got == _linked_groups(texts, size, percent)


def test_groups_of_nothing(nothing):
    assert near_duplicates(nothing).count() == 0


def test_quality_counts_and_bounds(docs, nothing):
    row = docs.sparkSession.createDataFrame([(1, "# a b\nsame line\nsame line\n\né$ x")], "doc_id int, text string")
    got = measure(row).first()
    assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == (9, 22, 2, 1, 0)
    assert measure(nothing).count() == 0
    assert measure(docs).where("doc_id = 56").first().n_repeat_words == 300
    assert upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** 0.01)
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    judged = filter_quality(docs, labels)
    assert judged.count() == docs.count() and judged.where("base_failed and kept").count() == 0


def test_cutoffs_need_enough_labels(spark):
    counts = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_upper bigint, n_marks bigint"
    clean = spark.range(5000).select(F.lit("en").alias("lang"), F.from_csv(F.lit("100,500,0,0,0,10,1"), counts).alias("c")).select("lang", "c.*")
    assert calibrate(clean, "lang", F.lit(True))["en", "symbols"] == GRID[-1]
    assert calibrate(clean.limit(50), "lang", F.lit(True)) == {}


def test_bounds_match_the_sum_of_all_terms():
    for k, n, p in [(0, 10, 0.1), (3, 40, 0.1), (20, 100, 0.2), (99, 100, 0.995)]:
        assert at_most(k, n, p) == pytest.approx(sum(math.comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1)))
    assert at_most(900, 10 ** 6, upper_bound(900, 10 ** 6, 0.01)) == pytest.approx(0.01, rel=1e-3)


def test_copies_of_a_text_prove_nothing_more(spark):
    words = " ".join(f"word{i}" for i in range(30))
    copies = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit(words + " #" * 15).alias("text"))
    clean = spark.range(3000, 6000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.concat(F.lit(words + " n"), "id").alias("text"))
    docs = copies.union(clean)
    judged = filter_quality(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    # All copies are one good text among 3,001, so the cutoff for symbols may reject them.
    assert judged.where("kept").count() == 3000 and judged.where("kept AND n_symbols > 0").count() == 0


def test_language_of_held_out_texts(spark, nothing):
    train_rows = [("the cat and the dog sat on the mat", "en"), ("der hund und die katze sind nicht hier", "de"), (None, "en"), ("x", None)]
    model = train(spark.createDataFrame(train_rows, "text string, lang string"))
    asked = spark.createDataFrame([("the dog", 1.5), ("die katze", 2.5), (None, 0.0), ("12 !", 0.0), ("", 0.0)], "text string, score double")
    got = [(r.lang_pred, 0 <= r.score <= 1) for r in identify(asked, model).collect()]
    assert got == [("en", True), ("de", True), ("und", True), ("und", True), ("und", True)]
    assert identify(asked, train(nothing)).where("lang_pred != 'und'").count() == 0


def test_texts_without_any_known_language_stay(spark):
    rows = spark.createDataFrame([(1, "the dog", None), (2, "12 !", None), (3, None, None), (4, "é", None)], "doc_id int, text string, lang string")
    assert sorted(tuple(r) for r in with_language(spark, rows, "").collect()) == [(1, "the dog", None), (4, "é", None)]


def test_tokens_round_trip_with_a_small_vocabulary(spark, docs, tmp_path):
    tokens = [bytes([b]) for b in range(256)] + [b"ab", b"abc", b"bc", b" a", "é".encode(), b"aa", b"aaaa"]
    path = tmp_path / "ranks"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    ranks = {t: i for i, t in enumerate(tokens)}

    def merge(piece):
        parts = [bytes([b]) for b in piece]
        while True:
            best = min(((ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks), default=None)
            if best is None:
                return [ranks[p] for p in parts]
            parts[best[1]:best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]

    got = {r.doc_id: r for r in tokenize(docs, f"file://{path}", digests=True).collect()}
    for i, text in enumerate(_texts()):
        pieces = re.findall(r" ?[^\W\d_]+|\s+(?!\S)|\s+", text or "")
        assert got[i].ids == [t for p in pieces for t in ([ranks[p.encode()]] if p.encode() in ranks else merge(p.encode()))]
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_toxic_words_and_misspellings():
    matcher = Matcher(["idiot", "scum"])
    text = "you idiot, idiiot and idot but scun idiots radio"
    assert [(text[at:at + 4], edits) for _, at, _, edits in matcher.find([text])] == [("idio", 0), ("idii", 1), ("idot", 1), ("idio", 0)]
    assert is_quoted('he said "you idiot" to', 13) and not is_quoted("you idiot", 4)


def test_toxicity_learns_from_labels(spark, nothing):
    # Invented texts: every toxic one holds the same insult.
    rows = [(i, f"calm words number {i} here" if i % 4 else f"you moron number {i}", int(i % 4 == 0)) for i in range(200)]
    rows += [(900, None, 1), (901, "", 0), (902, "free text", None)]
    labelled = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    got = {r.doc_id: r.score for r in score(labelled, fit(labelled)).collect()}
    assert got[4] > 0.9 and got[5] < 0.1 and got[900] == got[901] < 0.5
    assert score(nothing, fit(labelled)).count() == 0


def test_secret_parts_count_only_together(spark):
    # Invented credentials.
    texts = ["user_name = bob", "user_name = bob\npassword: s3cretX", "api_key='abcdefghijkl'", None,
             "token: password=\"longenoughvalue", "see https://example.org/a", "see https://example.org/a token=abc123x"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.s for r in find_secrets(rows).select("doc_id", span_text(F.col("found")).alias("s")).collect()}
    assert got == {0: "", 1: "account:0:15,assign:16:33", 2: "assign:0:21", 3: "", 4: "", 5: "",
                   6: "endpoint:4:25,assign:26:39"}


def test_scope_of_secrets_is_the_gap_between_parts(spark):
    # Invented credentials.
    url = "https://example.org/" + "a/" * 150
    texts = [f"{url} token=abc123x", f"token=abc123x {url}", f"{url}{' ' * 200}token=abc123x", f"{url}{' ' * 201}token=abc123x"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r.doc_id: len(r.found) for r in find_secrets(rows).collect()} == {0: 2, 1: 2, 2: 2, 3: 0}


def test_surrogates_keep_layout_and_identity(spark, nothing):
    # Invented people and numbers.
    texts = ["Mail ann.b@mail1.example.com or +1 (216) 555-4155.", "Again ANN.B@mail1.example.com, 12.34.56.78", None, "", "Version 1.2.3 of 2024",
             "Card 4111 1111 1111 1111 of Mrs. Jane Doe"]
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id int, text string, n_entities int")
    got = {r.doc_id: r for r in pseudonymize(rows, "k").collect()}
    assert [got[i].n_entities for i in range(6)] == [2, 2, 0, 0, 0, 2]
    assert [got[i].text for i in (2, 3, 4)] == texts[2:5]
    mail = re.search(r"\S+@\S+", got[0].text)[0]
    assert mail in got[1].text and "ann.b" not in got[0].text
    assert re.fullmatch(r"Mail \S+ or \+\d \(\d{3}\) \d{3}-\d{4}\.", got[0].text)
    assert re.fullmatch(r"Card 4\d{3} \d{4} \d{4} \d{4} of Mrs\. \w+ \w+", got[5].text) and "Doe" not in got[5].text
    assert pseudonymize(nothing, "k").count() == 0


@pytest.mark.parametrize("entity", [
    # Invented people and numbers.
    "+14155550123", "06 12 34 56 78", "+33 6 12 34 56 78", "+34 612 34 56 78", "+49 30 1234567", "030 1234567", "91 123 45 67",
    "Mr McDonald", "Mr O'Brien", "Mrs Ann McDonald", "Mme Anne-Marie Smith-Jones"])
def test_phones_and_names_of_many_forms_are_replaced(spark, entity):
    got = pseudonymize(spark.createDataFrame([(1, f"Ask {entity}, please")], "doc_id int, text string"), "k").first()
    assert got.n_entities == 1 and entity not in got.text
    layout = re.sub(r"\d", r"\\d", re.escape(entity)) if entity[-1].isdigit() else entity.split()[0] + r" \w+" * entity.count(" ")
    assert re.fullmatch(f"Ask {layout}, please", got.text)


def test_one_person_keeps_one_family_name(spark):
    # Invented people.
    texts = ["Mr John Smith came. Mr Smith left, Mrs. Smith stayed.", "Dr. Jane Doe met Mr James Smith and Mr John Smith"]
    first, second = (r.text for r in pseudonymize(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "k").orderBy("doc_id").collect())
    given, family = re.fullmatch(r"Mr (\w+) (\w+) came\. Mr \2 left, Mrs\. \2 stayed\.", first).groups()
    other = re.fullmatch(rf"Dr\. \w+ (\w+) met Mr ([\w-]+) {family} and Mr {given} {family}", second)
    assert other[1] not in ("Doe", family) and other[2] != given and family != "Smith"


def test_other_numbers_stay(spark):
    # Invented numbers; the last two are a card and a phone number.
    texts = ["at 1700000000000 ms", "order 4111111111111112", "rows 1200 1300 1400", "sum 123.456.789", "card 4111111111111111", "tel. 1200 1300 1400"]
    got = {r.doc_id: r for r in pseudonymize(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "k").collect()}
    assert [got[i].text for i in range(4)] == texts[:4] and [got[i].n_entities for i in range(6)] == [0, 0, 0, 0, 1, 1]
    card = got[4].text.split()[1]
    assert card != "4111111111111111" and spark.range(1).select(F.call_function("luhn_check", F.lit(card))).first()[0]


def test_surrogates_stay_distinct_in_a_crowded_format(spark):
    rows = spark.range(300).select(F.lit("card").alias("kind"), F.format_string("1%03d", "id").alias("normal"))
    got = assign_surrogates(rows.where("id % 3 = 0"), "k")
    assert got.count() == got.select("surrogate").distinct().count() == 100
    assert got.join(got.select(F.col("normal").alias("surrogate")), "surrogate").count() == 0


def test_edited_benchmark_copies_are_found(spark, nothing):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    item = words[:40]
    edited = [w if i % 7 else "changed" for i, w in enumerate(item)]
    texts = [" ".join(words[100:200] + item + words[200:300]), " ".join(words[300:350] + edited), " ".join(words[100:300]), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    items = spark.createDataFrame([(7, " ".join(item).upper()), (8, None), (9, "a b")], "item_id int, text string")
    got = {(r.doc_id, r.item_id): r.score for r in find_contamination(docs, items).collect()}
    assert set(got) == {(0, 7), (1, 7)} and got[0, 7] == 1 and 0.5 <= got[1, 7] < 1
    assert find_contamination(nothing, items).count() == 0 and find_contamination(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("every", [5, 6])
def test_copies_with_many_changed_words_are_found(spark, every):
    rng = random.Random(every)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(2000)]
    items = [words[40 * i:40 * i + 40] for i in range(20)]
    texts = [" ".join(words[900:960] + [f"new{k}" if k % every == 2 else w for k, w in enumerate(item)] + words[960:]) for item in items]
    texts += [" ".join(items[0])] * 2  # exact copies elsewhere make the seeds they keep more common
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id int, text string")
    got = {(r.doc_id, r.item_id): r.score for r in find_contamination(docs, benchmark).collect()}
    assert set(got) == {(i, i) for i in range(20)} | {(20, 0), (21, 0)} and min(got.values()) >= 0.5


def test_copies_in_scripts_without_spaces_are_found(spark):
    item = "春眠不觉晓处处闻啼鸟夜来风雨声花落知多少"
    texts = [f"前言：今天天气很好{item}然后我们回家", item.replace("风雨", "大雪"), "今天天气很好然后我们回家", "plain words only"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.score for r in find_contamination(docs, spark.createDataFrame([(1, item)], "item_id int, text string")).collect()}
    assert set(got) == {0, 1} and got[0] == 1 and got[1] == 0.8


def test_bound_of_alignment_scores():
    rng = np.random.default_rng(1)
    for _ in range(200):
        passage = rng.integers(0, 12, 20)
        items = [rng.integers(0, 16, n) for n in rng.integers(1, 12, 5)]
        bounds = most(passage, np.concatenate(items), np.array([len(i) for i in items]))
        assert all(align(passage[None], item[None])[0] <= max(b, 0) for item, b in zip(items, bounds))
        assert bounds.tolist() == [max(sum(1 if w in passage else -1 for w in item[a:b]) for b in range(len(item) + 1) for a in range(b)) for item in items]


def _regular_words(size=2048):
    """Two different words, made up so that sums modulo 2**64 over them agree."""
    one = "".join("ab"[i.bit_count() & 1] for i in range(size))
    return one, one.translate(str.maketrans("ab", "ba"))


def test_regular_long_words_are_told_apart(spark):
    one, two = _regular_words()
    rest = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, f"{one} {rest}\n{one}"), (2, f"{two} {rest}\n{two}")], "doc_id bigint, text string")
    removed = {r.doc_id: r.n_removed for r in remove_repeated_passages(docs, width=61).collect()}
    assert removed == {1: 0, 2: 0}
    single = spark.createDataFrame([(1, one), (2, two), (3, f"{one}\n{two}")], "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(single, size=3, percent=90).collect()} == {1: 1, 2: 2, 3: 3}
    assert {r.doc_id: r.n_dup_lines for r in measure(single).collect()} == {1: 0, 2: 0, 3: 0}


def test_long_runs_of_one_byte(spark):
    n = 3_000_000
    docs = spark.createDataFrame([(1, "a" * n), (2, "xy" * 300 + "a" * 500)], "doc_id bigint, text string")
    got = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in remove_repeated_bytes(docs).collect()}
    assert got[1] == (n - 1, b"a")
    # The second text's run of a's is known from the first; of the pairs xy the first stays.
    assert got[2] == (598 + 500, b"xy")


def test_host_name_of_many_labels(spark):
    docs = spark.createDataFrame([(1, "write to someone@" + "a." * 20_000 + "com now"), (2, "ada@one.example.org")], "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in pseudonymize(docs, "key").collect()}
    assert "ada@" not in got[2] and len(got) == 2
