"""Each corpus operator against a brute-force version or known answers, with odd rows.

All texts, addresses and keys here are made up for the tests."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeprep.llm import language_model
from lakeprep.llm.decontamination import drop_leaking, find_leaks
from lakeprep.llm.language import identify_languages, learn_languages
from lakeprep.llm.language_model import score_documents
from lakeprep.llm.line_quality import judge_lines, learn_line_model
from lakeprep.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from lakeprep.llm.packing import fill_gaps, first_fit_decreasing, pack_documents
from lakeprep.llm.quality_grade import grade_documents, learn_grades
from lakeprep.llm.surrogates import replace_entities
from lakeprep.llm.token_counts import count_tokens
from lakeprep.llm.url_lists import judge_captures

rng = np.random.default_rng(7)
VOCABULARY = ["".join(rng.choice(list("abcdefghijklmnop"), 5)) for _ in range(400)]


def prose(seed, n=120):
    words = np.random.default_rng(seed).choice(VOCABULARY, n)
    return ".\n".join(" ".join(words[i : i + 12]) for i in range(0, n, 12)) + "."


ODD = [None, "", " \t\n", "x", "é ü  ñ", "<|endoftext|> a  <|endoftext|>b", "y" * 70_000, "a b " * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(i) for i in range(30)] + [prose(0), prose(0)] + ODD
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(None, prose(40), None), (3, prose(3), "kept")]
    # columns that clash with those the operators add
    return spark.createDataFrame(rows, "doc_id long, text string, score string").withColumn("kept", F.lit("old"))


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_equal_the_tokenizer(docs, name):
    whole = Tokenizer.from_file(tokenizer(name))
    rows = count_tokens(docs, tokenizer(name)).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r["n_tokens"] == len(whole.encode(r["text"] or "", add_special_tokens=False).ids)
        assert r["n_bytes"] == len((r["text"] or "").encode())


def test_packing_is_a_round_trip(docs):
    whole = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    named = docs.withColumn("row", F.monotonically_increasing_id())
    texts = {r["row"]: r["text"] for r in named.select("row", "text").collect()}
    pieces = pack_documents(named, tokenizer("byte_bpe_50k.json"), end_id=1, length=512).collect()
    ids, sequences = {}, {}
    for r in sorted(pieces, key=lambda r: (r["row"], r["start"])):
        own = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == len(ids.setdefault(r["row"], []))
        ids[r["row"]] += own
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], len(own)))
    assert ids == {k: whole.encode(t or "", add_special_tokens=False).ids + [1] for k, t in texts.items()}
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert len(sequences) * 512 <= 1.05 * sum(map(len, ids.values())) + 512


def test_pieces_stay_when_the_gaps_run_out_between_two():
    sizes = np.array([2003] * 4 + [60] * 3)
    cuts = fill_gaps(sizes, first_fit_decreasing(sizes, 2048), 2048, 32)
    held = Counter()
    for piece, _, size, sequence in cuts:
        held[sequence] += size
    assert max(held.values()) <= 2048
    for i, whole in enumerate(sizes):
        parts = sorted((at, size) for piece, at, size, _ in cuts if piece == i)
        assert [at for at, _ in parts] == [0, *np.cumsum([size for _, size in parts])[:-1]] and sum(size for _, size in parts) == whole


def test_near_duplicates_share_a_class(spark):
    base = prose(100, 300)
    edited = [base.replace(w, "zzzzz", 1) for w in base.split()[40:200:40]]
    texts = [base, *edited, base, prose(101, 300), None, "", "", "one two", "one two"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in near_duplicate_classes(table).collect()}
    near = range(len(edited) + 2)
    assert {rows[i]["class_id"] for i in near} == {0} and rows[0]["class_size"] == len(near)
    n = len(near)
    assert [rows[i]["class_id"] for i in range(n, n + 6)] == [n, n + 1, n + 2, n + 3, n + 4, n + 4]
    assert sorted(r[0] for r in drop_near_duplicates(table.union(table.filter("doc_id = 0"))).select("doc_id").collect()) == [0, *range(n, n + 5)]


def test_edited_copies_without_their_original_share_a_class(spark):
    words, draw, texts = prose(110, 300).split(), np.random.default_rng(5), []
    for _ in range(200):
        copy = list(words)
        for at in draw.choice(300, 3, replace=False):
            copy[at] = "".join(draw.choice(list("qrstuvwxyz"), 8))
        texts.append(" ".join(copy))
    # most pairs are below the limit, and no copy is close to all others: only chains link them
    rows = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["class_id"] for r in rows} == {0}


def test_base_score_is_exact_and_the_model_beats_it_on_copies(docs):
    rows = score_documents(docs.withColumn("train", F.expr("doc_id is not null and doc_id % 7 <> 2")), "train").collect()
    texts = [(r["doc_id"], r["text"]) for r in docs.collect()]
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    counts = Counter(w for i, t in texts if i is not None and i % 7 != 2 for w in tokens(t))
    total = sum(counts.values())
    expected = sorted(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(t)) for _, t in texts)
    assert np.allclose(sorted(r["base_score"] for r in rows), expected)
    assert {r["train_tokens"] for r in rows} == {total}
    assert all(r["score"] > r["base_score"] for r in rows if r["doc_id"] in (0, 30))


@pytest.mark.parametrize("most_bits", [language_model.MOST_BITS, 1])
def test_every_pair_counts_however_rare(spark, monkeypatch, most_bits):
    monkeypatch.setattr(language_model, "MOST_BITS", most_bits)
    learned = [prose(i) for i in range(20)] + [prose(0)]
    half = lambda i: prose(i)[:350].rsplit(" ", 1)[0]
    texts = learned + [half(i) for i in range(20)]  # their pairs were mostly seen once
    table = spark.createDataFrame([(i, t, i < len(learned)) for i, t in enumerate(texts)], "doc_id long, text string, train boolean")
    tokens = lambda t: [None, *t.lower().split(), None]
    words = Counter(w for t in learned for w in tokens(t)[1:])
    pairs = Counter(p for t in learned for p in zip(tokens(t), tokens(t)[1:]))
    alone = lambda w: (words[w] + 1) / (words.total() + len(words) + 1)
    chance = lambda h, w: (alone(w) + pairs[h, w] / words[h]) / 2 if words[h] else alone(w)
    for r in score_documents(table, "train").collect():
        expected = [math.log10(chance(*p)) for p in zip(tokens(texts[r["doc_id"]]), tokens(texts[r["doc_id"]])[1:])]
        assert abs(r["score"] - sum(expected)) < 0.05 * len(expected)


def test_leaks_are_found_and_clean_documents_stay(spark):
    question, answer = prose(200, 24), "the blue " + prose(201, 10)
    items = spark.createDataFrame([(1, question, answer), (2, prose(202, 30), None), (3, None, "")], "item_id long, question string, answer string")
    whole = f"{question} {answer}"
    texts = [prose(203, 500), f"{prose(204, 300)} {whole.upper()} {prose(205, 99)}", question, None, "", whole]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in find_leaks(table, items).collect()) == [(1, 1), (5, 1)]
    assert sorted(r["doc_id"] for r in drop_leaking(table, items).collect()) == [0, 2, 3, 4]


def test_surrogates_are_consistent_and_distinct(spark):
    texts = ["Call +1 (017) 555-7713 or mail Ann.34@mail7.example.com", "ANN.34@MAIL7.EXAMPLE.COM, +1 017-555-7713", "Frau Berta Klein and Mr. Klein", None, "", "in 2031, 12,50 or v4.0"]
    table = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    rows = replace_entities(table, "key").orderBy("doc_id").collect()
    found = {r["doc_id"]: r["text"] for r in rows}
    assert len(rows) == 7 and rows[0] == rows[1]
    assert found[3] is None and found[4] == "" and found[5] == texts[5]
    mail = re.search(r"\S+@\S+", found[0])[0]
    assert mail.upper() in found[1] and "ann" not in mail and re.fullmatch(r"[a-z]{3}\.\d\d@[a-z]+\d\.example\.com", mail)
    assert re.sub(r"\D", "", found[0].split(" or ")[0]) == re.sub(r"\D", "", found[1].split(",")[1])
    assert re.fullmatch(r"Frau \w+ (\w+) and Mr\. \1", found[2]) and "Klein" not in found[2]


def test_personal_data_is_found_in_its_usual_formats(spark):
    # made up for the test, or examples from the formats' descriptions
    shown = ["830 555 5433", "+1 830 555 5433", "+44 20 7946 0958", "+49 30 5550 1234", "+33 1 99 00 12 34", "01 99 00 12 34", "020 7946 0958", "+1 (830) 555-5433", "2001:db8:85a3::8a2e:370:7334", "2001:db8:0:0:1:0:0:1", "fe80::1", "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "078-05-1120", "4111 1111 1111 1111"]
    plain = ["on 01.02.2031 12:30:45", "std::vector", "12 345 678 in 2031"]
    table = spark.createDataFrame(list(enumerate([f"see {x}, please" for x in shown] + plain)), "doc_id long, text string")
    found = [r["text"] for r in replace_entities(table, "key").orderBy("doc_id").collect()]
    assert found[len(shown) :] == plain
    for old, new in zip(shown, found):
        assert re.fullmatch("see [^,]+, please", new) and old not in new
        if "::" not in old and "db8" not in old:
            assert re.sub(r"\d", "0", re.sub("[A-Z]", "A", new[4:-8])) == re.sub(r"\d", "0", re.sub("[A-Z]", "A", old))


def test_captures_are_judged_as_of_their_fetch_time(spark):
    changes = spark.createDataFrame([("Bad.example", "ads", "add", "2031-01-10"), ("bad.example", "ads", "remove", "2031-03-05"), ("ok.example/x", "spam", "add", "2031-02-01"), (None, None, "add", None)], "entry string, category string, action string, changed_at string")
    visits = [("http://www.bad.example/a", "2031-01-09"), ("http://m.bad.example/a?b", "2031-01-10"), ("http://bad.example", "2031-03-05"), ("https://ok.example/x/y", "2031-06-01"), ("https://ok.example/xy", "2031-06-01"), (None, "2031-02-01"), ("http://bad.example", None)]
    rows = judge_captures(spark.createDataFrame([(i, *v) for i, v in enumerate(visits)], "id int, url string, fetched_at string"), changes).collect()
    assert {r["id"]: r["listed_entry"] for r in rows} == {0: None, 1: "bad.example", 2: None, 3: "ok.example/x", 4: None, 5: None, 6: None}


def test_an_entry_stays_listed_in_its_other_category(spark):
    changes = spark.createDataFrame([("two.example", "ads", "add", "2031-01-01"), ("two.example", "malware", "add", "2031-01-01"), ("two.example", "ads", "remove", "2031-02-01")], "entry string, category string, action string, changed_at string")
    visits = spark.createDataFrame([("http://two.example/a", "2031-03-01", 1, 2, 3)], "url string, fetched_at string, hit int, url_ int, at_ int")
    assert [(r["blocked"], r["listed_category"], r["hit"], r["url_"], r["at_"]) for r in judge_captures(visits, changes).collect()] == [(True, "malware", 1, 2, 3)]


def test_entries_with_deep_paths_match(spark):
    entry = "deep.example/" + "/".join("abcdefghijkl")
    changes = spark.createDataFrame([(entry, "ads", "add", "2031-01-01")], "entry string, category string, action string, changed_at string")
    visits = spark.createDataFrame([(f"http://{entry}{end}", "2031-03-01") for end in ("", "/m?n", "m")], "url string, fetched_at string")
    assert {r["url"][len(entry) + 7 :]: r["blocked"] for r in judge_captures(visits, changes).collect()} == {"": True, "/m?n": True, "m": False}


def test_language_grades_and_line_quality_on_held_out_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 !!"), (-4, "½ ² Ⅷ")], "doc_id long, text string")
    test = table.filter("doc_id % 5 = 0").select("doc_id", "text").union(odd)
    found = {r["doc_id"]: r for r in identify_languages(test, learn_languages(table.filter("doc_id % 5 <> 0"))).collect()}
    truth = {r["doc_id"]: r["lang"] for r in table.select("doc_id", "lang").collect()}
    assert [found[i]["lang_pred"] for i in (-1, -2, -3, -4)] == ["und"] * 4
    assert np.mean([found[i]["lang_pred"] == truth[i] for i in found if i >= 0]) > 0.97

    rated = labels.filter("doc_id % 5 <> 0")
    good = {r["doc_id"] for r in labels.filter("quality = 1 and toxic = 0").collect()}
    lines = judge_lines(test, learn_line_model(table, rated.withColumnRenamed("quality", "grade"))).collect()
    assert np.mean([r["kept"] for r in lines if r["doc_id"] in good and not r["base_failed"]]) > 0.97
    assert not any(r["kept"] for r in lines if r["doc_id"] < 0)
    grade = F.expr("case when toxic = 1 then 0 when quality = 0 then 1 else 2 end").alias("grade")
    grades = grade_documents(test, learn_grades(table, rated.select("doc_id", grade), 3)).collect()
    assert len(grades) == test.count() and all(0 <= r["expected_grade"] <= 2 for r in grades)
    assert np.mean([r["kept"] for r in grades if r["doc_id"] in good]) > 0.8


def test_empty_tables_give_empty_results(spark, docs):
    empty, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, grade int")
    items = spark.createDataFrame([], "item_id long, question string, answer string")
    results = [
        count_tokens(empty, tokenizer("word_bpe_49k.json")),
        pack_documents(empty, tokenizer("byte_bpe_50k.json"), 1),
        near_duplicate_classes(empty),
        score_documents(empty.withColumn("train", F.lit(True)), "train"),
        find_leaks(empty, items),
        replace_entities(empty, "key"),
        identify_languages(empty, learn_languages(empty.withColumn("lang", F.lit("en")))),
        judge_lines(empty, learn_line_model(empty, labels)),
        grade_documents(empty, learn_grades(empty, labels, 3)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
