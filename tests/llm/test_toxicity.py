"""Toxic terms against edit distances in plain Python, and scores on held-out documents.
The texts are made up for the test."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeprep.llm.toxicity import END, TERMS, TermAutomaton, allowed_edits, find_terms, learn_toxicity, score_toxicity, severity


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_equals_edit_distances():
    terms = ["bad$", "badger$", "clown", "trash$", "grüße$"]
    automaton, draw = TermAutomaton(terms), np.random.default_rng(2)
    words = [t.rstrip(END) for t in terms] + ["clowns", "clwn", "trashy", "tresh", "xrash", "trsh", "bader", "c", "badgerr", "grüsse", "grüss"]
    for _ in range(3000):
        word = list(words[draw.integers(5)])
        for _ in range(draw.integers(1, 3)):
            at = draw.integers(len(word) + 1)
            word[at : at + draw.integers(2)] = draw.choice(list("abdglnowü"), draw.integers(2))
        words.append("".join(word))
    words = [w for w in words if w]

    def nearest(word):
        best = automaton.NONE
        for index, term in enumerate(terms):
            bare = term.rstrip(END)
            read = [word] if term.endswith(END) else [word[:k] for k in range(1, len(word) + 1)]
            edits = min((distance(w[1:], bare[1:]) for w in read if w[0] == bare[0]), default=9)
            if edits <= allowed_edits(term):
                best = min(best, edits * TERMS + index)
        return best

    for word, found in zip(words, find_terms(pa.array(words), automaton)[1]):
        assert list(found) == ([nearest(word)] if nearest(word) < automaton.NONE else []), word


def test_quotation_counts_less_than_abuse():
    assert severity("you are an ", "!") == 1 > severity('he said "you ', '" to them') > severity("the word “", "” is rude") > 0


@pytest.fixture(scope="module")
def model(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return docs, labels, learn_toxicity(docs, labels.filter("doc_id % 3 <> 1"))


def test_held_out_documents(model):
    docs, labels, learned = model
    rows = score_toxicity(docs.select("doc_id", "text").join(labels.filter("doc_id % 3 = 1"), "doc_id"), learned).collect()
    toxic = [r["predicted"] for r in rows if r["toxic"] == 1]
    clean = [r["predicted"] for r in rows if r["toxic"] == 0]
    assert np.mean(toxic) > 0.75 and np.mean(clean) < 0.02


def test_misspelled_terms_count_and_odd_rows_have_scores(spark, model):
    plain = "ent thon the anreti this nded the re ti are to ertion as of thre "
    texts = [plain + "idiot moron scum", plain + "idiiot m*ron scum", plain, None, "", " ", "idiot " * 50_000, "𝕚𝕕 12 !!"]
    table = spark.createDataFrame([(i, t, "old") for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string, score string")
    rows = {r["doc_id"]: r for r in score_toxicity(table, model[2]).collect()}
    assert [rows[i]["predicted"] for i in range(9)] == [1, 1, 0, 0, 0, 0, 1, 0, 1]
    assert rows[0]["score"] == rows[8]["score"] > rows[1]["score"] > rows[2]["score"]


def test_without_examples(spark, model):
    docs, labels, _ = model
    nothing = learn_toxicity(docs, labels.limit(0))
    assert score_toxicity(docs.limit(0), nothing).count() == 0
    clean = learn_toxicity(docs, labels.withColumn("toxic", F.lit(0)))
    assert score_toxicity(docs, clean).filter("predicted = 1").count() == 0
