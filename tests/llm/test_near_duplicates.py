"""Classes of near duplicates against a comparison of all pairs.

The edited copies are made up for the test."""

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeprep.llm import near_duplicates
from lakeprep.llm.near_duplicates import BLOCK, drop_near_duplicates, links_between, near_duplicate_classes


def similar_pairs(texts, near=0.0):
    """All pairs of different texts with a weighted similarity of 0.8 + ``near`` or more."""
    sets = []
    for text in texts:
        words = re.sub(r"[\x00-\x7f]", lambda m: m[0].lower() if m[0].isalnum() else " ", text).split(" ")
        words = [word for word in words if word]
        sets.append(Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))))
    spread = Counter(run for runs in sets for run in runs)
    weigh = lambda run, times: (1 + math.log(times)) * (1 + math.log(len(texts) / spread[run]) / 16)
    sizes = [{run: weigh(run, times) for run, times in runs.items()} for runs in sets]
    total, holders = [sum(s.values()) for s in sizes], defaultdict(list)
    for i, runs in enumerate(sizes):
        common = Counter()
        for run, size in runs.items():
            for j, other in holders[run]:
                common[j] += min(size, other)
            holders[run].append((i, size))
        yield from ((j, i) for j, shared in common.items() if shared >= (0.8 + near) * (total[i] + total[j] - shared))


def components(n, pairs):
    root = list(range(n))

    def top(i):
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return [top(i) for i in range(n)]


def edited_copies(n, words=150, changes=2, seed=3):
    draw = np.random.default_rng(seed)
    base = [f"w{k}" for k in draw.integers(0, 10_000, words)]
    for i in range(n):
        copy = list(base)
        for at in draw.choice(words, changes, replace=False):
            copy[at] = f"x{draw.integers(0, 1 << 40)}"
        yield " ".join(copy)


def test_classes_of_documents_and_edited_copies_equal_those_of_all_pairs(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "text").collect()
    # every third document also comes with each k-th word left out
    edited = [re.sub(r"((?:\S+\s+){%d})\S+\s+" % (35 + i % 60), r"\1", r["text"]) for i, r in enumerate(documents[::3]) if r["text"]]
    table = spark.createDataFrame([*documents, *enumerate(edited, 1_000_000)], "doc_id long, text string")
    rows = table.filter("text rlike '[^ \\t-\\r]'").orderBy("doc_id").collect()
    texts = sorted({r["text"] for r in rows})
    found = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(table).collect()}
    of_text = {r["text"]: found[r["doc_id"]] for r in rows}
    assert all(of_text[r["text"]] == found[r["doc_id"]] for r in rows)
    # runs that share a counter weigh a little less, which moves a similarity by up to about 0.01
    sure = list(similar_pairs(texts, 0.015))
    assert len(sure) > 100
    assert np.mean([of_text[texts[a]] == of_text[texts[b]] for a, b in sure]) >= 0.98
    allowed = components(len(texts), similar_pairs(texts, -0.015))
    for a, text in enumerate(texts):
        # no class joins texts that all pairs together leave apart
        first = next(b for b, other in enumerate(texts) if of_text[other] == of_text[text])
        assert allowed[a] == allowed[first]


@pytest.mark.parametrize("n", [500, 2000])
def test_large_groups_of_edited_copies_without_their_original(spark, n):
    assert n > BLOCK
    texts = list(edited_copies(n)) + [" ".join(f"y{k}-{i}" for i in range(50)) for k in range(20)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(table).collect()}
    expected = components(len(texts), similar_pairs(texts[:500])) if n == 500 else [0] * n + list(range(n, n + 20))
    assert np.mean([rows[i] == expected[i] for i in range(len(texts))]) >= 0.99
    assert [rows[i] for i in range(n, n + 20)] == list(range(n, n + 20))


@pytest.mark.parametrize("turn", [0, near_duplicates.RANDOM_TURNS])
def test_blocks_hold_each_pair_of_different_classes(spark, turn):
    # bucket 1 has a class of 900 texts and 100 others, bucket 2 has 1,000 classes
    rows = [(1, i, i, 10) for i in range(100)] + [(1, i, 100, 10) for i in range(100, 1000)] + [(2, i, i, 10) for i in range(1000)]
    dealt = near_duplicates.deal_blocks(spark.createDataFrame(rows, "bucket long, text_key long, root long, bytes long"), turn).collect()
    blocks, settled = defaultdict(set), {r["bucket"]: r["settled"] for r in dealt}
    for r in dealt:
        blocks[r["bucket"], r["block"]].add(r["text_key"])
    assert settled == {1: True, 2: turn > 0} and max(map(len, blocks.values())) < 1.5 * BLOCK
    for bucket in (b for b in settled if settled[b]):
        met = np.zeros((1000, 1000), bool)
        for texts in (list(texts) for (b, _), texts in blocks.items() if b == bucket):
            met[np.ix_(texts, texts)] = True
        assert met[: 100 if bucket == 1 else 1000].all()


def test_links_join_classes_as_all_pairs_do():
    draw = np.random.default_rng(4)
    for _ in range(50):
        sets = [np.unique(draw.integers(0, 12, draw.integers(1, 12))) for _ in range(12)]
        doc, code = np.repeat(np.arange(12), [len(s) for s in sets]), np.concatenate(sets).astype(np.uint64)
        root = draw.integers(0, 9, 12)
        known = [(i, j) for i in range(12) for j in range(i) if root[i] == root[j]]
        pairs = [(i, j) for i in range(12) for j in range(i) if len(np.intersect1d(sets[i], sets[j])) >= 0.6 * len(np.union1d(sets[i], sets[j]))]
        links = links_between(root, doc, code, np.ones(len(doc)), 0.6)
        assert components(12, known + links) == components(12, known + pairs)
        assert len(links) < len(set(root))


def test_columns_named_like_inner_ones_and_odd_texts(spark):
    # very long, blank and repeated texts, and a repeated row
    texts = ["a b " * 50_000, "a b " * 50_000, "", None, " \n", "one two", "One, two!", "y" * 70_000]
    table = spark.createDataFrame([*enumerate(texts), (5, "one two")], "doc_id long, text string")
    for name in ("blank_", "kept_row", "root", "bucket", "text_key_", "kept_id_"):
        table = table.withColumn(name, F.lit(f"own {name}"))
    rows = near_duplicate_classes(table).collect()
    assert len(rows) == 9 and {(r["doc_id"], r["class_id"]) for r in rows} == {(0, 0), (1, 0), (2, 2), (3, 3), (4, 4), (5, 5), (6, 5), (7, 7)}
    assert {(r["blank_"], r["kept_row"], r["bucket"]) for r in rows} == {("own blank_", "own kept_row", "own bucket")}
    left = drop_near_duplicates(table)
    assert left.columns == table.columns and sorted(r["doc_id"] for r in left.collect()) == [0, 2, 3, 4, 5, 7]
    assert {r["text_key_"] for r in left.collect()} == {"own text_key_"}


def test_texts_are_shuffled_once_when_copies_are_dropped(spark, capsys):
    drop_near_duplicates(spark.createDataFrame([(0, "a b"), (None, "a b"), (None, "c")], "doc_id long, text string")).explain()
    plan = capsys.readouterr().out
    assert 0 < plan.index("Join") < plan.index("Exchange")
