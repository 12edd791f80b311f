"""Merkle manifests against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from lakeprep.llm import manifest
from lakeprep.llm.manifest import build_manifest, fold_path, hex_text, proof_digest, row_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes, arity):
    """The last node above ``nodes``, and each one's siblings before and after it, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = nodes[i - i % arity : i - i % arity + arity]
            paths[leaf].append((run[: i % arity], run[i % arity + 1 :]))
            at[leaf] = i // arity
        nodes = [sha(*nodes[i : i + arity]) for i in range(0, len(nodes), arity)]
    return nodes[0], paths


def expected(rows, arity):
    groups = {}
    for name, order, value in rows:
        leaf = sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (order, value)))
        groups.setdefault(name, []).append(((order is not None, order or 0, leaf), leaf))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: climb([leaf for _, leaf in sorted(groups[n])], arity) for n in names}
    root, upper = climb([trees[n][0] for n in names], arity)
    return root, sorted(
        (leaf, trees[n][0], sha(*(s for before, after in path + upper[k] for s in before + after)))
        for k, n in enumerate(names)
        for (_, leaf), path in zip(sorted(groups[n]), trees[n][1])
    )


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_manifest_equals_a_tree_built_in_memory(spark, arity):
    rows = [("many", i, f"text {i}") for i in range(40)] + [(None, 1, "é"), ("é", 2, None), ("z", None, ""), ("", 5, "x"), ("many", 3, "text 3"), ("many", 3, "other"), ("one", 1, "y" * 70_000)]
    # columns that clash with those the manifest adds
    table = spark.createDataFrame([(*r, "old") for r in rows], "source string, id long, value string, root string").withColumn("path", F.lit("old"))
    leaves = table.withColumn("leaf", row_digest(F.col("id"), F.col("value"))).drop("value")
    found = build_manifest(leaves, "source", ["id"], arity)
    found = found.withColumns({"proof": proof_digest(F.col("path")), "folded": fold_path(F.col("leaf"), F.col("path")), "wrong": fold_path(row_digest(F.lit(0)), F.col("path"))})
    got = found.select("leaf", hex_text("subroot"), "proof", hex_text("root").alias("root"), "folded", "wrong").collect()
    root, want = expected(rows, arity)
    assert sorted(tuple(r)[:3] for r in got) == want
    assert all(r["root"] == r["folded"] == root != r["wrong"] for r in got)


def test_single_rows_and_empty_tables(spark):
    one = spark.createDataFrame([("a", 1)], "source string, id long").withColumn("leaf", row_digest(F.col("id")))
    row = build_manifest(one, "source", ["id"]).select("leaf", hex_text("root").alias("root"), "path").first()
    assert row["leaf"] == row["root"] and row["path"] == []
    assert build_manifest(one.limit(0), "source", ["id"]).count() == 0


def test_groups_of_several_blocks_take_a_few_steps(spark, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK", 30)  # 27 leaves a block, so the large group climbs in three steps
    rows = [("many", i, f"text {i}") for i in range(1000)] + [("some", i, "x") for i in range(28)] + [("one", 1, "y")]
    leaves = spark.createDataFrame(rows, "source string, id long, value string").withColumn("leaf", row_digest(F.col("id"), F.col("value")))
    frame, stored = type(leaves), []
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *args: stored.append(1) or checkpoint(df, *args))
    found = build_manifest(leaves.drop("value"), "source", ["id"])
    got = found.select("leaf", hex_text("subroot"), proof_digest(F.col("path")), hex_text("root").alias("root")).collect()
    root, want = expected(rows, 3)
    assert sorted(tuple(r)[:3] for r in got) == want and {r["root"] for r in got} == {root}
    # each stored step stays in the driver's memory with its plan: levels mustn't be stored one by one
    assert len(stored) <= 8
