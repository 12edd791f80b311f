"""A Merkle manifest of a table: one digest for each row, each group of rows and the whole.

Rows are leaves. In each group (a source, say) every few consecutive nodes become one node
above, until one is left; the groups' last nodes form a tree of their own in the same way. A
row's path holds the digests beside its way up, so a copy of the row can be checked against
the root without any other row.

Blocks of consecutive nodes climb several levels at once, so even a large table needs only a
few steps. Only digests are shuffled, never whole rows, and no task gets more than a block of
a group at a time, however large the group is.
"""

from __future__ import annotations

import hashlib
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A block has at most so many nodes.
BLOCK = 4096
PATH = "array<struct<left:binary,right:binary>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts one after another, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*parts), 256)


def hex_text(raw: Column | str) -> Column:
    return F.lower(F.hex(raw))


def row_digest(*columns: Column) -> Column:
    """Digest of a row's values. Each counts as its UTF-8 length, a colon and its text, or as
    ``-`` if null, so no two different rows are hashed as the same text."""
    texts = [c.cast("string") for c in columns]
    return digest(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts))


def number_in_groups(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``i``, a row's place in its ``group_`` by ``order`` (from 0), and ``n``, the
    rows of the group. Rows are dealt out by range, and each part counts on from where the
    one before ended, so a large group is numbered by many tasks."""
    by = ["group_", *order]
    at = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at_", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("at_", 33)
    runs = at.groupBy("group_", part.alias("part_")).agg(F.min("at_").alias("first_"), F.count("*").alias("rows_"))
    group = Window.partitionBy("group_")
    before = F.sum("rows_").over(group.orderBy("part_").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("group_", "part_", (F.coalesce(before, F.lit(0)) - F.col("first_")).alias("shift_"), F.sum("rows_").over(group).alias("n"))
    found = at.withColumn("part_", part).join(runs, ["group_", "part_"])
    return found.withColumn("i", F.col("at_") + F.col("shift_")).drop("at_", "part_", "shift_").checkpoint()


def climb(nodes: list[bytes], arity: int, levels: int) -> tuple[bytes, list[list[dict]]]:
    """The node so many ``levels`` above consecutive ``nodes``, and for each of these its
    siblings to the left and right on every level."""
    paths = [[] for _ in nodes]
    for level in range(levels):
        runs = [nodes[i : i + arity] for i in range(0, len(nodes), arity)]
        sides = [{"left": b"".join(run[:k]), "right": b"".join(run[k + 1 :])} for run in runs for k in range(len(run))]
        for i, path in enumerate(paths):
            path.append(sides[i // arity**level])
        nodes = [hashlib.sha256(b"".join(run).hex().encode()).digest() for run in runs]
    return nodes[0], paths


def _rise(nodes: DataFrame, arity: int, height: int) -> tuple[list[DataFrame], DataFrame]:
    """From nodes (``group_``, ``i``, ``n``, ``digest``, ``own_``) upwards, ``height`` levels a step:
    each step's nodes with the ``path`` through their block, and each group's last node.

    A block of consecutive nodes has one common node that many levels above. Those are the
    nodes of the next step."""
    span = arity**height

    def climb_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("i")
        n, levels = block["n"][0].as_py(), 0
        while n > 1 and levels < height:
            n, levels = -(-n // arity), levels + 1
        top, paths = climb(block["digest"].to_pylist(), arity, levels)
        kind = pa.list_(pa.struct([("left", pa.binary()), ("right", pa.binary())]))
        made = block.select(["group_", "i", "n", "own_"]).append_column("top", pa.array([top] * len(paths), pa.binary()))
        return made.append_column("path", pa.array(paths, kind))

    steps, largest = [], nodes.agg(F.max("n")).first()[0] or 0
    while largest > 1 or not steps:
        alone = nodes.filter("n = 1").select("group_", "i", "n", "own_", F.col("digest").alias("top"), F.array().cast(PATH).alias("path"))
        several = nodes.filter("n > 1").withColumn("block_", F.floor(F.col("i") / span))
        steps.append(several.groupBy("group_", "block_").applyInArrow(climb_block, alone.schema).union(alone).checkpoint())
        first = steps[-1].filter(F.col("i") % span == 0)
        nodes = first.select("group_", F.floor(F.col("i") / span).alias("i"), F.ceil(F.col("n") / span).alias("n"), F.col("top").alias("digest"), F.lit(0).alias("own_"))
        largest = -(-largest // span)
    return steps, nodes


def _descend(steps: list[DataFrame], above: DataFrame, span: int) -> DataFrame:
    """The nodes of the first step with their whole ``path`` and the columns of ``above``, which has
    a row for the last node (``i`` = 0) of each ``group_``."""
    others = [c for c in above.columns if c not in ("group_", "i", "path")]
    for step in reversed(steps):
        parents = above.select("group_", F.col("i").alias("parent"), F.col("path").alias("further"), *others)
        found = step.withColumn("parent", F.floor(F.col("i") / span)).join(parents, ["group_", "parent"])
        above = found.select("group_", "i", "own_", F.concat("path", "further").alias("path"), *others)
    return above


def build_manifest(leaves: DataFrame, group: str, order: list[str], arity: int = 3) -> DataFrame:
    """``leaves`` with the digests that bind them together.

    Each row has its digest as hexadecimal text in ``leaf`` (see ``row_digest``). Its other
    columns should be small, as they are shuffled. Rows of one ``group`` are ordered by ``order``,
    nulls first and equal ones by ``leaf``; groups by name in UTF-8 order, null first.

    New columns: ``subroot`` (of the group) and ``root`` (of the table), both binary, and ``path``,
    for each level the siblings to the ``left`` and ``right``. Repeated rows are leaves of their
    own. An only row is its group's subroot, and an only group's subroot is the root. An empty
    table has no root. Input columns named like the new ones are replaced."""
    height = max(1, int(math.log(BLOCK, arity)))
    named = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    # the input's columns travel inside one, so that no name can clash with an inner one
    nodes = leaves.select(named.alias("group_"), F.unhex("leaf").alias("digest"), F.struct(*leaves.drop("subroot", "root", "path").columns).alias("own_"))
    steps, last = _rise(number_in_groups(nodes, [*(f"own_.{c}" for c in order), "digest"]), arity, height)

    groups = last.select(F.lit("").alias("group_"), "digest", F.struct("group_", F.col("digest").alias("subroot")).alias("own_"))
    upper, root = _rise(number_in_groups(groups, ["own_.group_"]), arity, height)
    top = root.select("group_", "i", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    above = _descend(upper, top, arity**height).select("own_.*", F.lit(0).cast("long").alias("i"), "path", "root")
    return _descend(steps, above, arity**height).select("own_.*", "subroot", "root", "path")


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a ``leaf`` and its ``path`` lead to, as hexadecimal text."""
    return F.aggregate(path, leaf, lambda node, side: digest(hex_text(side["left"]), node, hex_text(side["right"])))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on a ``path``."""
    return digest(F.array_join(F.transform(path, lambda side: F.concat(hex_text(side["left"]), hex_text(side["right"]))), ""))
