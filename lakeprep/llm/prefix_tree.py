"""The tree of shared beginnings of conversations.

Every distinct run of first turns is a node. Conversations that begin alike share nodes, so
the tree shows what can be stored, computed or trained on once.

A conversation is cut into blocks of a few turns, which become columns of one row. ROLLUP over
these columns aggregates all prefixes in a block at once; further blocks are grouped by the node
at which the one before ended, so long conversations need neither wide rows nor a pass for each
turn. A node is known by the exclusive or of its turns' hashes, each mixed with its position: that
gives its parent and its successor blocks without looking at other rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns in a block: the columns of the ROLLUP.
BLOCK = 8
#: A node with more than one in so many of all nodes as children is joined by broadcast.
#: There are fewer than this many of them, whatever the input.
BUSY = 1000


def identify_turns(turns: DataFrame) -> DataFrame:
    """(``conv_id``, ``turn``, ``turn_id``): turns with a short id in place of their content. It
    holds the text's UTF-8 bytes and a hash of role and text; a null role or text counts as empty."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    return turns.select("conv_id", "turn", F.concat_ws(":", F.octet_length(text).cast("string"), F.base64(F.unhex(content))).alias("turn_id"))


def _bytes(turn_id: Column) -> Column:
    return F.coalesce(F.substring_index(turn_id, ":", 1).cast("long"), F.lit(0))


def _marks(turn_id: Column, position: Column) -> tuple[Column, Column]:
    """Two hashes of a turn at its position; 0 without a turn."""
    return tuple(F.when(turn_id.isNotNull(), F.xxhash64(*of)).otherwise(0) for of in ((position, turn_id), (turn_id, position)))


def _blocks(turns: DataFrame) -> DataFrame:
    """One row for each block of each conversation: its turns ``t0``, ``t1``, ..., the node ``x0``, ``y0``
    and the text ``bytes0`` before it, whether it is the ``last``, and ``all_bytes`` of the conversation."""
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy(F.col("turn").asc_nulls_first(), "turn_id")
    at = turns.withColumn("at", F.greatest(F.count("turn_id").over(before.rowsBetween(Window.unboundedPreceding, 0)) - 1, F.lit(0)))
    x, y = _marks(F.col("turn_id"), F.col("at"))
    so_far = before.rowsBetween(Window.unboundedPreceding, -1)
    at = at.withColumns({"x": x, "y": y, "bytes": _bytes(F.col("turn_id"))}).select(
        "conv_id", "turn_id", F.floor(F.col("at") / BLOCK).alias("block"), (F.col("at") % BLOCK).alias("slot"),
        *(F.coalesce(total(c).over(so_far), F.lit(0)).alias(f"{c}0") for c, total in (("x", F.bit_xor), ("y", F.bit_xor), ("bytes", F.sum))),
        F.sum("bytes").over(whole).alias("all_bytes"), F.count("turn_id").over(whole).alias("turns"),
    )
    first = (F.min_by(c, "slot").alias(c) for c in ("x0", "y0", "bytes0", "all_bytes"))
    last = F.max(F.col("block") == F.floor(F.greatest(F.col("turns") - 1, F.lit(0)) / BLOCK)).alias("last")
    return at.groupBy("conv_id", "block").agg(*first, last, *(F.max(F.when(F.col("slot") == k, F.col("turn_id"))).alias(f"t{k}") for k in range(BLOCK)))


def _node(column: str, marks: list[Column]) -> Column:
    node = F.col(column)
    for mark in marks:
        node = node.bitwiseXOR(mark)
    return node


def _block_marks() -> list[tuple[Column, Column]]:
    return [_marks(F.col(f"t{k}"), F.col("block") * BLOCK + k) for k in range(BLOCK)]


def _nodes(blocks: DataFrame, values: str) -> DataFrame:
    """Aggregate ``values`` over the conversations of every node (``x``, ``y``), with its parent
    (``px``, ``py``), ``depth``, last turn's ``bytes`` and the text ``bytes_before`` that turn."""
    columns = ", ".join(f"t{k}" for k in range(BLOCK))
    rolled = blocks.sparkSession.sql(
        f"SELECT block, x0, y0, {columns}, bit_count(grouping_id()) AS open, max(bytes0) AS bytes0, {values} "
        f"FROM {{blocks}} GROUP BY block, x0, y0, ROLLUP ({columns})",
        blocks=blocks,
    )
    # a conversation that ended before this depth has no turn in the last column; the node
    # before a block is a row of the block before
    used = BLOCK - F.col("open")
    last = F.get(F.array(*(F.col(f"t{k}") for k in range(BLOCK))), used.cast("int") - 1)
    rolled = rolled.withColumns({"used": used, "last": last}).filter("last IS NOT NULL OR (used = 0 AND block = 0)")
    marks, own = _block_marks(), _marks(F.col("last"), F.col("depth") - 1)
    rolled = rolled.withColumns({"depth": F.col("block") * BLOCK + F.col("used"), "x": _node("x0", [m[0] for m in marks]), "y": _node("y0", [m[1] for m in marks])})
    size = sum((_bytes(F.col(f"t{k}")) for k in range(BLOCK)), F.col("bytes0"))
    rolled = rolled.withColumns({"px": F.when(F.col("depth") > 0, _node("x", own[:1])), "py": F.when(F.col("depth") > 0, _node("y", own[1:])), "bytes": _bytes(F.col("last"))})
    return rolled.withColumn("bytes_before", size - F.col("bytes")).drop("block", "open", "x0", "y0", "bytes0", "used", "last", *(f"t{k}" for k in range(BLOCK)))


def _digest_ids(ends: DataFrame) -> DataFrame:
    """(``x``, ``y``, ``ends_sha256``): for each node the digest of its ``conv_id``s, ascending and joined
    by commas. Tasks join the ids of a range each, so that a node at which very many
    conversations end reaches its last task as a few long texts, which are read as a stream."""

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, ids = (batch.column(c).to_pylist() for c in ("x", "y", "conv_id"))
            if not ids:
                continue
            at = [i for i in range(len(ids)) if i == 0 or (x[i], y[i]) != (x[i - 1], y[i - 1])]
            runs = [(x[i], y[i], ids[i], ",".join(map(str, ids[i:end]))) for i, end in zip(at, [*at[1:], len(ids)])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*runs)], names=["x", "y", "first", "ids"])

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "ids"))):
                if (x, y) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (x, y), hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["x", "y", "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, state.hexdigest())], names=["x", "y", "ends_sha256"])

    order = ["x", "y", "conv_id"]
    runs = ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join, "x long, y long, first long, ids string")
    return runs.repartition("x", "y").sortWithinPartitions("x", "y", "first").mapInArrow(digest, "x long, y long, ends_sha256 string")


def build_prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the tree; its members are the conversations that begin with it.

    ``turns``: rows of ``identify_turns``, ordered by ``turn`` (null first, equal ones by ``turn_id``;
    repeated rows are turns of their own). ``conversations`` may name further ``conv_id``s (not null), which
    have no turns and belong to the root only. Without any conversation there is no node.

    ``conv_id``: the smallest member, ``depth``: turns from the root (0), ``parent_conv_id``: the parent's
    ``conv_id``, ``n_convs``: members, ``n_children``: children, ``n_leaves``: childless nodes in the
    subtree, the node included, ``saved_tokens``: bytes of text in the subtree that needn't be kept again
    because an earlier member has them, ``ends_sha256``: digest of the members that end here."""
    turns = turns.select("conv_id", F.col("turn").cast("long"), "turn_id")
    if conversations is not None:
        turns = turns.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    blocks = _blocks(turns).checkpoint()
    nodes = _nodes(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs").checkpoint()
    children = nodes.filter("depth > 0").groupBy("px", "py").agg(F.count("*").alias("n_children")).checkpoint()
    inner = nodes.join(children.toDF("x", "y", "n_children"), ["x", "y"], "left").fillna(0, ["n_children"])

    # A conversation is the smallest member of its path's nodes from some depth on. Bytes before that
    # are kept for another one already; summed over the members they give what a subtree saves.
    own = inner.groupBy("conv_id").agg(F.min_by("bytes_before", "depth").alias("shared"), F.max((F.col("n_children") == 0).cast("int")).alias("leaf"))
    valued = blocks.join(own, "conv_id", "left").withColumns({"shared": F.coalesce("shared", "all_bytes"), "leaf": F.coalesce("leaf", F.lit(0))})
    sums = _nodes(valued, "sum(leaf) AS n_leaves, sum(shared) - min_by(shared, conv_id) AS others").select("x", "y", "n_leaves", "others")

    parents = children.join(nodes.select(F.col("x").alias("px"), F.col("y").alias("py"), F.col("conv_id").alias("parent_conv_id")), ["px", "py"])
    is_busy = F.col("n_children") * BUSY > nodes.count()
    busy, quiet = (parents.filter(part).drop("n_children") for part in (is_busy, ~is_busy))
    linked = inner.join(F.broadcast(busy), ["px", "py"], "left")
    rest = linked.filter("parent_conv_id IS NULL").drop("parent_conv_id").join(quiet, ["px", "py"], "left")
    linked = linked.filter("parent_conv_id IS NOT NULL").unionByName(rest)

    marks = _block_marks()
    ends = blocks.filter("last").select(_node("x0", [m[0] for m in marks]).alias("x"), _node("y0", [m[1] for m in marks]).alias("y"), "conv_id")
    found = linked.join(sums, ["x", "y"]).join(_digest_ids(ends), ["x", "y"], "left")
    saved = F.col("others") - (F.col("n_convs") - 1) * F.col("bytes_before")
    empty = hashlib.sha256().hexdigest()
    return found.select("conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves", saved.alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(empty)).alias("ends_sha256"))
