"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers that are worth a task of their own, and the fewest tasks.
TASK_ROWS, FEWEST_TASKS = 100_000, 8


def in_few_tasks(rows: DataFrame) -> DataFrame:
    """Checkpointed ``rows`` of a few numbers each, in as many tasks as their number is worth.
    Otherwise each later shuffle of a small table writes files for hundreds of empty tasks."""
    return rows.coalesce(FEWEST_TASKS + rows.count() // TASK_ROWS)


def _to_smallest(edges: DataFrame, both_ways: bool, tasks: int) -> DataFrame:
    """Link the neighbours of every node to the smallest node around it: with ``both_ways``
    its larger neighbours, else the node itself and its smaller ones."""
    around = edges.union(edges.select("low", "high")).toDF("node", "near") if both_ways else edges.toDF("node", "near")
    smallest = around.groupBy("node").agg(F.least("node", F.min("near")).alias("smallest"))
    linked = around.join(smallest, "node")
    if both_ways:
        linked = linked.filter("near > node").select("near", "smallest")
    else:
        linked = linked.select("near", "smallest").union(smallest.select("node", "smallest"))
    return linked.toDF("high", "low").filter("high > low").coalesce(tasks).distinct().coalesce(tasks)


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``edges`` (``high``, ``low``: longs, high > low);
    ``root`` is the smallest node of its component. A root has no row of its own.

    Alternates two kinds of star contraction until the edges are stars around the roots, in
    about the logarithm of the longest path. A hub's edges are joined, never gathered. Each
    round's edges are checkpointed, so a lost executor costs one round at most."""
    edges, before = edges.distinct().checkpoint(), None
    while True:
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if state == before:
            return edges.toDF("node", "root")
        before, tasks = state, FEWEST_TASKS + state[0] // TASK_ROWS
        edges = _to_smallest(_to_smallest(edges.coalesce(tasks), True, tasks), False, tasks).checkpoint()
