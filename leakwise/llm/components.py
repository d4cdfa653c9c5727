"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakwise.llm.worktables import WorkTables


def connected_components(work: WorkTables, edges: DataFrame, name: str) -> DataFrame:
    """Label every node that has an edge with the smallest node it reaches.

    ``edges`` has (a, b) as bigint; loops and repeats do no harm.  Returns
    (node, component).  Large-star and small-star steps alternate: each node
    hands its smallest neighbour to its other neighbours, until the graph is
    a set of stars.  Only aggregates and joins on a unique side are used, so
    a node with very many neighbours is spread by the join, not gathered.
    """
    current = work.write(
        edges.filter("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct(),
        f"{name}-edges0",
    )
    state, step = _state(current), 0
    while True:
        step += 1
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (
            both.join(nearest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        ).distinct()
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(nearest, "u")
            .select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
            .select(F.col("e.v").alias("u"), F.col("e.m").alias("v"))
            .filter("u <> v")
            .distinct()
        )
        following = work.write(small, f"{name}-edges{step}")
        before, state = state, _state(following)
        work.remove(f"{name}-edges{step - 1}")
        current = following
        if state == before:
            break
    # In a star every node but the centre has one edge, to the centre.
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _state(edges: DataFrame) -> tuple:
    """A figure that changes whenever the set of edges does."""
    return tuple(
        edges.agg(
            F.count("*"),
            F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")),
            F.sum(F.xxhash64("v", "u", F.lit(1)).cast("decimal(38,0)")),
        ).first()
    )
