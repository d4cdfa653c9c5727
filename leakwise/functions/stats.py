"""Statistical Column helpers and a distributed global row number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakwise.sources.tables import checkpoint_root


def wilson_interval(p: Column, n: Column, z: float = 1.96) -> tuple[Column, Column]:
    """Wilson score interval (low, high) of a proportion ``p`` over ``n``
    trials; null when ``n`` is 0 or null."""
    z2 = z * z
    denom = 1 + z2 / n
    centre = (p + z2 / (2 * n)) / denom
    half = z * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n)) / denom
    ok = n > 0
    return F.when(ok, centre - half), F.when(ok, centre + half)


def exclusive_quantile(sorted_values: Column, n: Column, p: float) -> Column:
    """Quantile by the exclusive method over a sorted array of ``n`` values:
    the value at rank p(n+1), interpolated between neighbours and clamped to
    the ends.  For 1, 2, 3, 10 the quartiles are 1.25 and 8.25."""
    r = F.lit(p) * (n + 1)
    lo_rank = F.greatest(F.least(F.floor(r), n), F.lit(1)).cast("int")
    hi_rank = F.greatest(F.least(F.ceil(r), n), F.lit(1)).cast("int")
    lo_v = F.element_at(sorted_values, lo_rank)
    hi_v = F.element_at(sorted_values, hi_rank)
    frac = F.when(r < 1, 0.0).when(r > n, 0.0).otherwise(r - F.floor(r))
    return lo_v + frac * (hi_v - lo_v)


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """1-based row number (bigint) over a total order, without moving all
    rows into one partition.

    The rows are range-partitioned and sorted by ``order``; each partition's
    row count is a small table (one row per partition) whose running sum
    gives every partition its offset.  Both uses of the sorted data read the
    same shuffle output, so positions and offsets agree.
    """
    # Materialised so that positions and per-partition counts come from one
    # evaluation of the range partitioning, whatever the upstream row order.
    checkpoint_root(df.sparkSession)
    sorted_df = (
        df.orderBy(*order)
        .select(
            "*",
            F.spark_partition_id().alias("_pid"),
            F.monotonically_increasing_id().alias("_mid"),
        )
        .checkpoint()
    )
    counts = sorted_df.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    offsets = counts.select(
        "_pid",
        "_first",
        (
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_off"),
    )
    ranked = sorted_df.join(F.broadcast(offsets), "_pid")
    return ranked.select(
        *[F.col(c) for c in df.columns],
        (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_mid") - F.col("_first") + 1)
        .cast("bigint")
        .alias(name),
    )


def group_median(df: DataFrame, group: str, value: str, tiebreak: str) -> DataFrame:
    """Exact median of ``value`` per ``group`` (mean of the two middle values
    for an even count), without gathering any group into one task.

    Rows are ranked in one global (group, value) order by range
    partitioning, so a group holding a third of all rows is spread over
    many tasks; each group's first position and size are a small table, and
    only the one or two middle rows of each group are kept.
    """
    ranked = global_row_number(
        df.select(group, value, tiebreak).filter(F.col(value).isNotNull()),
        [F.col(group).asc(), F.col(value).asc(), F.col(tiebreak).asc()],
        "_pos",
    )
    bounds = ranked.groupBy(group).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    local = F.col("_pos") - F.col("_first") + 1
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.ceil((F.col("_n") + 1) / 2)
    middle = ranked.join(bounds, group).filter((local == lo) | (local == hi))
    return middle.groupBy(group).agg(F.avg(value).alias("median"))
