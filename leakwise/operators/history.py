"""Type-2 history: apply a full current snapshot to a versioned table.

A new key opens a version; a null-safe change in a tracked column closes
the open version and opens another; a key missing from the snapshot gets
its open version closed (and opens a new one if it returns).  Changes in
untracked columns are ignored and the stored values stay.  One full outer
join of the open versions with the snapshot computes the next history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SnapshotError(ValueError):
    """A snapshot that cannot be applied to the history."""


def _same(tracked: list[str]) -> Column:
    out = F.lit(True)
    for c in tracked:
        out = out & F.col(f"h.{c}").eqNullSafe(F.col(f"c.{c}"))
    return out


def check_snapshot(history: DataFrame | None, current: DataFrame, key: str, as_of: dt.date) -> None:
    """Reject duplicate keys in the snapshot and a snapshot older than the
    history.  Both checks are single aggregations."""
    dups = current.groupBy(key).count().filter(F.col("count") > 1).limit(1).count()
    if dups:
        raise SnapshotError(f"snapshot of {as_of} repeats key values of {key}")
    if history is not None:
        latest = history.agg(
            F.greatest(F.max("valid_from"), F.max("valid_to")).alias("m")
        ).first()["m"]
        if latest is not None and as_of < latest:
            raise SnapshotError(f"snapshot of {as_of} is older than the history ({latest})")


def apply_snapshot(
    history: DataFrame | None,
    current: DataFrame,
    key: str,
    tracked: list[str],
    stored: list[str],
    as_of: dt.date,
) -> DataFrame:
    """The history after applying ``current`` (one row per key) as of
    ``as_of``.  ``stored`` lists every non-key column kept per version."""
    day = F.lit(as_of).cast("date")
    cols = [key, *stored]
    cur = current.select(*cols)
    if history is None:
        return cur.select(key, day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), *stored)
    closed = history.filter(F.col("valid_to").isNotNull())
    open_ = history.filter(F.col("valid_to").isNull())
    j = open_.alias("h").join(cur.alias("c"), F.col(f"h.{key}") == F.col(f"c.{key}"), "full")
    has_h = F.col(f"h.{key}").isNotNull()
    has_c = F.col(f"c.{key}").isNotNull()
    same = has_h & has_c & _same(tracked)
    def version(side: str, start: Column, end: Column) -> Column:
        """A version of the joined key with the columns of one side."""
        return F.struct(
            F.col(f"{side}.{key}").alias(key),
            start.alias("valid_from"),
            end.alias("valid_to"),
            *[F.col(f"{side}.{c}").alias(c) for c in stored],
        )

    open_end = F.lit(None).cast("date")
    kept = F.when(has_h, version("h", F.col("h.valid_from"), F.when(~same, day)))
    opened = F.when(has_c & ~same, version("c", day, open_end))
    # Each key is joined once and gives the version it had, a new one, or both.
    versions = j.select(F.explode(F.array_compact(F.array(kept, opened))).alias("v")).select("v.*")
    return closed.unionByName(versions)
