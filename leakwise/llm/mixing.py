"""Mixing sources to target weights by capped water-filling.

Each source gets a share of the mix by its weight, but no more than
``max_epochs`` times its own words; what the capped sources leave is shared
again by weight until no source is above its cap.  A source's documents are
then repeated a whole number of times, and a seeded sample of them once more
for the fraction that is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakwise.functions.stats import global_row_number
from leakwise.llm.worktables import WorkTables

MAX_EPOCHS = 3
SEED = 20250101
#: Hash ranges into which each source is split for running totals.
SLICES = 1024
#: Size classes grow by this power of two, from single words upwards.
CLASS_BITS = 4


def word_count(text: str = "text") -> Column:
    """Words parted by blanks, tabs and line ends; 0 for null."""
    return F.coalesce(
        F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)
    ).cast("bigint")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give the distinct sources the weights in turn, by code point, null last."""
    ranked = global_row_number(
        sources.select("source").distinct(), [F.col("source").asc_nulls_last()], "place"
    )
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return ranked.select(
        "source", F.get(turn, ((F.col("place") - 1) % len(weights)).cast("int")).alias("weight")
    )


def source_targets(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to rows of (source_size, weight): the words to take.

    A source is capped when the common level (words per unit of weight)
    passes its own limit.  Capping one only raises the level, so the level
    alone describes the state, and one aggregate gives the next.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    limit = cap / F.col("weight")
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while total:
        capped, open_weight = sources.agg(
            F.coalesce(F.sum(F.when(limit <= level, cap)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(limit > level, F.col("weight"))), F.lit(0.0)),
        ).first()
        following = (total - capped) / open_weight if open_weight else level
        if following <= level:
            break
        level = following
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def mix_sources(
    docs: DataFrame,
    *,
    weights: DataFrame | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    max_epochs: float = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``doc_id``, ``source``, ``text_hash``,
    ``size`` (words), ``source_size``, ``target`` (words wanted from the
    source), ``copies`` and ``taken`` (size times copies).  ``weights`` has
    (source, weight > 0) for every source; by default sources weigh 5, 2 and
    1 in turn.  A null source is a source like any other; a document without
    words has size 0 and is taken as often as its source in whole epochs.
    The choice depends on the seed and the rows alone, so reruns agree, and
    rows equal in id and text are interchangeable.

    The fractional epoch is drawn by size class, from the largest documents
    to the smallest: each class takes documents in hashed order up to its
    share plus what the class above missed, so the error that remains is
    about half a small document.
    """
    work = WorkTables(docs.sparkSession, "mixing")
    sized = work.write(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.col(source).alias("source"),
            F.xxhash64(F.col(text)).alias("text_hash"),
            word_count(text).alias("size"),
        ),
        "sized",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        weights = cyclic_weights(totals)
    known = F.col("t.source").eqNullSafe(F.col("w.source"))
    targets = source_targets(
        work.write(
            totals.alias("t").join(weights.alias("w"), known).select("t.*", "w.weight"), "weights"
        ),
        max_epochs,
    )
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = work.write(
        targets.withColumns(
            {
                "source_no": F.monotonically_increasing_id(),
                "whole": F.floor(epochs),
                "part": epochs - F.floor(epochs),
            }
        ),
        "plan",
    )
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text_hash"))
    rows = (
        sized.alias("d")
        .join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
        .select("d.*", "source_no", "source_size", "target", "whole", "part")
        .withColumns(
            {
                "size_class": F.when(F.col("size") > 0, F.floor(F.log2("size") / CLASS_BITS))
                .otherwise(-1)
                .cast("int"),
                "draw": order,
            }
        )
        .withColumn("slice", F.pmod(F.col("draw"), F.lit(SLICES)).cast("int"))
    )
    placed = work.write(_running_size(rows), "placed")

    # One small row per source and class; each class inherits what the one
    # above it missed.
    classes = [
        r[0]
        for r in placed.filter("size > 0").select("size_class").distinct().orderBy(F.desc("size_class")).collect()
    ]
    missed = plan.select("source_no", F.lit(0.0).alias("carry"))
    limits = None
    taken = F.col("before") + F.col("size") / 2 <= F.col("wanted")
    for size_class in classes:
        members = placed.filter(F.col("size_class") == size_class)
        wanted = (
            members.groupBy("source_no")
            .agg(F.sum(F.col("size") * F.col("part")).alias("share"))
            .join(missed, "source_no", "right")
            .select(
                "source_no",
                F.lit(size_class).alias("size_class"),
                (F.coalesce("share", F.lit(0.0)) + F.col("carry")).alias("wanted"),
            )
        )
        chosen = (
            members.join(wanted, ["source_no", "size_class"])
            .filter(taken)
            .groupBy("source_no")
            .agg(F.sum("size").alias("got"))
        )
        state = work.write(
            wanted.join(chosen, "source_no", "left").withColumn(
                "carry", F.col("wanted") - F.coalesce("got", F.lit(0))
            ),
            f"class{size_class}",
        )
        missed = state.select("source_no", "carry")
        limit = state.select("source_no", "size_class", "wanted")
        limits = limit if limits is None else limits.unionByName(limit)
    if limits is None:
        limits = plan.select("source_no", F.lit(0).alias("size_class"), F.lit(0.0).alias("wanted"))
    copies = F.col("whole") + F.coalesce((taken & (F.col("size") > 0)).cast("int"), F.lit(0))
    return placed.join(limits, ["source_no", "size_class"], "left").select(
        "doc_id",
        "source",
        "text_hash",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
        (F.col("size") * copies).cast("bigint").alias("taken"),
    )


def _running_size(rows: DataFrame) -> DataFrame:
    """Add ``before``: words of the documents drawn earlier from the same
    source and size class.

    Running totals are taken inside hashed slices, so a source with a third
    of all rows spreads over many tasks; the slices' own totals are a small
    table.
    """
    keys = ["source_no", "size_class"]
    inside = Window.partitionBy(*keys, "slice").orderBy("draw", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy(*keys, "slice").agg(F.sum("size").alias("slice_size"))
    offsets = slices.select(
        *keys, "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("offset")
    )
    return (
        rows.withColumn("inside", F.sum("size").over(inside) - F.col("size"))
        .join(offsets, [*keys, "slice"])
        .withColumn("before", F.col("offset") + F.col("inside"))
        .drop("inside", "offset", "slice", "draw")
    )
