"""From raw documents to balanced shards of a training corpus.

``STAGES`` holds the steps in order.  Each takes (spark, docs, data_dir) and
returns a DataFrame, which is written before the next step reads it.  All but
the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakwise.llm import decontamination, mixing, near_dedup, quality, sharding
from leakwise.llm.queries import table
from leakwise.llm.worktables import WorkTables, free_name

#: Most documents of a shard in one file.
FILE_ROWS = 20_000


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are unlikely to reach the best quality grade.

    Without any rated document nothing is known against one, so all stay.
    """
    model = quality.fit_quality(docs, table(spark, data_dir, "labels"))
    return docs.filter(quality.rate(model)["tail_probability"] >= 0.5) if model.grades else docs


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares most five-word shingles."""
    key, size, own = (free_name(docs, name) for name in ("text_key", "shingles", "own"))
    chosen = near_dedup.near_duplicates(docs).filter("chosen")
    work = WorkTables(spark, "near-duplicate-choice")
    chosen = work.write(
        chosen.groupBy("doc_id", "text_key").agg(F.count("*").alias("rows"), F.max("n_shingles").alias(size)),
        "chosen",
    )
    keyed = docs.withColumn(key, near_dedup.text_key())
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & F.col(f"d.{key}").eqNullSafe(F.col("c.text_key"))
    kept = keyed.alias("d").join(chosen.alias("c"), same).select("d.*", f"c.{size}")
    if not chosen.filter((F.col("rows") > 1) & (F.col(size) > 0)).isEmpty():
        # Rows without words are repeats of nothing, so each has a number of its own.
        number = F.when(F.col(size) > 0, F.lit(-1)).otherwise(F.monotonically_increasing_id())
        kept = kept.withColumn(own, number).dropDuplicates(["doc_id", key, own])
    return kept.drop(key, size, own)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages are a twentieth or more."""
    name = free_name(docs, "contamination")
    found = decontamination.find_contamination(docs, table(spark, data_dir, "benchmark"), result=name)
    return found.filter(~decontamination.is_contaminated(name)).drop(name)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights."""
    work = WorkTables(spark, "mix-choice")
    text_hash, copy = free_name(docs, "text_hash"), free_name(docs, "copy")
    keys = ["doc_id", "source", "text_hash"]
    copies = work.write(
        mixing.mix_sources(docs).groupBy(*keys).agg(F.sum("copies").alias("copies"), F.count("*").alias("rows")),
        "copies",
    )
    keyed = docs.withColumn(text_hash, F.xxhash64("text"))
    own_keys = ["doc_id", "source", text_hash]
    if not copies.filter("rows > 1").isEmpty():
        # The copies of equal rows are summed up, so one of the rows stands for all.
        keyed = keyed.dropDuplicates(own_keys)
    same = [F.col(f"d.{own}").eqNullSafe(F.col(f"c.{k}")) for own, k in zip(own_keys, keys)]
    taken = keyed.alias("d").join(copies.filter("copies > 0").alias("c"), same[0] & same[1] & same[2])
    repeat = F.explode(F.sequence(F.lit(1), F.col("c.copies").cast("int"))).alias(copy)
    return taken.select("d.*", repeat).drop(text_hash, copy)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix with their ``shard`` and ``slot``, which
    replace columns of these names."""
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ("shard", "slot")])
    row = free_name(docs, "row")
    numbered = WorkTables(spark, "numbered-mix").write(docs.withColumn(row, F.monotonically_increasing_id()), "docs")
    placed = sharding.shard_documents(numbered, row=row).select(F.col("row").alias(row), "shard", "slot")
    return numbered.join(placed, row).drop(row).repartition("shard", F.floor(F.col("slot") / FILE_ROWS))


STAGES = [
    ("quality", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder.

    Returns the texts of the corpus, written with one folder a shard.
    """
    work = WorkTables(spark, "corpus")
    docs, before = table(spark, data_dir, "documents"), None
    for name, stage in STAGES:
        docs = work.write(stage(spark, docs, data_dir), name, "shard" if name == "sharding" else None)
        if before:
            work.remove(before)
        before = name
    return docs
