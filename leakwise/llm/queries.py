"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakwise.llm import (
    chat_format,
    decontamination,
    embedding_dedup,
    html_extraction,
    mixing,
    near_dedup,
    quality,
    resampling,
    sharding,
    spelling,
    tokens,
    toxicity,
    warc,
)
from leakwise.llm.worktables import WorkTables
from leakwise.sources.tables import table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items, verdict."""
    found = decontamination.find_contamination(
        table(spark, data_dir, "documents").select("doc_id", "text"),
        table(spark, data_dir, "benchmark"),
    )
    items = F.col("contamination.items")
    return found.select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the training mix takes from every document."""
    mixed = mixing.mix_sources(table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; shard sizes differ by one row at most."""
    return sharding.shard_documents(table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    found = near_dedup.near_duplicates(table(spark, data_dir, "documents"), shingle_words=2)
    return found.select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"),
    )


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document and whether it is good enough."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, table(spark, data_dir, "labels"))
    rated = docs.select("doc_id", quality.rate(model).alias("r")).select("doc_id", "r.*")
    return rated.withColumn("selected", F.col("tail_probability") >= 0.5)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out of learning."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels").filter(~held_out))
    scored = docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity.toxicity(model, docs).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.9 or more, their links and groups."""
    found = embedding_dedup.near_vectors(table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def text_turns(turns: DataFrame) -> DataFrame:
    """Plain chat rows with their text as the only content part."""
    part = F.struct(
        F.lit("text").alias("kind"),
        F.col("text"),
        F.lit(None).cast("string").alias("ref"),
        F.lit(None).cast("int").alias("width"),
        F.lit(None).cast("int").alias("height"),
        F.lit(None).cast("double").alias("seconds"),
        F.lit(None).cast("int").alias("pages"),
    )
    return turns.withColumn("parts", F.array(part))


def conversation_summary(turns: DataFrame) -> DataFrame:
    """Format chat rows and return what is read back from the output."""
    formatted = chat_format.format_turns(text_turns(turns))
    return chat_format.conversation_digests(formatted).withColumnRenamed("conversation", "conv_id")


def archived_pages(captures: DataFrame) -> DataFrame:
    """Archive captured pages and return the index read back from the files."""
    work = WorkTables(captures.sparkSession, "warc")
    path = f"{work.root}/archives"
    warc.write_archives(captures, path, work=work)
    return warc.capture_index(captures.sparkSession, path, work).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    text = html_extraction.extract_text(table(spark, data_dir, "pages"))
    return text.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    ``tokenizer`` is a tokenizer file, by default the word-based one in the
    folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = tokens.TextEncoder(spark, path).encode(docs, decoded="decoded")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def spelling_forms(docs: DataFrame) -> DataFrame:
    """Words of all texts with the commoner spellings that they are variants of."""
    return spelling.spelling_variants(spelling.count_words(docs))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn towards the words of the benchmark."""
    return resampling.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
