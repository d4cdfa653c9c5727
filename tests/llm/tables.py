"""Small Parquet tables for tests that run a whole query."""

from __future__ import annotations


def data_folder(spark, folder, **tables) -> str:
    """Write each table, given as (rows, schema), below ``folder``."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
