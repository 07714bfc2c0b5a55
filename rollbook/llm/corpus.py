"""Shared helpers for reading, repartitioning and deduplicating corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, md5, struct, to_json

from rollbook.operators.skew import input_bytes, ensure_min_parallelism

# Up to this input size, a single task is faster than repartitioning.
_SINGLE_TASK_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or dataset at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a table that is large enough for several tasks but has too few input files."""
    return ensure_min_parallelism(df) if input_bytes(df) > _SINGLE_TASK_BYTES else df


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions. Null text becomes empty."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", value: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``value`` for each ``key``, dropping rows with a null key.

    Checks the keys for duplicates first, so full rows are shuffled only when necessary.
    """
    keyed_df = df.where(col(key).isNotNull())
    if keyed_df.groupBy(key).count().where("count > 1").isEmpty():
        return keyed_df
    struct_df = keyed_df.select(struct("*").alias("row"))
    max_row = max_by("row", struct(col("row")[value], md5(to_json("row"))))
    return struct_df.groupBy(col("row")[key]).agg(max_row.alias("row")).select("row.*")
