"""Pagination, ranking and top-N selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, least, lit, struct

from rollbook.operators.running import RunningAggregate, Timeline
from rollbook.operators.skew import Keys, key_names

# Maximum offset + size for offset/limit pagination, which gathers that many rows in one task.
_SHALLOW_ROWS = 10_000


def page(df: DataFrame, order_by: Keys, offset: int, size: int) -> DataFrame:
    """Return one page. Large offsets use row numbers to avoid gathering prior rows in one task."""
    if offset < 0 or size < 1:
        raise ValueError(f"no page has offset {offset} and size {size}")
    if offset + size <= _SHALLOW_ROWS:
        return df.orderBy(*key_names(order_by)).offset(offset).limit(size)
    page_df = _with_row_numbers(df, order_by).where(
        col("_number").between(offset + 1, offset + size)
    )
    return page_df.orderBy("_number").drop("_number")


def row_count(df: DataFrame, output_column: str = "found_rows") -> DataFrame:
    """Return the row count as a lazy single-row DataFrame for use in a larger plan."""
    return df.agg(count("*").alias(output_column))


def with_page_numbers(df: DataFrame, order_by: Keys, size: int) -> DataFrame:
    """Paginate all rows by adding consecutive, 1-based ``page_no`` and ``row_no`` columns."""
    if size < 1:
        raise ValueError(f"no page has size {size}")
    return (
        _with_row_numbers(df, order_by)
        .withColumn("page_no", expr(f"(_number - 1) div {size:d} + 1"))
        .withColumn("row_no", ((col("_number") - 1) % size + 1).cast("int"))
        .drop("_number")
    )


def with_rank(
    df: DataFrame, score_column: str, key: str, rank_column: str
) -> DataFrame:
    """Add a global rank: 1 plus the number of rows with a higher score. ``key`` must be unique."""
    timeline = Timeline.overall(df, [score_column, key]).with_running(
        _later=RunningAggregate.sum(lit(1), "after")
    )
    # Among tied scores, the last row in sort order is followed only by higher scores.
    rank_key = struct(score_column, coalesce("_later", lit(0)).alias("later"))
    ranked_df = timeline.with_running(
        _next=RunningAggregate.min(rank_key, "after")
    ).rows
    return ranked_df.withColumn(
        rank_column, least(rank_key, "_next")["later"] + 1
    ).drop("_later", "_next")


def top_per_group(
    df: DataFrame,
    keys: Keys,
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str = "rank_no",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Spark applies the limit in each map task before the shuffle (for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so no task receives a huge group in full.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key_names(keys)).orderBy(*order_by)
    )
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= limit)


def _with_row_numbers(df: DataFrame, order_by: Keys) -> DataFrame:
    return (
        Timeline.overall(df, key_names(order_by))
        .with_running(_number=RunningAggregate.sum(lit(1)))
        .rows
    )
