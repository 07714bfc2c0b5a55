"""Reconciliation of the downstream table against the source, by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, sha2, to_json, unhex

from rollbook.functions.dates import month_of
from rollbook.operators.shaping import select_downstream_columns
from rollbook.plans.report import build_period_report
from rollbook.schemas import DOWNSTREAM_SCHEMA
from rollbook.sources.tables import TableSource, Tables


def target_reconciliation(spark: SparkSession, data: TableSource) -> DataFrame:
    """Reconcile the downstream table's last load against the report for all dates, by month."""
    tables = Tables.of(spark, data)
    return reconcile(
        select_downstream_columns(build_period_report(tables)), tables["report_target"]
    )


def reconcile(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare two DataFrames with the downstream schema by month. Undated rows have a null month.

    The table has no key, so duplicates count: ``missing_rows`` are expected more often than they
    were loaded, and ``stale_rows`` the reverse. Rows are reduced to a SHA-256 before the shuffle.
    """

    def hash_and_tag_rows(df: DataFrame, in_report: int) -> DataFrame:
        values = array(
            *[col(column).cast("string") for column in DOWNSTREAM_SCHEMA.names]
        )
        return df.select(
            month_of("Activity_Date_act").alias("month_start"),
            unhex(sha2(to_json(values), 256)).alias("content"),
            lit(in_report).alias("report_rows"),
            lit(1 - in_report).alias("target_rows"),
        )

    def sum_excess(left_col: str, right_col: str) -> Column:
        return F.sum(greatest(col(left_col) - col(right_col), lit(0)))

    totals = [
        F.sum(count_col).alias(count_col)
        for count_col in ("report_rows", "target_rows")
    ]
    return (
        hash_and_tag_rows(expected, 1)
        .union(hash_and_tag_rows(actual, 0))
        .groupBy("month_start", "content")
        .agg(*totals)
        .groupBy("month_start")
        .agg(
            *totals,
            sum_excess("report_rows", "target_rows").alias("missing_rows"),
            sum_excess("target_rows", "report_rows").alias("stale_rows"),
        )
    )
