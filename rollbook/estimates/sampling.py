"""Reproducible stratified sampling of the report for manual audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, lit, xxhash64

from rollbook.defaults import END, START
from rollbook.functions.dates import month_of
from rollbook.operators.pruning import load_reported_activities
from rollbook.operators.ranking import top_per_group
from rollbook.periods import Period
from rollbook.sources.tables import TableSource, Tables


def audit_sample(
    spark: SparkSession,
    data: TableSource,
    start: str = START,
    end: str = END,
    per_stratum: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Sample reported activities, stratified by month and type, with a sampling weight per row.

    Rows are ranked by a hash of the seed and activity ID, so the sample is independent of row order.
    """
    strata_cols = ["month_start", "activity_type_id"]
    activities = load_reported_activities(
        Tables.of(spark, data), Period.parse(start, end)
    ).select("activity_id", month_of().alias("month_start"), "activity_type_id")
    stratum_sizes = activities.groupBy(strata_cols).agg(
        count("*").alias("stratum_size")
    )
    sample_hash = xxhash64(lit(seed), "activity_id")
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return (
        top_per_group(
            activities, strata_cols, [sample_hash, "activity_id"], per_stratum
        )
        .join(stratum_sizes, strata_cols)
        .select("activity_id", *strata_cols, "stratum_size", weight.alias("weight"))
    )
