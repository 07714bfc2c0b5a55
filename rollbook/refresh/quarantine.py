"""Load a table with length-limited columns, quarantining invalid rows instead of aborting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructField, StructType

from rollbook.errors import ValidationError
from rollbook.operators.rules import DECLARED_RULES, Rule, violated_rules
from rollbook.operators.shaping import select_downstream_columns
from rollbook.plans.report import build_period_report
from rollbook.refresh.sync import Target
from rollbook.schemas import DOWNSTREAM_SCHEMA, REPORT_SCHEMA, TEXT
from rollbook.sources.stored import StoredTable
from rollbook.sources.tables import TableSource, Tables
from rollbook.workspace import materialize_with_metrics, new_scratch_path

QUARANTINE_SCHEMA = StructType([*REPORT_SCHEMA, StructField("reasons", TEXT)])


def load_with_quarantine(
    report: DataFrame,
    target: Target,
    quarantine: StoredTable,
    rules: Sequence[Rule] = DECLARED_RULES,
) -> DataFrame:
    """Load valid report rows into the target and quarantine the rest with their failure reasons.

    Values are never truncated. Returns each activity's load status. An empty report leaves both
    tables unchanged.
    """
    with_reasons = select_downstream_columns(report, *REPORT_SCHEMA.names).withColumn(
        "reasons", violated_rules(rules)
    )
    evaluated, metrics = materialize_with_metrics(
        with_reasons.select(QUARANTINE_SCHEMA.names), rows=count("*")
    )
    is_valid = col("reasons").isNull()
    if metrics["rows"]:
        # Write the quarantine first, so that a row is never missing from both tables.
        quarantined_count = quarantine.replace(evaluated.where(~is_valid))
        loaded_count = target.replace(
            select_downstream_columns(evaluated.where(is_valid))
        )
        if loaded_count + quarantined_count != metrics["rows"]:
            raise ValidationError(
                f"{loaded_count} loaded and {quarantined_count} set aside of {metrics['rows']}"
            )
    return evaluated.select("activity_id", is_valid.alias("loaded"), "reasons")


def quarantine_load(spark: SparkSession, data: TableSource) -> DataFrame:
    """Load the full report history into scratch tables and return load statuses and reasons."""
    return load_with_quarantine(
        build_period_report(Tables.of(spark, data)),
        StoredTable(spark, new_scratch_path(spark, "target"), DOWNSTREAM_SCHEMA),
        StoredTable(spark, new_scratch_path(spark, "quarantine"), QUARANTINE_SCHEMA),
    )
