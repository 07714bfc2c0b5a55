"""Data quality rules and schema validation for the downstream table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    length,
    lit,
    octet_length,
    when,
)
from pyspark.sql.types import StructType

from rollbook.errors import ValidationError
from rollbook.schemas import DOWNSTREAM_SCHEMA, MAX_SUBJECT_LENGTH


@dataclass(frozen=True)
class Required:
    """A not-null constraint on a column."""

    name: str
    column: str

    def broken(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class MaxLength:
    """A maximum length constraint on a column, in code points or UTF-8 bytes. Nulls pass."""

    name: str
    column: str
    limit: int
    in_bytes: bool = False

    def broken(self) -> Column:
        length_func = octet_length if self.in_bytes else length
        return coalesce(
            length_func(col(self.column).cast("string")) > self.limit, lit(False)
        )


Rule = Required | MaxLength

# Rules for all downstream tables, including the wide ones that this library creates.
BASIC_RULES = (
    Required("null_type", "Activity_Type_act"),
    Required("null_date", "Activity_Date_act"),
    Required("null_status", "Activity_Status_act"),
    MaxLength("long_subject", "Subject_act", MAX_SUBJECT_LENGTH),
)
# The declared table stores email lists as VARCHAR(255) and name lists as TEXT.
EMAIL_RULES = (
    MaxLength("long_source_email", "Source_Email_act", 255),
    MaxLength("long_target_email", "Target_Email_act", 255),
)
NAME_RULES = (
    MaxLength("long_assignee_name", "Assignee_Name_act", 65535, in_bytes=True),
    MaxLength("long_target_name", "Target_Name_act", 65535, in_bytes=True),
)
DECLARED_RULES = BASIC_RULES + EMAIL_RULES + NAME_RULES


def violated_rules(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of the rules a row violates, or null if it is valid."""
    names = concat_ws(",", *[when(rule.broken(), rule.name) for rule in rules])
    return when(names != "", names)


def count_schema_mismatches(
    actual: StructType, expected: StructType = DOWNSTREAM_SCHEMA
) -> int:
    """Count positional name (case-insensitive) or type mismatches, plus missing or extra fields."""
    actual_fields, expected_fields = (
        [(f.name.lower(), f.dataType) for f in schema] for schema in (actual, expected)
    )
    return sum(
        left != right for left, right in zip_longest(actual_fields, expected_fields)
    )


def check_rows(df: DataFrame, rules: Sequence[Rule] = DECLARED_RULES) -> DataFrame:
    """Run all checks in one pass, returning ``check_name``, ``observed`` and ``passed`` for each.

    Missing columns are treated as all null, so a schema mismatch does not mask other failures.
    """
    existing_columns = {column.lower() for column in df.columns}
    missing_columns = {
        rule.column: lit(None)
        for rule in rules
        if rule.column.lower() not in existing_columns
    }
    counts = df.withColumns(missing_columns).agg(
        F.count("*").alias("row_count"),
        lit(count_schema_mismatches(df.schema)).cast("long").alias("column_layout"),
        *[count_if(rule.broken()).alias(rule.name) for rule in rules],
    )
    observed = col("observed")
    passed = when(col("check_name") == "row_count", observed > 0).otherwise(
        observed == 0
    )
    return counts.unpivot([], None, "check_name", "observed").withColumn(
        "passed", passed
    )


def check_counts(df: DataFrame, **counts: Column) -> DataFrame:
    """Check that each aggregate is positive. The result has the same schema as ``check_rows``."""
    observed_df = df.agg(
        *[count.cast("long").alias(name) for name, count in counts.items()]
    )
    checks = observed_df.unpivot([], None, "check_name", "observed")
    return checks.withColumn("passed", col("observed") > 0)


def require_passed(checks: DataFrame) -> None:
    """Raise ``ValidationError`` listing the failed checks, if any. Expects one row per check."""
    failed_checks = checks.where(~col("passed")).collect()
    if failed_checks:
        names = ", ".join(
            f"{check.check_name} ({check.observed})" for check in failed_checks
        )
        raise ValidationError(f"checks failed: {names}")
