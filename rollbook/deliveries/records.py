"""Parse delivered files into typed records, each accepted or rejected with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    length,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from rollbook.deliveries.cells import split_large_files
from rollbook.functions import csv_text
from rollbook.functions.dates import parse_compact_timestamp, parse_export_timestamp
from rollbook.functions.text import compute_once, parse_unsigned_int
from rollbook.schemas import (
    DOWNSTREAM_COLUMN_MAP,
    HEADER_PREFIX,
    HEADERS,
    REPORT_SCHEMA,
    MAX_SUBJECT_LENGTH,
    TEXT,
)
from rollbook.sources.tables import TableSource, Tables

_FILE_COLUMNS = (
    "file_id",
    "office",
    "file_name",
    "received_at",
    "byte_start",
    "byte_end",
)
# Columns that only split files have, with their defaults for unsplit files.
_SPLIT_COLUMN_DEFAULTS = {"skipped": 0, "byte_start": None, "byte_end": None}
_TEXT_COLUMNS = [
    column for column in DOWNSTREAM_COLUMN_MAP if REPORT_SCHEMA[column].dataType == TEXT
]


def expected_headers(prefix: str = HEADER_PREFIX) -> list[str]:
    return [prefix + HEADERS[column] for column in REPORT_SCHEMA.names]


def is_record() -> Column:
    return col("record_no") > 0


def is_accepted() -> Column:
    return is_record() & col("reason").isNull()


def judged_records(files: DataFrame, prefix: str = HEADER_PREFIX) -> DataFrame:
    """Parse report records by header name and validate them in a single pass without a shuffle.

    Each file also produces a file-level row with ``record_no`` 0. A row with a ``reason`` is
    rejected and keeps its ``record_text``. A file is rejected unless its header has each report
    header exactly once; column order and extra columns are ignored.
    A file may be split into pieces. A piece with null text is rejected with its byte range.
    """
    text = col("csv_text")
    with_layout = files.withColumn(
        "header", compute_once(csv_text.header(text))
    ).withColumn(
        "layout", compute_once(header_layout(col("header"), prefix, text.isNull()))
    )
    parsed = _parse_records(with_layout, *_FILE_COLUMNS, "layout").withColumn(
        "typed", parse_typed_values()
    )
    reason = when(is_record(), rejection_reason()).otherwise(col("layout.fault"))
    return parsed.withColumn("reason", compute_once(reason)).select(
        *_FILE_COLUMNS,
        "record_no",
        "reason",
        when(col("reason").isNotNull(), col("col")).alias("record_text"),
        "typed.*",
    )


def header_layout(
    header: Column, prefix: str, is_unterminated: Column | bool = False
) -> Column:
    """Return a struct of the header's field count, error code if any, and report column indexes."""
    expected = expected_headers(prefix)
    matched = F.filter(header, lambda name: name.isin(expected))
    error_code = (
        when(lit(is_unterminated), "endless_record")
        .when(size(header) == 0, "no_header")
        .when(size(array_distinct(matched)) < len(expected), "missing_headers")
        .when(size(matched) > len(expected), "repeated_headers")
    )
    indexes = [
        (array_position(header, name) - 1).cast("int").alias(column)
        for column, name in zip(REPORT_SCHEMA.names, expected)
    ]
    return struct(size(header).alias("width"), error_code.alias("fault"), *indexes)


def parse_typed_values() -> Column:
    """Parse a row's ``fields`` into typed values using its ``layout``. Invalid values become null."""

    def get_field(column: str) -> Column:
        return csv_text.field_value(col("fields"), col(f"layout.{column}"))

    return struct(
        parse_unsigned_int(get_field("activity_id"), 18, "long").alias("activity_id"),
        parse_unsigned_int(get_field("activity_type_id"), 9, "int").alias(
            "activity_type_id"
        ),
        parse_unsigned_int(get_field("status_id"), 9, "int").alias("status_id"),
        parse_export_timestamp(get_field("activity_date_time")).alias(
            "activity_date_time"
        ),
        *[get_field(column).alias(column) for column in _TEXT_COLUMNS],
    )


def rejection_reason() -> Column:
    """Return the first validation error in a row's ``layout``, ``fields`` or ``typed``, or null."""
    return coalesce(
        col("layout.fault"),
        when(size("fields") < col("layout.width"), "too_few_fields")
        .when(size("fields") > col("layout.width"), "too_many_fields")
        .when(col("typed.activity_type_id").isNull(), "bad_type")
        .when(col("typed.status_id").isNull(), "bad_status")
        .when(col("typed.activity_date_time").isNull(), "bad_date")
        .when(length("typed.subject") > MAX_SUBJECT_LENGTH, "long_subject"),
    )


def delivered_records(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return every record, unvalidated, as an array of strings with nulls for empty fields.

    A file's header is its record 0.
    """
    fields = transform("fields", csv_text.unescaped).alias("fields")
    records = _parse_records(delivered_files(spark, data), "file_id").dropna(
        subset="pos"
    )
    return records.select("file_id", "record_no", fields)


def compact_timestamp(
    spark: SparkSession, data: TableSource, prefix: str = HEADER_PREFIX
) -> DataFrame:
    """Read the two-column snapshot files and parse their 14-digit values as timestamps.

    An invalid timestamp becomes null instead of rolling over or failing the job.
    """
    files = delivered_files(spark, data)
    fields = col("fields")
    expected = [
        prefix + HEADERS[column] for column in ("activity_id", "activity_date_time")
    ]
    return (
        _parse_records(
            files.where(csv_text.header(col("csv_text")) == lit(expected)), "file_id"
        )
        .where(is_record() & (size(fields) == len(expected)))
        .select(
            "file_id",
            csv_text.field_value(fields, 0).alias("id_text"),
            csv_text.field_value(fields, 1).alias("date_text"),
        )
        .withColumn("activity_date_time", parse_compact_timestamp(col("date_text")))
    )


def delivered_files(spark: SparkSession, data: TableSource) -> DataFrame:
    """Read the ``export_file`` table, partitioned for parsing, with large files split into pieces."""
    return split_large_files(Tables.of(spark, data)["export_file"])


def _parse_records(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each record into ``fields``. A file with no records yields one row with null ``pos``."""
    defaults = {
        name: value
        for name, value in _SPLIT_COLUMN_DEFAULTS.items()
        if name not in files.columns
    }
    position = col("pos")
    skipped = col("skipped").cast("int")
    return (
        files.withColumns(
            {name: lit(value).cast("long") for name, value in defaults.items()}
        )
        .select(
            *passthrough_cols,
            "skipped",
            posexplode_outer(csv_text.records(col("csv_text"))),
        )
        .where((skipped == 0) | ~position.eqNullSafe(0))
        .withColumn("fields", compute_once(csv_text.escaped_fields(col("col"))))
        .withColumn("record_no", when(position > 0, position + skipped).otherwise(0))
    )
