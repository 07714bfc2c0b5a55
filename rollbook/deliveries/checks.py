"""File-level checks for empty deliveries and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_and,
    col,
    concat,
    concat_ws,
    count,
    greatest,
    lit,
    min_by,
    nullif,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    when,
)

from rollbook.deliveries.cells import split_large_files, aggregate_per_file
from rollbook.deliveries.records import delivered_files, expected_headers
from rollbook.errors import ValidationError
from rollbook.functions import csv_text
from rollbook.functions.text import compute_once
from rollbook.operators.skew import with_group_totals
from rollbook.schemas import HEADER_PREFIX
from rollbook.sources.csv_files import read_incoming_files
from rollbook.sources.tables import TableSource, Tables
from rollbook.workspace import materialize

_ERROR_MESSAGES = {
    "endless_record": "a record that does not end, past which only a salvage can read",
    "no_header": "no header",
    "no_rows": "a header but no rows",
}
# Matches the part number, job UUID and file counter in the part file names of a Spark write.
_PART_FILE_PATTERN = r"(?<=/part-)\d+-([0-9a-f-]{36})-c\d+"


def csv_validation(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the header field count, record count and validation status of each delivered file."""
    files = delivered_files(spark, data)
    file_counts = aggregate_per_file(files, _count_records(files), "records")
    return file_counts.withColumn("outcome", _validation_status()).drop("file_name")


def _count_records(files: DataFrame, *extra_cols: Column) -> DataFrame:
    text = col("csv_text")
    record_count = col("found")
    return files.withColumn("found", compute_once(size(csv_text.records(text)))).select(
        "file_id",
        "file_name",
        size(csv_text.header(text)).alias("header_fields"),
        when(text.isNotNull(), greatest(record_count - 1, lit(0)))
        .cast("long")
        .alias("records"),
        *extra_cols,
    )


def _validation_status() -> Column:
    """Return a file's error code, or ``ok``. Header names and record widths are not checked."""
    return (
        when(col("records").isNull(), "endless_record")
        .when(col("header_fields") == 0, "no_header")
        .when(col("records") == 0, "no_rows")
        .otherwise("ok")
    )


def validate_files(spark: SparkSession, path: str) -> int:
    """Return the record count, raising unless every file at the path has a header and a record.

    The part files of one export are validated as one file. Each needs a header but may have no
    rows, since Spark writes the first part even when it is empty. An oversized record is reported
    by its byte range.
    """
    files = read_incoming_files(spark, path)
    start = col("byte_start")
    byte_range = concat(lit(", bytes "), start, lit(" to "), col("byte_end"))
    byte_range = (
        byte_range if "byte_start" in files.columns else lit(None).cast("string")
    )
    record_count = when(bool_and(col("records").isNotNull()), F.sum("records"))
    by_outcome = (
        _count_records(files, byte_range.alias("place"))
        .groupBy(
            regexp_replace("file_name", _PART_FILE_PATTERN, "*-$1-*").alias("file_name")
        )
        .agg(
            F.min("header_fields").alias("header_fields"),
            record_count.alias("records"),
            F.min("place").alias("place"),
        )
        .withColumn("outcome", _validation_status())
        .groupBy("outcome")
        .agg(
            count("*").alias("files"),
            F.min(concat_ws("", "file_name", "place")).alias("example"),
            F.sum("records").alias("records"),
        )
        .collect()
    )
    errors = [
        f"{row.files} file(s) with {_ERROR_MESSAGES[row.outcome]}, such as {row.example}"
        for row in sorted(by_outcome)
        if row.outcome in _ERROR_MESSAGES
    ]
    if errors or not by_outcome:
        raise ValidationError("; ".join(errors) or f"no files at {path}")
    return by_outcome[0].records


def export_drift_audit(
    spark: SparkSession, data: TableSource, prefix: str = HEADER_PREFIX
) -> DataFrame:
    """Audit each file for missing, extra or reordered headers, wrong field counts, and resends.

    ``resend_of`` is the earliest file from the same office with the same content. Contents are
    compared by SHA-256 to avoid shuffling the file text.
    """
    text, header = col("csv_text"), col("header")
    expected = expected_headers(prefix)
    widths = transform(
        csv_text.records(text), lambda record: size(csv_text.escaped_fields(record))
    )
    short_widths = F.filter("widths", lambda width: width < size(header))
    long_widths = F.filter("widths", lambda width: width > size(header))
    files = Tables.of(spark, data)["export_file"]
    pieces = split_large_files(files.withColumn("content", sha2(text, 256)))
    audited = (
        pieces.withColumn("header", compute_once(csv_text.header(text)))
        .withColumn("widths", compute_once(widths))
        .select(
            "file_id",
            size(array_except(lit(expected), header)).alias("missing_headers"),
            size(F.filter(header, lambda name: ~name.isin(expected))).alias(
                "extra_headers"
            ),
            (header == lit(expected)).alias("exact_layout"),
            size(short_widths).cast("long").alias("short_records"),
            size(long_widths).cast("long").alias("long_records"),
            "office",
            "received_at",
            "content",
        )
    )
    audited = aggregate_per_file(pieces, audited, "short_records", "long_records")
    earliest_file_id = min_by("file_id", struct("received_at", "file_id")).alias(
        "earliest"
    )
    return (
        with_group_totals(materialize(audited), ["office", "content"], earliest_file_id)
        .withColumn("resend_of", nullif(col("earliest"), col("file_id")))
        .drop("office", "received_at", "content", "earliest")
    )
