"""Read and write the CSV dialect used by offices and the downstream system.

Fields are quoted only when necessary, quotes are escaped by doubling, and backslash is a literal
character. Null and the empty string are both written as an empty field and read back as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    floor,
    greatest,
    lit,
    split_part,
    when,
)
from pyspark.sql.types import StructType

from rollbook.functions.csv_text import ends_in_quotes
from rollbook.operators.running import RunningAggregate
from rollbook.operators.skew import salted_join
from rollbook.sources.lines import (
    file_id,
    read_file_lines,
    file_name,
    concat_lines,
    list_non_empty_files,
)
from rollbook.workspace import materialize

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # With CRLF, Spark would also rewrite line feeds inside values, affecting every list column.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
# Files with multi-line values are not splittable on read, so cap their size.
_RECORDS_PER_FILE = 250_000
# Incoming files larger than this are parsed in chunks of about this size.
_PIECE_BYTES = 16 << 20
# A record only reaches this size when an unclosed quote extends it to the end of the file.
LONGEST_RECORD = 256 << 20


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new folder. Empty input produces a header-only file."""
    writer = rows.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=_RECORDS_PER_FILE
    )
    writer.mode("errorifexists").csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read ``write_csv`` output, failing on a header or type mismatch.

    Without a schema, all columns are strings and are named from the header.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, schema=schema)


def read_incoming_files(spark: SparkSession, path: str) -> DataFrame:
    """Read external, possibly malformed files into the ``export_file`` schema.

    ``path`` is a file, folder or glob. A file's office is its parent folder name, and its ID is a
    hash of its path. Large files are split into chunks, one per row. Each contains the header and
    consecutive complete records, with ``skipped`` counting the records before it. An oversized
    record yields a chunk with null text, located in the file by ``byte_start`` and ``byte_end``.
    """
    binary_files = list_non_empty_files(spark, path)
    is_large = col("length") > _PIECE_BYTES
    small_files = binary_files.where(~is_large).select(
        *_file_metadata_columns(), col("content").cast("string").alias("csv_text")
    )
    # Spark's scan skips zero-byte files, but validation needs to report them.
    empty_files = _list_file_names(binary_files).join(
        binary_files.select(*_file_metadata_columns()), "file_name", "left_anti"
    )
    files = small_files.unionByName(
        empty_files.withColumn("csv_text", lit("")), allowMissingColumns=True
    )
    files = files.withColumn("skipped", lit(0).cast("long"))
    if not binary_files.where(is_large).isEmpty():
        chunks = _split_large_files(
            binary_files.where(is_large).select(*_file_metadata_columns()), path
        )
        files = files.unionByName(chunks, allowMissingColumns=True)
    office = split_part("file_name", lit("/"), lit(-2)).alias("office")
    return files.select(file_id(), office, "*")


def _file_metadata_columns() -> list[Column]:
    return [
        file_name(),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
    ]


def _list_file_names(found: DataFrame) -> DataFrame:
    """Return the ``file_name`` of every input file, without copying the names out of the JVM."""
    spark = found.sparkSession
    jvm = found.sparkSession._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        found._jdf.inputFiles()
    )
    java_dataset = spark._jsparkSession.createDataset(
        input_files, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).select(file_name("value"))


def _split_large_files(files: DataFrame, path: str) -> DataFrame:
    lines = materialize(_read_large_file_lines(files.sparkSession, path))
    within_limit = col("end") - col("record_at") <= LONGEST_RECORD
    text = when(bool_and(within_limit), concat_lines(within_limit))
    headers = lines.where("record_no = 0").groupBy("file_id").agg(text.alias("header"))
    # Move each oversized record to its own chunk so it does not null the text of other records.
    record_key = ["file_id", "record_no"]
    oversized_records = (
        lines.where(~within_limit).select(*record_key, lit(1).alias("moved")).distinct()
    )
    flagged_lines = salted_join(
        lines, materialize(oversized_records), record_key, "left"
    ).fillna(0, "moved")
    chunk_index = floor(col("record_at") / _PIECE_BYTES) + col("moved")
    chunk_id = when(col("record_no") > 1, chunk_index).otherwise(0)
    chunks = flagged_lines.groupBy("file_id", chunk_id.alias("piece")).agg(
        text.alias("text"),
        greatest(F.min("record_no") - 1, lit(0)).alias("skipped"),
        F.min("at").alias("byte_start"),
        F.max("end").alias("byte_end"),
    )
    file_metadata = materialize(
        files.select(file_id(), "*").join(headers, "file_id", "left")
    )
    text_with_header = when(col("piece") > 0, concat("header", "text")).otherwise(
        col("text")
    )
    return salted_join(chunks, file_metadata, "file_id").select(
        *files.columns,
        text_with_header.alias("csv_text"),
        "skipped",
        *[
            when(text_with_header.isNull(), col(name)).alias(name)
            for name in ("byte_start", "byte_end")
        ],
    )


def _read_large_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``line`` with its offset ``at`` and its record's ``record_no`` and ``record_at``.

    Lines are read in parallel. A non-empty line starts a record unless it begins inside a quoted
    value. Each line preserves the quote state, toggles it, or resets it to a fixed value. The state
    can therefore be derived from the last reset and the number of toggles since.
    """
    text = col("value")
    opens_quote, stays_quoted = (
        ends_in_quotes(text, starts_quoted) for starts_quoted in (False, True)
    )
    toggle_count = coalesce("flips", lit(0))
    outside_quotes = (toggle_count - coalesce("void_flips", lit(0))) % 2 == 0
    starts_record = outside_quotes & ~col("is_empty")
    lines = read_file_lines(
        spark,
        path,
        only=col("_metadata.file_size") > _PIECE_BYTES,
        notes={
            "opens": opens_quote,
            "settles": opens_quote == stays_quoted,
            "is_empty": text.isin("", "\r"),
        },
        flips=RunningAggregate.sum(col("opens").cast("int"), "before"),
    )
    numbered_lines = lines.with_running(
        void_flips=RunningAggregate.max(when(col("settles"), toggle_count), "before")
    ).with_running(
        begun=RunningAggregate.sum(starts_record.cast("int")),
        record_at=RunningAggregate.max(when(starts_record, col("at"))),
    )
    return numbered_lines.rows.select(
        "file_id",
        "line",
        "at",
        "end",
        (col("begun") - 1).alias("record_no"),
        coalesce("record_at", lit(0)).alias("record_at"),
    )
