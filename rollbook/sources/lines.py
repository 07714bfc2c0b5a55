"""Read files of any size as lines with exact byte offsets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rollbook.functions.csv_text import BYTE_ORDER_MARK
from rollbook.operators.running import RunningAggregate, Timeline
from rollbook.workspace import materialize_with_metrics

_BOM_BYTES = len(BYTE_ORDER_MARK.encode())
_PIECE_BYTES = 16 << 20


def file_name(uri: Column | str = "_metadata.file_path") -> Column:
    """Normalize a file URI, since listings and scans use different numbers of slashes."""
    return regexp_replace(uri, r"\A(\w+):///", "$1:/").alias("file_name")


def file_id(name: Column | str = "file_name") -> Column:
    return xxhash64(name).alias("file_id")


def list_non_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Load the non-empty files at a path, folder or glob with the ``binaryFile`` source."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )


def read_file_lines(
    spark: SparkSession,
    path: str,
    only: Column | None = None,
    notes: Mapping[str, Column] | None = None,
    **aggregates: RunningAggregate,
) -> Timeline:
    """Read each ``line`` per ``file_id``, with its terminator and byte offsets ``at`` and ``end``.

    Each file split is read by its own task and forms one ``block`` of the timeline. ``only``
    filters files on ``_metadata``. ``notes`` are extra columns computed once from ``value``, the
    line without its line feed. Additional running ``aggregates`` may reference them.
    """
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    raw_lines = (text_df if only is None else text_df.where(only)).select(
        file_id(file_name()),
        "_metadata.file_size",
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("number"),
        (octet_length("value") + 1).cast("long").alias("size"),
        "value",
    )
    materialized_df, metrics = materialize_with_metrics(
        raw_lines.withColumns(dict(notes or {})), last_block=F.max("block")
    )
    line_size = col("size")
    running_size = col("so_far")
    total_size = col("in_all")
    lines = Timeline.of_blocks(
        materialized_df, "file_id", ["number"], bool(metrics["last_block"])
    )
    lines = lines.with_running(
        so_far=RunningAggregate.sum(line_size),
        in_all=RunningAggregate.sum(line_size, "all"),
        **aggregates,
    )

    # The reader strips any byte order mark and final line feed, so infer both from the file size.
    size_diff = col("file_size") - total_size
    offset_error = raise_error(
        "byte positions need files that are not compressed and do not change"
    )
    bom_size = when(size_diff.isin(-1, 0), 0).when(
        (size_diff - _BOM_BYTES).isin(-1, 0), _BOM_BYTES
    )
    bom_size = bom_size.otherwise(offset_error)
    is_first = running_size == line_size
    is_unterminated = (running_size == total_size) & (size_diff < bom_size)
    bom_prefix = when(is_first & (bom_size > 0), BYTE_ORDER_MARK).otherwise("")
    return lines.with_columns(
        line=concat(bom_prefix, "value", when(is_unterminated, "").otherwise("\n")),
        at=when(is_first, 0).otherwise(running_size - line_size + bom_size),
        end=least(running_size + bom_size, "file_size"),
    )


def read_byte_ranges(
    spark: SparkSession, path: str, ranges: DataFrame, chunk_bytes: int = _PIECE_BYTES
) -> DataFrame:
    """Read line-aligned byte ranges from the files at ``path``.

    ``ranges`` has ``file_name``, ``byte_start`` and ``byte_end``, and must not contain overlaps.
    Each range is returned in chunks of about ``chunk_bytes``, so it may be of any length.
    Concatenating its ``content`` in ``piece_start`` order reproduces the original bytes exactly.
    """
    range_starts = ranges.dropna(subset="byte_start").select(
        file_id(),
        col("byte_start").alias("at"),
        struct("byte_start", "byte_end", "file_name").alias("range"),
    )
    lines = read_file_lines(spark, path).rows.select("file_id", "at", "end", "line")
    # The text reader returns no lines for a file that contains only a byte order mark.
    bom_only_files = list_non_empty_files(spark, path).where(
        col("length") == _BOM_BYTES
    )
    bom_only_files = bom_only_files.where(
        col("content").cast("string") == BYTE_ORDER_MARK
    ).select(file_id(file_name()), lit(0), "length", lit(BYTE_ORDER_MARK))
    lines_and_ranges = lines.union(bom_only_files).unionByName(
        range_starts, allowMissingColumns=True
    )
    blocks_df = lines_and_ranges.withColumn("block", expr(f"`at` div {chunk_bytes:d}"))
    # A range row has a null ``end``, so it sorts before its first line.
    timeline = Timeline.of_blocks(
        blocks_df, "file_id", ["at", "end"], split=True
    ).with_running(latest=RunningAggregate.max(col("range")))
    return (
        timeline.rows.where(col("end") <= col("latest.byte_end"))
        .groupBy("latest.file_name", "latest.byte_start", "latest.byte_end", "block")
        .agg(
            F.min("at").alias("piece_start"),
            concat_lines().cast("binary").alias("content"),
        )
        .drop("block")
    )


def concat_lines(only: Column | bool = True) -> Column:
    """Return an aggregate expression that concatenates a group's lines in file order."""
    lines = collect_list(when(lit(only), struct("at", "line")))
    return array_join(sort_array(lines)["line"], "")
