"""Split a large file stored in a single cell into pieces that can be parsed in parallel.

The task that reads the cell splits it at fixed byte offsets without parsing it. Other tasks build
a transition table for each chunk, mapping every possible parser entry state to its exit state.
Composing these small tables gives each chunk's actual entry state and first record boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    explode,
    get,
    greatest,
    inline,
    length,
    lit,
    map_from_arrays,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from rollbook.functions import csv_text
from rollbook.functions.text import compute_once
from rollbook.operators.skew import (
    salt_bucket_count,
    salted_join,
    ensure_min_parallelism,
)
from rollbook.workspace import materialize

# A cell holds under 2 GB, so a file has at most 512 chunks and window partitions stay small.
CHUNK_BYTES = 4 << 20


def split_large_files(files: DataFrame, chunk_bytes: int | None = None) -> DataFrame:
    """Distribute ``export_file`` rows for parallel parsing. ``file_id`` must be unique.

    A file larger than ``chunk_bytes`` becomes several rows, as in ``read_incoming_files``. Each has
    the header, a sequence of complete records, and the number of preceding records in ``skipped``.
    That column is added only if at least one file is split. Other columns are copied to each row.
    """
    chunk_bytes = chunk_bytes or CHUNK_BYTES
    is_large = (octet_length("csv_text") > chunk_bytes).eqNullSafe(True)
    if files.where(is_large).isEmpty():
        return ensure_min_parallelism(files)
    metadata_cols = files.drop("csv_text").columns
    chunks = materialize(
        _split_into_chunks(files.where(is_large), metadata_cols, chunk_bytes)
    )
    pieces = _attach_headers(
        materialize(_align_to_record_boundaries(chunks, metadata_cols))
    )
    small_files = ensure_min_parallelism(files.where(~is_large)).withColumn(
        "skipped", lit(0)
    )
    return small_files.unionByName(pieces.select(small_files.columns))


def aggregate_per_file(
    pieces: DataFrame, piece_counts: DataFrame, *totals: str
) -> DataFrame:
    """Aggregate the counts for each row of ``pieces`` to one row per file, summing ``totals``."""
    if "skipped" not in pieces.columns:
        return piece_counts
    sums = [F.sum(name).alias(name) for name in totals]
    return (
        piece_counts.groupBy(piece_counts.drop(*totals).columns)
        .agg(*sums)
        .select(piece_counts.columns)
    )


def _split_into_chunks(
    files: DataFrame, metadata_cols: list[str], size: int
) -> DataFrame:
    """Split files into chunks of ``bytes``, with ``exits`` mapping entry states to exit states."""
    cell, chunk = col("cell"), col("chunk")
    chunks = (
        files.select(
            *metadata_cols, compute_once(col("csv_text").cast("binary")).alias("cell")
        )
        .withColumn("chunk", explode(sequence(lit(0), length(cell) - 1, lit(size))))
        .select(
            *metadata_cols, chunk, substring(cell, chunk + 1, lit(size)).alias("bytes")
        )
        .repartition(salt_bucket_count(files.sparkSession), "file_id", chunk)
    )
    entry_states = lit(list(csv_text.PARSER_STATES))
    exit_states = transform(
        entry_states, lambda state: csv_text.state_after(state, _decode_single_byte())
    )
    return chunks.withColumn("exits", map_from_arrays(entry_states, exit_states))


def _align_to_record_boundaries(
    chunks: DataFrame, metadata_cols: list[str]
) -> DataFrame:
    """Regroup chunks into pieces of ``text``, split at each chunk's first record boundary, if any."""
    chunk = col("chunk")
    split_offset = col("cut")
    content = col("bytes")
    preceding = (
        Window.partitionBy("file_id")
        .orderBy(chunk)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    entry_state = aggregate(
        "earlier",
        lit(csv_text.PARSER_STATES[0]),
        lambda state, transitions: transitions[state],
    )
    states = chunks.withColumn("earlier", collect_list("exits").over(preceding)).select(
        "file_id", chunk, entry_state.alias("state")
    )
    boundary = when(chunk == 0, 0).otherwise(
        csv_text.first_record_boundary(col("state"), _decode_single_byte())
    )
    join_keys = ["file_id", "chunk"]
    chunks_with_state = chunks.join(materialize(states), join_keys)
    boundaries = materialize(
        chunks_with_state.select(*join_keys, boundary.alias("cut"))
    )
    previous_piece = F.max(when(split_offset.isNotNull(), chunk)).over(preceding)
    head, tail = (
        struct(piece.alias("piece"), part.cast("string").alias("part"))
        for piece, part in (
            (col("owner"), coalesce(substring(content, lit(1), split_offset), content)),
            (chunk, substring(content, split_offset + 1, length(content))),
        )
    )
    parts = sort_array(collect_list(struct(chunk, "part")))
    return (
        chunks.join(
            materialize(boundaries.withColumn("owner", previous_piece)), join_keys
        )
        .select(*metadata_cols, chunk, inline(array(head, tail)))
        .dropna(subset=["piece", "part"])
        .repartition(salt_bucket_count(chunks.sparkSession), "file_id", "piece")
        .groupBy(*metadata_cols, "piece")
        .agg(array_join(parts["part"], "").alias("text"))
        # Prepend an empty line so that a leading BOM is parsed as data, except at the file's start.
        .withColumn("text", concat(when(col("piece") > 0, "\n").otherwise(""), "text"))
        .withColumn("records", compute_once(csv_text.records(col("text"))))
        .withColumns({"found": F.size("records"), "first": get("records", 0)})
        .drop("records")
    )


def _attach_headers(pieces: DataFrame) -> DataFrame:
    """Return the pieces that contain data records, each starting with its file's header.

    A file with no data records keeps one piece: the one with the header, or else the first.
    """
    record_count = col("found")
    preceding_count = col("before")
    total_count = col("total")
    file_window = Window.partitionBy("file_id")
    piece_counts = pieces.select(
        "file_id",
        "piece",
        record_count,
        (F.sum(record_count).over(file_window.orderBy("piece")) - record_count).alias(
            "before"
        ),
        F.sum(record_count).over(file_window).alias("total"),
    )
    should_keep = when(total_count == 0, col("piece") == 0).otherwise(record_count > 0)
    offsets = materialize(piece_counts.where(should_keep).drop("found"))
    with_offsets = pieces.join(offsets, ["file_id", "piece"])
    headers = with_offsets.where(preceding_count == 0).select(
        "file_id", col("first").alias("header")
    )
    output_pieces = with_offsets.where(
        (preceding_count + record_count > 1) | (total_count <= 1)
    )
    # Wrap the header in a BOM and CRLF to preserve any leading BOM or trailing CR of its own.
    header = concat(lit(csv_text.BYTE_ORDER_MARK), "header", lit("\r\n"))
    return salted_join(output_pieces, materialize(headers), "file_id").withColumns(
        {
            "csv_text": concat(when(preceding_count > 0, header).otherwise(""), "text"),
            "skipped": greatest(preceding_count - 1, lit(0)),
        }
    )


def _decode_single_byte() -> Column:
    """Decode a chunk as one character per byte, since it may start or end mid-character."""
    return decode("bytes", "ISO-8859-1")
