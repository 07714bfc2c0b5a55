"""Locate documents in unindexed flat token files by scanning for end-of-document ids.

Files are split into blocks that are searched independently. A prefix scan then gives each block
the number of preceding documents and the end position of the last one, so a document may span any
number of blocks.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    lit,
    sequence,
    struct,
    substr,
    transform,
    when,
)

from rollbook.llm.batches import Batches, map_batches
from rollbook.llm.files import read_range
from rollbook.operators.running import RunningAggregate, Timeline
from rollbook.sources.folders import Folder
from rollbook.workspace import materialize


def document_lengths(
    spark: SparkSession,
    folder: str,
    end_id: int,
    dtype: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return the location and token count of each document in the ``*.bin`` files under a folder.

    The columns are ``document_no`` (zero-based, in ``file`` order), ``file`` (relative path),
    ``start`` (token offset), ``n_tokens`` (excluding the end id) and ``terminated``. Two
    consecutive end ids delimit an empty document. Tokens after a file's last end id form an
    unterminated document; documents never span files. Empty files and trailing bytes that do not
    form a complete id are ignored.
    """
    if block_tokens < 1:
        raise ValueError("a block must hold a token")
    base_path = Folder(spark, folder).address
    blocks_df = _list_blocks(spark, base_path, np.dtype(dtype).itemsize, block_tokens)
    find_ends = partial(_find_document_ends, base_path, end_id, dtype, block_tokens)
    schema = "file string, file_tokens long, first long, ends array<long>"
    ends_df = materialize(map_batches(blocks_df, find_ends, schema))

    prefix_scan = Timeline.overall(ends_df, ["file", "first"]).with_running(
        earlier=RunningAggregate.sum(F.size("ends"), "before"),
        latest=RunningAggregate.max(
            struct("file", array_max("ends").alias("end")), "before"
        ),
    )
    previous_end = when(col("latest.file") == col("file"), col("latest.end")).otherwise(
        -1
    )
    spans = transform(
        "ends",
        lambda end, index: struct(
            (coalesce("earlier", lit(0)) + index).alias("document_no"),
            (coalesce(get("ends", index - 1), previous_end) + 1).alias("start"),
            end.alias("end"),
        ),
    )
    return prefix_scan.rows.select("file", "file_tokens", inline(spans)).select(
        "document_no",
        "file",
        "start",
        (col("end") - col("start")).alias("n_tokens"),
        (col("end") < col("file_tokens")).alias("terminated"),
    )


def _list_blocks(
    spark: SparkSession, base_path: str, itemsize: int, block_tokens: int
) -> DataFrame:
    """List each block's ``file`` and ``first`` token offset without reading file contents."""
    listing_df = spark.read.load(
        base_path, format="binaryFile", pathGlobFilter="*.bin", recursiveFileLookup=True
    )
    relative_path = substr("path", lit(len(base_path.rstrip("/")) + 2))
    files_df = listing_df.select(
        relative_path.alias("file"), expr(f"length div {itemsize}").alias("file_tokens")
    )
    block_starts = sequence(lit(0), col("file_tokens") - 1, lit(block_tokens))
    blocks_df = files_df.where("file_tokens > 0").withColumn(
        "first", explode(block_starts)
    )
    return blocks_df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))


def _find_document_ends(
    folder: str, end_id: int, dtype: str, block_tokens: int, batches: Batches
) -> Batches:
    """Find the document end offsets in each block. An unterminated document ends at end of file."""
    itemsize = np.dtype(dtype).itemsize
    for batch in batches:
        for row_index, block in enumerate(batch.to_pylist()):
            block_start = block["first"]
            file_tokens = block["file_tokens"]
            size = min(block_tokens, file_tokens - block_start)
            content = read_range(
                folder, block["file"], block_start * itemsize, size * itemsize
            )
            ids = np.frombuffer(content, dtype, size)
            ends = np.flatnonzero(ids == end_id) + block_start
            if block_start + size == file_tokens and ids[-1] != end_id:
                ends = np.append(ends, file_tokens)
            if len(ends):
                yield batch.slice(row_index, 1).append_column("ends", pa.array([ends]))
