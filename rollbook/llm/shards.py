"""Write token sequences to binary shards in training order.

A keyed permutation assigns each sequence a slot. Slot ``s`` is stored in shard ``s // per_shard``
at byte offset ``s % per_shard * stride``. A trainer can therefore read the files sequentially and
only needs the next slot number to resume.
"""

from __future__ import annotations

import hashlib
import json
import math
import zlib
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    shiftright,
)

from rollbook.errors import RollbookError, WriteConflictError
from rollbook.llm.batches import Batches, groups, map_batches, mixed, sizes_to_offsets
from rollbook.llm.files import read_range, whole_file
from rollbook.llm.packing import SEQUENCE_BITS
from rollbook.sources.folders import Folder
from rollbook.workspace import materialize, short_lived_shuffles

_MANIFEST = "_manifest.json"
_FEISTEL_PASSES = 8
_READ_BYTES = 8 << 20


@dataclass(frozen=True)
class ShardLayout:
    """Shard format: ``length`` little-endian ``dtype`` ids per slot, padded with ``pad_id``."""

    length: int = 2048
    dtype: str = "<u2"
    pad_id: int = 0
    per_shard: int = 8192

    @property
    def stride(self) -> int:
        return self.length * np.dtype(self.dtype).itemsize

    def file_name(self, shard: int) -> str:
        return f"shard-{shard:08d}.bin"


def permute_indices(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map ``indices`` through the permutation of ``0 .. size - 1`` determined by ``key``.

    A Feistel network permutes the range up to the next power of four. Out-of-range results are
    permuted again until they fall below ``size`` (cycle walking), which takes fewer than four
    iterations on average.
    """
    half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
    mask = np.uint64((1 << half_bits) - 1)
    subkeys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _FEISTEL_PASSES), "<u8"
    )
    slots = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for subkey in subkeys:
            left, right = right, left ^ (mixed(right + subkey) & mask)
        slots[pending] = left << half_bits | right
        pending = pending[slots[pending] >= size]
    return slots.astype(np.int64)


def write_shards(
    sequences: DataFrame, folder: str, key: str, layout: ShardLayout = ShardLayout()
) -> DataFrame:
    """Write sequences to shards in the order determined by ``key`` and return the shard index.

    ``sequences`` must have ``ids`` (bytes) and ``doc_ids``. The index has ``slot``, ``file``,
    ``byte_offset``, ``n_tokens`` (excluding padding), ``crc32`` (including padding) and
    ``doc_ids``. Every row gets a slot, including duplicates. Null ``ids`` are written as all
    padding, and a sequence longer than ``layout.length`` raises an error. The manifest is written
    last, even for empty input. Raises ``WriteConflictError`` if the folder already has a manifest.

    If ``sequence_id`` is present, the input must be the complete output of ``pack``, and the
    permutation is applied to ``sequence_id`` order. Otherwise it is applied to input row order.
    """
    spark = sequences.sparkSession
    target = Folder(spark, folder)
    if target.holds(_MANIFEST):
        raise WriteConflictError(f"{folder} already holds shards")
    # A monotonically increasing id has the bit layout of a sequence id, with partitions as buckets.
    is_packed = "sequence_id" in sequences.columns
    numbered_df = sequences.select(
        (col("sequence_id") if is_packed else monotonically_increasing_id()).alias(
            "row"
        ),
        "ids",
        col("doc_ids").cast("array<long>").alias("doc_ids"),
    )
    # Materialize so that row ids stay stable across task retries.
    with short_lived_shuffles(spark):
        staged_df = materialize(numbered_df, compression="zstd")
    bucket_offsets = _compute_bucket_offsets(staged_df)
    total = int(bucket_offsets[-1])

    assign_slots = partial(_assign_slots, layout, bucket_offsets, key)
    num_shards = max(math.ceil(total / layout.per_shard), 1)
    num_partitions = min(
        num_shards, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    # Slots are dense, so range partitioning needs no sampling. Each partition holds whole shards.
    sorted_df = (
        map_batches(
            staged_df, assign_slots, "slot long, ids binary, doc_ids array<long>"
        )
        .withColumn("shard", expr(f"slot div {layout.per_shard:d}"))
        .repartitionById(
            num_partitions, expr(f"int(shard * {num_partitions} div {num_shards})")
        )
        .sortWithinPartitions("slot")
    )
    columns = "slot long, file string, byte_offset long, n_tokens long, crc32 long"
    write = partial(_write, target.address, layout)
    index_df = materialize(
        map_batches(sorted_df, write, f"{columns}, doc_ids array<long>")
    )
    manifest = {"sequences": total, "key": key, "layout": asdict(layout)}
    if not target.publish_text(_MANIFEST, json.dumps(manifest)):
        raise WriteConflictError(f"another job wrote shards into {folder}")
    return index_df


def read_shards(spark: SparkSession, folder: str, first_slot: int = 0) -> DataFrame:
    """Read each sequence's ``slot`` and padded ``ids`` in slot order, from ``first_slot`` on."""
    source = Folder(spark, folder)
    if not source.holds(_MANIFEST):
        raise RollbookError(f"{folder} holds no finished shards")
    manifest = json.loads(source.read_text(_MANIFEST))
    layout = ShardLayout(**manifest["layout"])
    total = manifest["sequences"]
    shards_df = spark.range(
        first_slot // layout.per_shard, math.ceil(total / layout.per_shard)
    )
    read = partial(_read, source.address, layout, range(first_slot, total))
    return map_batches(shards_df, read, "slot long, ids array<int>")


def _compute_bucket_offsets(staged_df: DataFrame) -> np.ndarray:
    """Return each bucket's row offset, then the total row count. Collects one row per bucket."""
    bucket = shiftright("row", SEQUENCE_BITS)
    position = col("row") % (1 << SEQUENCE_BITS)
    bucket_stats = (
        staged_df.groupBy(bucket).agg(count("*"), F.max(position) + 1).toArrow()
    )
    bucket_ids, row_counts, expected_counts = (
        column.to_numpy() for column in bucket_stats.columns
    )
    if (row_counts != expected_counts).any():
        raise ValueError("some sequence ids are missing or repeated; drop that column")
    sizes = np.bincount(bucket_ids, row_counts)
    return sizes_to_offsets(sizes.astype(np.int64))


def _assign_slots(
    layout: ShardLayout, firsts: np.ndarray, key: str, batches: Batches
) -> Batches:
    """Assign each row a slot and compress its ids, as the shuffle codec compresses them poorly."""
    compressor = zstandard.ZstdCompressor()

    def compress_ids(ids: bytes) -> bytes:
        if len(np.frombuffer(ids, layout.dtype)) > layout.length:
            raise ValueError(f"a sequence has more than {layout.length} ids")
        return compressor.compress(ids)

    for batch in batches:
        frames = [compress_ids(ids.as_py() or b"") for ids in batch["ids"]]
        bucket_ids, positions = np.divmod(batch["row"].to_numpy(), 1 << SEQUENCE_BITS)
        slots = permute_indices(firsts[bucket_ids] + positions, int(firsts[-1]), key)
        yield pa.record_batch(
            {"slot": slots, "ids": frames, "doc_ids": batch["doc_ids"]}
        )


def _write(folder: str, layout: ShardLayout, batches: Batches) -> Batches:
    decompressor = zstandard.ZstdDecompressor()
    padding = np.full(layout.length, layout.pad_id, layout.dtype)
    for shard, shard_batches in groups(batches, "shard"):
        name = layout.file_name(shard)
        with whole_file(folder, name) as file:
            for batch in shard_batches:
                lengths, checksums = [], []
                for frame in batch["ids"]:
                    ids = decompressor.decompress(frame.as_buffer())
                    lengths.append(len(ids) // padding.itemsize)
                    record = ids + padding[lengths[-1] :].tobytes()
                    checksums.append(zlib.crc32(record))
                    file.write(record)
                yield pa.record_batch(
                    {
                        "slot": batch["slot"],
                        "file": [name] * len(batch),
                        "byte_offset": batch["slot"].to_numpy()
                        % layout.per_shard
                        * layout.stride,
                        "n_tokens": lengths,
                        "crc32": checksums,
                        "doc_ids": batch["doc_ids"],
                    }
                )


def _read(folder: str, layout: ShardLayout, wanted: range, batches: Batches) -> Batches:
    slots_per_read = max(_READ_BYTES // layout.stride, 1)
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        base = shard * layout.per_shard
        slots = np.arange(
            max(base, wanted.start), min(base + layout.per_shard, wanted.stop)
        )
        for i in range(0, len(slots), slots_per_read):
            chunk = slots[i : i + slots_per_read]
            start = int(chunk[0] - base) * layout.stride
            size = len(chunk) * layout.stride
            content = read_range(folder, layout.file_name(shard), start, size)
            if len(content) < size:
                raise ValueError(f"{layout.file_name(shard)} is cut off")
            ids = np.frombuffer(content, layout.dtype).astype(np.int32)
            offsets = np.arange(len(chunk) + 1) * layout.length
            yield pa.record_batch(
                {"slot": chunk, "ids": pa.ListArray.from_arrays(offsets, ids)}
            )
