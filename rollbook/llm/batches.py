"""Helpers for running NumPy code on executors over Arrow batches that fit in memory."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from rollbook.sources.folders import Folder
from rollbook.workspace import new_scratch_path

Batches = Iterator[pa.RecordBatch]

_shipped_app_ids: set[str] = set()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this library so executors can import it."""

    def run(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    _ship_library(df.sparkSession)
    return df.mapInArrow(run, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create a single-column Arrow UDF, shipping this library so executors can import it."""
    _ship_library(spark)
    return arrow_udf(lambda values: func(values), return_type)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of total size up to ``max_size``. A larger item gets its own."""
    end_offsets = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        stop = int(
            np.searchsorted(
                end_offsets, end_offsets[start] - sizes[start] + max_size, "right"
            )
        )
        stop = max(stop, start + 1)
        yield slice(start, stop)
        start = stop


def slice_text_batches(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Batches:
    """Split batches so that the ``text`` column of each holds about ``target_bytes`` bytes."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch["text"]) + 1, target_bytes):
            yield batch[row_slice]


def groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, Batches]]:
    """Yield each integer key with an iterator of its batches. Rows must be sorted by ``key_col``."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key_col].to_numpy()
            for start, stop in pairwise([*np.flatnonzero(run_starts(keys)), len(keys)]):
                yield int(keys[start]), batch[start:stop]

    for key, runs in groupby(iter_runs(), itemgetter(0)):
        yield key, map(itemgetter(1), runs)


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _release_memory() -> None:
    """Return unused Arrow and malloc memory to the OS.

    Python workers are reused, so each allocator would otherwise retain its peak usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _ship_library(spark: SparkSession) -> None:
    """Send the library's source to the executors once, so that it need not be installed there."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files("rollbook"), "rollbook"):
            archive.writestr(name, source)
    folder = Folder(spark, new_scratch_path(spark, "code"))
    folder.publish_bytes("rollbook-source.zip", buffer.getvalue())
    sc.addPyFile(f"{folder.address}/rollbook-source.zip")
    _shipped_app_ids.add(sc.applicationId)


def _iter_source_files(package: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
