"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rollbook.errors import RollbookError
from rollbook.sources.folders import Folder, OwnedFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

_application_folders: dict[str, str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RollbookError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, cleaned up when its scratch scope or the application ends."""
    return f"{_scoped_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_owned_scratch_folder(spark: SparkSession) -> OwnedFolder:
    """Create an unscoped scratch folder, kept until its owner deletes it or the application ends."""
    return OwnedFolder(Folder(spark, _get_application_folder(spark)))


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's scratch data on exit, so it does not accumulate in long-running jobs."""
    with Folder(spark, _get_application_folder(spark)).disposable_subfolder() as folder:
        token = _scoped_folder.set(folder.path)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each action's shuffle files on completion instead of waiting for garbage collection.

    Intended for a sequence of steps that materialize their results and never reuse shuffle output.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = Folder(spark, get_checkpoint_root(spark)).temporary_subfolder(
            "rollbook"
        )
        _application_folders[app_id] = folder.path
    return _application_folders[app_id]


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to scratch Parquet once and return a DataFrame that reads it back.

    This truncates lineage like a checkpoint. It also enables column pruning and gives Spark accurate
    size statistics for deciding whether to broadcast the table. ``options`` are passed to the
    Parquet writer.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute global aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    materialized_df = materialize(rows.observe(observation, *metric_exprs))
    return materialized_df, observation.get


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Run independent Spark actions in a thread pool, so a straggler does not block the others."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
