"""Materialized temporary views that clean up their backing files."""

from __future__ import annotations

import uuid
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from rollbook.errors import RollbookError
from rollbook.operators.shaping import widen_to_schema
from rollbook.sources.folders import OwnedFolder
from rollbook.workspace import create_owned_scratch_folder


class StagedView:
    """A temporary view backed by files in shared scratch storage.

    Calling ``release`` or exiting a ``with`` block drops the view and deletes its files.
    ``replace`` deletes the previous files. Both invalidate DataFrames already read from the view.
    """

    _by_name: ClassVar[dict[tuple[str, str], StagedView]] = {}

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.name = spark, name
        self._folder: OwnedFolder | None = None
        self._rows: DataFrame | None = None

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> StagedView:
        """Get or create the session's shared handle for a name, so restaging deletes old files."""
        key = spark._jsparkSession.sessionUUID(), name.lower()
        return cls._by_name.setdefault(key, cls(spark, name))

    def __enter__(self) -> StagedView:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    @property
    def rows(self) -> DataFrame:
        if self._rows is None:
            raise RollbookError(f"nothing is staged as {self.name}")
        return self._rows

    def replace(self, rows: DataFrame) -> DataFrame:
        """Atomically overwrite the view with ``rows``, which may be derived from the same view."""
        temp_folder = create_owned_scratch_folder(self.spark)
        try:
            self._show(self._stored(rows, temp_folder))
            self._folder, temp_folder = temp_folder, self._folder
        finally:
            if temp_folder:
                temp_folder.remove()
        return self.rows

    def append(self, rows: DataFrame) -> DataFrame:
        """Append rows by column name, allowing missing columns, without rewriting staged data."""
        self._show(
            self.rows.union(
                self._stored(widen_to_schema(rows, self.rows.schema), self._folder)
            )
        )
        return self.rows

    def release(self) -> None:
        if self._folder:
            self.spark.catalog.dropTempView(self.name)
            self._folder.remove()
            self._folder = self._rows = None

    def _stored(self, rows: DataFrame, folder: OwnedFolder) -> DataFrame:
        path = f"{folder.path}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _show(self, rows: DataFrame) -> None:
        rows.createOrReplaceTempView(self.name)
        self._rows = rows
