"""Versioned Parquet tables with atomic commits.

Spark's ``overwrite`` deletes the old files before the new ones are complete. Here every write goes
to a new folder and is committed by a numbered manifest listing the folders that make up the table.
Readers use the latest manifest, so failed or in-progress writes are never visible.

Folders from earlier versions are retained for active readers; ``superseded_folders`` lists them
for a retention job. Write conflicts are detected through an atomic rename, so on an object store
without atomic renames, use a single writer per table.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, raise_error, row_number
from pyspark.sql.types import BooleanType, LongType, StructType

from rollbook.errors import ValidationError, WriteConflictError
from rollbook.functions.dates import month_of
from rollbook.operators.rules import count_schema_mismatches
from rollbook.sources.folders import Folder

# Metadata that a job commits together with its data, such as the last applied micro-batch.
CommitMetadata = Mapping[str, Any]

_PATCH = "_patch"
_REMOVED = "_removed"
_MONTH = "stored_month"
_MAX_PARTS = 24
_MAX_PATCHES = 8
_MAX_PATCHED_SHARE = 0.25


@dataclass(frozen=True)
class _TableVersion:
    """Manifest of one table version. ``parts`` and ``patches`` map folders to row counts."""

    number: int
    schema: dict
    parts: dict[str, int] = field(default_factory=dict)
    patches: dict[str, int] = field(default_factory=dict)
    months: dict[str, str | None] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    @property
    def layout(self) -> StructType:
        return StructType.fromJson(self.schema)


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self._data = Folder(spark, f"{path}/data")
        self._versions = Folder(spark, f"{path}/versions")

    def exists(self) -> bool:
        return self._versions.holds("1.json")

    def ensure(self) -> bool:
        """Create an empty table if it does not exist, and return whether it was created."""
        current = self._current()
        if current.number == 0:
            self._publish(current)
        return current.number == 0

    def marks(self) -> CommitMetadata:
        return self._current().marks

    def set_marks(self, marks: CommitMetadata) -> None:
        self._publish(self._current(), marks)

    def superseded_folders(self) -> list[str]:
        """List data folders unused by the current version. Call only when no writer is running."""
        current = self._current()
        referenced_paths = [
            *current.parts,
            *current.patches,
            *filter(None, current.months.values()),
        ]
        active_folders = {folder.split("/")[0] for folder in referenced_paths}
        return [
            f"{self._data.path}/{name}"
            for name in self._data.names()
            if name not in active_folders
        ]

    def _current(self) -> _TableVersion:
        # Version numbers are contiguous, so exponential search finds the latest in few probes.
        latest, stride = 0, 1
        while stride:
            if self._versions.holds(f"{latest + stride}.json"):
                latest, stride = latest + stride, stride * 2
            else:
                stride //= 2
        if latest == 0:
            return _TableVersion(0, self.schema.jsonValue())
        return _TableVersion(**json.loads(self._versions.read_text(f"{latest}.json")))

    def _publish(
        self, base: _TableVersion, marks: CommitMetadata | None = None, **changes: Any
    ) -> None:
        merged_metadata = {**base.marks, **(marks or {})}
        version = replace(
            base, number=base.number + 1, marks=merged_metadata, **changes
        )
        if not self._versions.publish_text(
            f"{version.number}.json", json.dumps(asdict(version))
        ):
            raise WriteConflictError(f"another writer changed {self.path} first")

    def _fitted(self, rows: DataFrame, version: _TableVersion) -> DataFrame:
        if count_schema_mismatches(rows.schema, version.layout):
            raise ValidationError(
                f"{self.path} holds {version.layout.simpleString()}, "
                f"not {rows.schema.simpleString()}"
            )
        return rows.toDF(*version.layout.names)

    def _write(self, rows: DataFrame) -> dict[str, int]:
        observation = Observation()
        with self._data.attempt() as name:
            observed_df = rows.observe(observation, F.count("*").alias("rows"))
            observed_df.write.parquet(f"{self._data.path}/{name}")
        return {name: observation.get["rows"]}

    def _scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        paths = [f"{self._data.path}/{folder}" for folder in folders]
        if paths:
            return self.spark.read.schema(schema).parquet(*paths)
        null_columns = [
            lit(None).cast(column.dataType).alias(column.name) for column in schema
        ]
        return self.spark.range(1).select(*null_columns).where(lit(False))


class StoredTable(_VersionedTable):
    """A table without a key that supports overwrite and append."""

    def read(self) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later writes."""
        return self.read_with_marks()[0]

    def read_with_marks(self) -> tuple[DataFrame, CommitMetadata]:
        """Return the rows and commit metadata from the same version."""
        current = self._current()
        return self._scan(current.parts, current.layout), current.marks

    def replace(self, rows: DataFrame, marks: CommitMetadata | None = None) -> int:
        """Overwrite the table and return the number of rows written."""
        current = self._current()
        part = self._write(self._fitted(rows, current))
        self._publish(current, marks, parts=part)
        return sum(part.values())

    def append(self, rows: DataFrame, marks: CommitMetadata | None = None) -> int:
        """Append to the table and return the number of rows added."""
        current = self._current()
        part = self._write(self._fitted(rows, current))
        parts = current.parts | part
        if len(parts) > _MAX_PARTS:
            # Compact only the smaller half of the parts to limit write amplification.
            smallest_parts = sorted(parts, key=parts.get)[: _MAX_PARTS // 2]
            compacted_part = self._write(
                self._scan(smallest_parts, current.layout).hint("rebalance")
            )
            parts = {
                name: count
                for name, count in parts.items()
                if name not in smallest_parts
            } | compacted_part
        self._publish(current, marks, parts=parts)
        return sum(part.values())


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key. Key comparison is null-safe.

    A merge writes only the changed rows, as a patch that is applied at read time, so its cost is
    proportional to the size of the change. Patches are compacted as they accumulate.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = list(key)

    def read(self) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later writes."""
        return self._rows(self._current())

    def replace(self, rows: DataFrame, marks: CommitMetadata | None = None) -> int:
        """Overwrite the table and return the number of rows written."""
        current = self._current()
        part = self._write(self._fitted(rows, current))
        self._publish(current, marks, parts=part, patches={})
        return sum(part.values())

    def merge(
        self,
        rows: DataFrame,
        removed: DataFrame | None = None,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Delete the ``removed`` keys, then upsert ``rows``. Keys must be unique in each input."""
        current = self._current()
        rows = self._fitted(rows, current)
        if not current.parts:
            self._publish(current, marks, parts=self._write(rows))
            return
        patch = rows.withColumn(_REMOVED, lit(False))
        if removed is not None:
            tombstones = removed.select(*self.key, lit(True).alias(_REMOVED))
            patch = patch.unionByName(tombstones, allowMissingColumns=True)
        written_patch = self._write(
            patch.withColumn(_PATCH, lit(current.number).cast("long"))
        )
        self._publish(
            self._folded(replace(current, patches=current.patches | written_patch)),
            marks,
        )

    def _folded(self, version: _TableVersion) -> _TableVersion:
        """Compact accumulated patches into one, or into the base data if large relative to it."""
        if len(version.patches) <= _MAX_PATCHES:
            return version
        if sum(version.patches.values()) < _MAX_PATCHED_SHARE * sum(
            version.parts.values()
        ):
            return replace(
                version, patches=self._write(self._newest(self._patches(version)))
            )
        return replace(version, parts=self._write(self._rows(version)), patches={})

    def _rows(self, version: _TableVersion) -> DataFrame:
        base_df = self._scan(version.parts, version.layout)
        if not version.patches:
            return base_df
        patches = self._patches(version)
        join_condition = [
            base_df[column].eqNullSafe(patches[column]) for column in self.key
        ]
        upserts = self._newest(patches).where(~col(_REMOVED)).select(base_df.columns)
        return base_df.join(patches, join_condition, "left_anti").unionByName(upserts)

    def _patches(self, version: _TableVersion) -> DataFrame:
        patch_schema = version.layout.add(_REMOVED, BooleanType()).add(
            _PATCH, LongType()
        )
        return self._scan(version.patches, patch_schema)

    def _newest(self, patches: DataFrame) -> DataFrame:
        # No skew risk: a key has at most two rows per patch, and the patch count is bounded.
        window = Window.partitionBy(*self.key).orderBy(desc(_PATCH), _REMOVED)
        ranked_df = patches.withColumn("_rank", row_number().over(window))
        return ranked_df.where(col("_rank") == 1).drop("_rank")


class MonthPartitionedTable(_VersionedTable):
    """Dated activity rows in monthly partitions that can be read and overwritten independently."""

    def months(self) -> list[date]:
        """Return the first day of every month written, including empty months."""
        return sorted(map(date.fromisoformat, self._current().months))

    def read(self, months: Iterable[date] | None = None) -> DataFrame:
        current = self._current()
        month_keys = current.months if months is None else map(date.isoformat, months)
        return self._scan(
            filter(None, map(current.months.get, month_keys)), current.layout
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        current = self._current()
        self._publish(current, months=self._write_months(self._fitted(rows, current)))

    def replace_months(
        self,
        rows: DataFrame,
        months: Sequence[date],
        marks: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the given month partitions. Raise if any row falls outside them."""
        current = self._current()
        cleared_months = dict.fromkeys(map(date.isoformat, months))
        written_months = self._write_months(self._fitted(rows, current))
        if unexpected_months := sorted(written_months.keys() - cleared_months.keys()):
            raise ValidationError(
                f"rows lie outside the months to replace: {', '.join(unexpected_months)}"
            )
        self._publish(
            current, marks, months=current.months | cleared_months | written_months
        )

    def _write_months(self, rows: DataFrame) -> dict[str, str]:
        month = coalesce(month_of(), raise_error("an undated row belongs to no month"))
        # Rebalancing gives a small month one file and splits a large one over many tasks.
        rebalanced_df = rows.withColumn(_MONTH, month).hint("rebalance", _MONTH)
        with self._data.attempt() as name:
            rebalanced_df.write.partitionBy(_MONTH).parquet(f"{self._data.path}/{name}")
        folders = [
            entry for entry in (self._data / name).names() if entry.startswith(_MONTH)
        ]
        return {
            folder.removeprefix(f"{_MONTH}="): f"{name}/{folder}" for folder in folders
        }
