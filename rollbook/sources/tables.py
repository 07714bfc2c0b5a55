"""Storage-independent access to a job's input tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, when, xxhash64
from pyspark.sql.types import StructType

from rollbook.defaults import REPORTED_TYPES
from rollbook.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    find_frequent_hashes,
    find_hot_keys,
    is_fixed_width,
    is_broadcastable,
    salted_join,
)
from rollbook.periods import Period
from rollbook.schemas import ROLES, SOURCE_TABLE_SCHEMAS, TABLE_SCHEMAS

# Optional ``activity`` column holding the activity's calendar date. Partitioning the table by it
# enables partition pruning.
DAY_COLUMN = "activity_day"

ALL_SOURCE_TABLES = tuple(SOURCE_TABLE_SCHEMAS)
# Tables needed to build the report's list columns.
LISTED_TABLES = ("activity", "activity_contact", "contact", "email")

Reader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class ReadScope:
    """The source rows a job may read, used to push filters down to a database.

    ``period``, ``types`` and the ``ids`` range filter the activities. ``reportable`` keeps only
    live activities, their links in the three roles, and primary emails and addresses.
    """

    tables: tuple[str, ...] = ALL_SOURCE_TABLES
    period: Period | None = None
    types: Sequence[int] | None = None
    ids: tuple[int, int] | None = None
    reportable: bool = False

    @classmethod
    def of_report(
        cls,
        tables: tuple[str, ...],
        period: Period | None,
        types: Sequence[int] = REPORTED_TYPES,
        ids: tuple[int, int] | None = None,
    ) -> ReadScope:
        return cls(tables, period, types, ids, reportable=True)

    def __or__(self, other: ReadScope) -> ReadScope:
        """Return a scope that covers both scopes."""
        tables = tuple(
            name for name in SOURCE_TABLE_SCHEMAS if name in self.tables + other.tables
        )
        periods = [
            scope.period for scope in (self, other) if "activity" in scope.tables
        ]
        if not periods or None in periods:
            return ReadScope(tables)
        return ReadScope(
            tables, Period(min(p.first for p in periods), max(p.last for p in periods))
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, keeping the day column if present."""
    columns = [
        col(field.name).cast(field.dataType).alias(field.name) for field in schema
    ]
    if DAY_COLUMN in map(str.lower, df.columns):
        columns.append(col(DAY_COLUMN).alias(DAY_COLUMN))
    return df.select(*columns)


class Tables:
    """Lazily opens each table once with its schema, and tracks hot keys in the link table."""

    is_steady = True

    def __init__(
        self, spark: SparkSession, reader: Reader, raw_reader: Reader | None = None
    ):
        self.spark = spark
        self._read = reader
        self._read_as_stored = raw_reader or reader
        self._opened: dict[str, DataFrame] = {}
        self._hot: dict[tuple[str, int | None], HotKeys] = {}
        self._hot_owners: dict[str, HotKeys] = {}

    @classmethod
    def of(cls, spark: SparkSession, data: TableSource) -> Tables:
        """Resolve a job's ``data`` argument to ``Tables``, treating a path as a Parquet folder."""
        return (
            data
            if isinstance(data, Tables)
            else cls.from_parquet(spark, os.fspath(data))
        )

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Tables:
        """Read each table from the file or dataset ``<folder>/<name>.parquet``."""
        return cls(
            spark,
            lambda name: spark.read.schema(TABLE_SCHEMAS[name]).parquet(
                f"{folder}/{name}.parquet"
            ),
            lambda name: spark.read.parquet(f"{folder}/{name}.parquet"),
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, prefix: str = "") -> Tables:
        """Read each table from the catalog table or view ``<prefix><name>``, keeping bucketing."""
        return cls(
            spark,
            lambda name: conform_to_schema(
                spark.table(prefix + name), TABLE_SCHEMAS[name]
            ),
            lambda name: spark.table(prefix + name),
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its stored schema, for schema validation."""
        return self._read_as_stored(name)

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with some tables overridden, for example after applying a change feed."""
        updated = Tables(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
        )
        if "activity_contact" not in overrides:
            updated._hot = self._hot
        return updated

    def during(self, period: Period) -> Tables:
        """Return tables that may omit activities outside ``period``, for database filter pushdown.

        File sources are returned unchanged, since Spark pushes date filters down to the scan.
        """
        return self

    def steady(self, scope: ReadScope = ReadScope()) -> Tables:
        """Return a consistent, immutable snapshot containing at least the rows in ``scope``.

        File sources already qualify. A live database source makes a consistent copy.
        """
        return self

    @property
    def activities(self) -> DataFrame:
        """The ``activity`` table, with ``id`` renamed to the join key ``activity_id``."""
        return self["activity"].withColumnRenamed("id", "activity_id")

    @property
    def contacts(self) -> DataFrame:
        """The ``contact`` table, with ``id`` renamed to the join key ``contact_id``."""
        return self["contact"].withColumnRenamed("id", "contact_id")

    def links(self, *roles: int) -> DataFrame:
        """Return the activity-contact links, filtered to ``roles`` if any are given."""
        links = self["activity_contact"]
        return links.where(col("record_type_id").isin(*roles)) if roles else links

    def hot(self, key: str, role: int | None = None) -> HotKeys:
        """Return the link table's hot activities (mass mailings) or contacts (shared accounts)."""
        if is_broadcastable(self.links()):
            return NO_HOT_KEYS
        if not self._hot:
            role_filters = {None: lit(True)} | {
                role_id: col("record_type_id") == role_id for role_id in ROLES
            }
            key_hashes = {
                (column, role_id): when(condition, xxhash64(column))
                for column in ("activity_id", "contact_id")
                for role_id, condition in role_filters.items()
            }
            self._hot.update(find_frequent_hashes(self.links(), key_hashes))
        return self._hot[key, role]

    def hot_owners(self, table: str) -> HotKeys:
        """Return the hot ``contact_id`` keys in ``email`` or ``address``."""
        if table not in self._hot_owners:
            self._hot_owners[table] = find_hot_keys(self[table], "contact_id")
        return self._hot_owners[table]

    def join_by_activity(
        self, links: DataFrame, other: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join rows derived from links on ``activity_id``, salting hot keys."""
        return self._join_links(links, other, "activity_id", how)

    def join_by_contact(
        self, links: DataFrame, other: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join rows derived from links on ``contact_id``, salting hot keys."""
        return self._join_links(links, other, "contact_id", how)

    def join_by_owner(
        self, df: DataFrame, contacts: DataFrame, table: str
    ) -> DataFrame:
        """Join rows derived from ``email`` or ``address`` to one row per contact."""
        return salted_join(df, contacts, "contact_id", hot=self.hot_owners(table))

    def _join_links(
        self, links: DataFrame, other: DataFrame, join_key: str, how: str
    ) -> DataFrame:
        """Broadcast or salt the join. The size check requires ``other`` to have no more rows than its sources."""
        if is_broadcastable(other) and is_fixed_width(other):
            return links.join(broadcast(other), join_key, how)
        return salted_join(links, other, join_key, how, hot=self.hot(join_key))


TableSource = str | os.PathLike | Tables
