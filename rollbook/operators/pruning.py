"""Prune large tables to the rows related to the selected activities before any shuffle.

Only activities have a date. Without pruning, Spark would shuffle every link, contact and email to
report on a single day, because the filtered activity count is only known after the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, shiftright

from rollbook.operators.selection import filter_reported
from rollbook.operators.skew import broadcast_limit, is_broadcastable
from rollbook.periods import Period
from rollbook.schemas import CONTACT_ID_COLUMNS
from rollbook.sources.tables import ALL_SOURCE_TABLES, TableSource, ReadScope, Tables
from rollbook.workspace import materialize_with_metrics

_ID_BYTES = 8
# Ids sparser than this density are split into up to 2 ** _BUCKET_BITS + 1 ranges.
_DENSITY_THRESHOLD = 1 / 16
_BUCKET_BITS = 5


@dataclass(frozen=True)
class IdRanges:
    """A small set of ranges covering ``count`` ids, used as a pushdown filter for file skipping."""

    count: int
    ranges: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> IdRanges:
        """Compute id ranges, bucketing sparse ids so that outliers do not widen other ranges."""
        min_max_exprs = F.min(column), F.max(column)
        count, min_id, max_id = df.agg(F.count(column), *min_max_exprs).first()
        if not count or count > _DENSITY_THRESHOLD * (max_id - min_id):
            return cls(count, ((min_id, max_id),) if count else ())
        bucket = shiftright(
            column, max((max_id - min_id).bit_length() - _BUCKET_BITS, 0)
        )
        buckets = df.dropna(subset=column).groupBy(bucket).agg(*min_max_exprs).collect()
        return cls(count, tuple(sorted(row[1:] for row in buckets)))

    def hold(self, column: str) -> Column:
        return reduce(
            or_, (col(column).between(*bounds) for bounds in self.ranges), lit(False)
        )


def load_period(
    spark: SparkSession,
    source: TableSource,
    start: str,
    end: str,
    table_names: tuple[str, ...] = ALL_SOURCE_TABLES,
) -> tuple[Tables, DataFrame]:
    """Load the pruned source tables and the reported activities for a period.

    The named tables come from a consistent snapshot, even if the source is a live database.
    """
    period = Period.parse(start, end)
    tables = Tables.of(spark, source).steady(ReadScope.of_report(table_names, period))
    activities = filter_reported(tables.activities, period)
    return prune_to_activities(tables, activities), activities


def load_reported_activities(tables: Tables, period: Period) -> DataFrame:
    """Load only the reported activities, pushing the period filter down to database sources."""
    return filter_reported(tables.during(period).activities, period)


def prune_to_activities(tables: Tables, activities: DataFrame) -> Tables:
    """Prune links and contact records that cannot belong to the given activities.

    Activity id ranges are pushed down to the link scan regardless of the id count. Activity ids,
    then contact ids, are also applied as broadcast semi joins if they fit the broadcast limit.
    """
    if is_broadcastable(tables.links()):
        return tables
    max_broadcast_ids = broadcast_limit(tables.spark) // _ID_BYTES
    activity_ids = activities.select("activity_id")
    id_ranges = IdRanges.of(activity_ids, "activity_id")
    links = tables.links().where(id_ranges.hold("activity_id"))
    if id_ranges.count > max_broadcast_ids:
        return tables.replacing(activity_contact=links)

    links, metrics = materialize_with_metrics(
        _broadcast_semi_join(links, "activity_id", activity_ids), links=F.count("*")
    )
    if metrics["links"] > max_broadcast_ids:
        return tables.replacing(activity_contact=links)

    contact_ids = links.select("contact_id").distinct()

    def load_pruned_table(name: str) -> DataFrame:
        df = tables[name]
        return (
            _broadcast_semi_join(df, CONTACT_ID_COLUMNS[name], contact_ids)
            if name in CONTACT_ID_COLUMNS
            else df
        )

    return Tables(tables.spark, load_pruned_table).replacing(activity_contact=links)


def prune_to_contacts(tables: Tables, id_ranges: IdRanges) -> Tables:
    """Filter the contact, email and address tables to the given contact id ranges."""
    pruned_tables = {
        name: tables[name].where(id_ranges.hold(CONTACT_ID_COLUMNS[name]))
        for name in ("contact", "email", "address")
    }
    return tables.replacing(**pruned_tables)


def _broadcast_semi_join(df: DataFrame, join_key: str, ids_df: DataFrame) -> DataFrame:
    return df.join(broadcast(ids_df.toDF(join_key)), join_key, "left_semi")
