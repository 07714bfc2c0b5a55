"""Build each activity's status history (SCD Type 2), which a full refresh does not preserve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from rollbook.operators.changes import is_delete
from rollbook.operators.running import RunningAggregate, Timeline
from rollbook.operators.skew import find_frequent_keys
from rollbook.schemas import INT, LONG, TIME, layout
from rollbook.sources.stored import StoredTable
from rollbook.sources.tables import TableSource, Tables
from rollbook.workspace import new_scratch_path

STATUS_HISTORY_SCHEMA = layout(
    activity_id=LONG, version_no=INT, status_id=INT, valid_from=TIME, valid_to=TIME
)


def status_history(
    spark: SparkSession, data: TableSource, path: str | None = None
) -> DataFrame:
    """Write the status history to a stored table, by default a scratch one, and return it."""
    tables = Tables.of(spark, data)
    history = StoredTable(
        spark, path or new_scratch_path(spark, "status-history"), STATUS_HISTORY_SCHEMA
    )
    history.replace(
        build_status_intervals(tables.activities, tables["activity_change"])
    )
    return history.read()


def build_status_intervals(activities: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per interval during which an activity's status was unchanged.

    The snapshot's status has a null ``valid_from`` and the current status has a null ``valid_to``.
    A delete closes an interval without opening a new one.
    """
    initial_states = activities.select(
        "activity_id", "status_id", lit(False).alias("absent")
    )
    order_by = ["changed_at", "change_id"]
    change_states = changes.select(
        "activity_id",
        when(~is_delete(), col("status_id")).alias("status_id"),
        is_delete().alias("absent"),
        *order_by,
    )
    # The snapshot row has a null timestamp, which sorts before every change.
    states = change_states.distinct().unionByName(
        initial_states, allowMissingColumns=True
    )
    state = struct("absent", "status_id")
    is_present = ~col("absent")
    transitions = (
        Timeline.per_key(
            states, "activity_id", order_by, find_frequent_keys(changes, "activity_id")
        )
        .with_running(
            previous=RunningAggregate.max(
                struct(*order_by, state.alias("state")), "before"
            )
        )
        .where(~state.eqNullSafe(col("previous.state")))
        .with_running(
            version_no=RunningAggregate.sum(is_present.cast("int")),
            valid_to=RunningAggregate.min(col("changed_at"), "after"),
        )
    )
    return transitions.rows.where(is_present).select(
        "activity_id",
        col("version_no").cast("int"),
        "status_id",
        col("changed_at").alias("valid_from"),
        "valid_to",
    )
