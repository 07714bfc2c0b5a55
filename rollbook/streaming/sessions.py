"""Sessionize the live change feed by editor to detect bulk edits and deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
)

from rollbook.functions.dates import duration, floor_to_minutes
from rollbook.operators.changes import is_delete
from rollbook.operators.skew import salted_join
from rollbook.schemas import LONG, TIME, layout
from rollbook.sources.stored import KeyedTable
from rollbook.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    read_stream,
    run_stream,
    get_dedup_table,
)
from rollbook.workspace import materialize_with_metrics, new_scratch_path

SESSIONS_SCHEMA = layout(
    changed_by=LONG,
    session_start=TIME,
    session_end=TIME,
    changes=LONG,
    activities=LONG,
    deletes=LONG,
)

# A longer inactivity gap starts a new session. An editor's changes within one time bucket of this
# length therefore share a session, so sessions can be built from buckets instead of changes.
SESSION_GAP_MINUTES = 30


def stream_edit_sessions(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of sessions with counts of changes, distinct activities and deletions.

    Open sessions are included, and a late change may merge two sessions. Spark's built-in session
    windows support neither without dropping late rows or rewriting every session.
    """
    store = store or new_scratch_path(spark, "edit-sessions")
    feed = (
        read_stream(spark, folder, "activity_change", pace)
        .where(col("changed_by").isNotNull())
        .select("change_id", "changed_by", "changed_at", "activity_id", "change_kind")
    )
    edits_table = get_dedup_table(feed, store)
    sessions_table = KeyedTable(
        spark, f"{store}/sessions", SESSIONS_SCHEMA, ["changed_by", "session_start"]
    )

    def update_sessions(batch: MicroBatch) -> None:
        new_edits = batch.first_arrivals(edits_table, "change_id")
        spans, metrics = materialize_with_metrics(
            _get_affected_spans(sessions_table.read(), new_edits),
            since=F.min("start").cast("string"),
        )
        # Older edits cannot belong to these sessions, so the filter skips their files.
        recent_edits = edits_table.read().where(
            col("changed_at") >= lit(metrics["since"]).cast(TIME)
        )
        superseded_sessions = spans.where(~col("fresh")).withColumnRenamed(
            "start", "session_start"
        )
        sessions_table.merge(
            _recompute_sessions(spans, recent_edits), removed=superseded_sessions
        )

    run_stream(feed, update_sessions, store, pace)
    return sessions_table.read()


def _get_affected_spans(sessions: DataFrame, new_edits: DataFrame) -> DataFrame:
    """Return the time spans of the bucketed new edits and of the stored sessions they merge with.

    Spans that merge share a ``session`` number. An editor has at most two spans per time bucket, so
    window partition size is bounded by the time range, regardless of the editor's change volume.
    """
    buckets = new_edits.groupBy(
        "changed_by", floor_to_minutes("changed_at", SESSION_GAP_MINUTES)
    ).agg(F.min("changed_at").alias("start"), F.max("changed_at").alias("end"))
    new_spans = buckets.select("changed_by", "start", "end", lit(True).alias("fresh"))
    stored_spans = sessions.join(buckets, "changed_by", "left_semi").select(
        "changed_by", "session_start", "session_end", lit(False)
    )
    editor_window = Window.partitionBy("changed_by").orderBy("start", "fresh")
    max_previous_end = F.max("end").over(
        editor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = col("start") > max_previous_end + duration(
        minutes=SESSION_GAP_MINUTES
    )
    return (
        new_spans.union(stored_spans)
        .withColumn("after_pause", exceeds_gap)
        .withColumn("session", count_if("after_pause").over(editor_window))
        .withColumn(
            "affected", F.max("fresh").over(Window.partitionBy("changed_by", "session"))
        )
        .where("affected")
    )


def _recompute_sessions(spans: DataFrame, edits: DataFrame) -> DataFrame:
    """Recompute the bounds and counts of each session in ``spans`` from all of its edits."""
    bucket_starts = sequence(
        floor_to_minutes("start", SESSION_GAP_MINUTES),
        "end",
        duration(minutes=SESSION_GAP_MINUTES),
    )
    session_buckets = spans.select(
        "changed_by", "session", explode(bucket_starts).alias("slot")
    ).distinct()
    bucketed_edits = edits.withColumn(
        "slot", floor_to_minutes("changed_at", SESSION_GAP_MINUTES)
    )
    return (
        salted_join(bucketed_edits, session_buckets, ["changed_by", "slot"])
        .groupBy("changed_by", "session")
        .agg(
            F.min("changed_at").alias("session_start"),
            F.max("changed_at").alias("session_end"),
            count("*").alias("changes"),
            count_distinct("activity_id").alias("activities"),
            count_if(is_delete()).alias("deletes"),
        )
        .drop("session")
    )
