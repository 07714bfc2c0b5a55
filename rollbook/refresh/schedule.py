"""Validate, summarize and process the queue of refresh requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lit,
    struct,
    when,
)

from rollbook.errors import ValidationError
from rollbook.functions.dates import day_of
from rollbook.operators.day_ranges import with_bounds, with_range_totals
from rollbook.operators.participants import get_activity_links
from rollbook.operators.rules import BASIC_RULES, violated_rules
from rollbook.operators.running import RunningAggregate, Timeline
from rollbook.operators.selection import count_per_day, filter_reported
from rollbook.refresh.sync import Target, rehearsal_target, sync
from rollbook.schemas import DOWNSTREAM_COLUMN_MAP, LONG, TARGET, TEXT, layout
from rollbook.sources.stored import StoredTable
from rollbook.sources.tables import TableSource, Tables
from rollbook.workspace import new_scratch_path

RUN_LOG_SCHEMA = layout(
    request_id=LONG, outcome=TEXT, report_rows=LONG, target_rows=LONG
)

_QUEUE_ORDER = ("requested_at", "request_id")
_ROWS_BEFORE_KEY = "target_rows_before"


def day_bounds(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each request's inclusive bounds and verdict: ok, malformed, impossible or reversed."""
    requests = with_bounds(Tables.of(spark, data)["run_request"])
    return requests.select("request_id", "window_start", "window_end", "verdict")


def request_window_summary(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count reported activities, activity-target pairs and distinct targets per valid request.

    The links are scanned once, however many windows overlap. A contact is counted only on their
    first activity day in a window, so totals per (activity day, previous day) pair are sufficient.
    """
    tables = Tables.of(spark, data)
    activities = filter_reported(tables.activities)
    activity_days = activities.select("activity_id", day_of().alias("activity_day"))
    # One row per contact and day, so each window partition is bounded by the number of days.
    previous_day = lag("activity_day").over(
        Window.partitionBy("contact_id").orderBy("activity_day")
    )
    target_counts = (
        get_activity_links(tables, activity_days, TARGET)
        .groupBy("contact_id", "activity_day")
        .agg(count_distinct("activity_id").alias("pairs"))
        .join(tables.contacts, "contact_id", "left_semi")
        .withColumn("previous_day", previous_day)
        .groupBy("activity_day", "previous_day")
        .agg(F.sum("pairs").alias("pairs"), count("*").alias("people"))
    )
    is_first_in_window = coalesce(col("previous_day") < col("start_day"), lit(True))
    request_totals = with_range_totals(
        with_bounds(tables["run_request"]).where(col("verdict") == "ok"),
        count_per_day(activities).unionByName(target_counts, allowMissingColumns=True),
        activities=col("activities"),
        target_pairs=col("pairs"),
        targets=when(is_first_in_window, col("people")),
    )
    return request_totals.select("request_id", "activities", "target_pairs", "targets")


def run_pending_requests(
    tables: Tables, requests: DataFrame, target: Target, run_log: StoredTable
) -> int:
    """Process and log the requests not yet in the run log, and return the number processed.

    Each refresh would overwrite the previous one, so all requests are evaluated from daily counts
    and only the last successful refresh is written. The log is written after the target: a run
    that fails in between repeats the same write on retry, and no request is logged twice.
    """
    initial_row_count = run_log.marks().get(_ROWS_BEFORE_KEY)
    if initial_row_count is None:
        target.ensure()
        initial_row_count = target.read().count()
        run_log.set_marks({_ROWS_BEFORE_KEY: initial_row_count})
    pending = requests.join(run_log.read(), "request_id", "left_anti")
    accepted_request = when(
        col("outcome") == "replaced",
        struct(*_QUEUE_ORDER, "report_rows", "start_text", "end_text"),
    )
    queue = Timeline.overall(_evaluate_requests(tables, pending), _QUEUE_ORDER)
    last_accepted = queue.rows.agg(F.max(accepted_request)).first()[0]
    if (
        last_accepted
        and sync(
            tables.spark,
            tables,
            target,
            last_accepted.start_text,
            last_accepted.end_text,
        ).refused
    ):
        raise ValidationError(
            f"the source changed while request {last_accepted.request_id} was running"
        )
    entries = queue.with_running(latest=RunningAggregate.max(accepted_request)).rows
    target_rows = coalesce("latest.report_rows", lit(initial_row_count))
    log_records = entries.withColumn("target_rows", target_rows).select(
        RUN_LOG_SCHEMA.names
    )
    return run_log.append(log_records, {_ROWS_BEFORE_KEY: None})


def sync_schedule(spark: SparkSession, data: TableSource) -> DataFrame:
    """Run the whole queue on a scratch copy of the downstream table and return the run log."""
    tables = Tables.of(spark, data)
    run_log = StoredTable(spark, new_scratch_path(spark, "run-log"), RUN_LOG_SCHEMA)
    run_pending_requests(
        tables, tables["run_request"], rehearsal_target(tables), run_log
    )
    return run_log.read()


def _evaluate_requests(tables: Tables, requests: DataFrame) -> DataFrame:
    """Compute each request's ``outcome`` and ``report_rows``. Basic rules need no contact data."""
    activities = filter_reported(tables.activities)
    with_downstream_names = activities.withColumns(
        {
            alias: col(column)
            for column, alias in DOWNSTREAM_COLUMN_MAP.items()
            if column in activities.columns
        }
    )
    daily_counts = count_per_day(
        with_downstream_names, invalid=violated_rules(BASIC_RULES).isNotNull()
    )
    request_totals = with_range_totals(
        with_bounds(requests),
        daily_counts,
        rows=col("activities"),
        invalid=col("invalid"),
    )
    has_valid_window = col("verdict") == "ok"
    outcome = (
        when(~has_valid_window, "rejected")
        .when(col("rows") == 0, "empty")
        .when(col("invalid") > 0, "invalid")
        .when(col("dry_run") == 1, "dry_run")
        .otherwise("replaced")
    )
    return request_totals.select(
        *_QUEUE_ORDER,
        "start_text",
        "end_text",
        outcome.alias("outcome"),
        when(has_valid_window, col("rows")).alias("report_rows"),
    )
