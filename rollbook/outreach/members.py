"""Contact history reports: engagement, cohort retention, follow-ups and outcome attribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    month,
    struct,
    when,
    year,
)

from rollbook.defaults import AS_OF
from rollbook.functions.dates import duration, interval_to_seconds, month_of
from rollbook.operators.participants import (
    get_activity_links,
    touches,
    with_preferred_email,
)
from rollbook.operators.running import RunningAggregate, Timeline
from rollbook.operators.selection import filter_by_period, is_before, live
from rollbook.operators.skew import find_frequent_keys, salted_distinct, task_count
from rollbook.periods import add_months, parse_day
from rollbook.schemas import COMPLETED, LEFT_MESSAGE, TARGET, UNREACHABLE
from rollbook.sources.tables import TableSource, Tables


def contact_engagement(
    spark: SparkSession, data: TableSource, as_of: str = AS_OF
) -> DataFrame:
    """Classify each contact as active (reached in the year before ``as_of``), lapsed or never reached."""
    tables = Tables.of(spark, data)
    cutoff = parse_day(as_of)
    past_activities = live(tables.activities).where(is_before(cutoff))
    links = get_activity_links(
        tables, past_activities.select("activity_id", "activity_date_time"), TARGET
    )
    num_partitions = task_count(tables.links())
    hot_keys = tables.hot("contact_id", TARGET)
    touch_stats = (
        salted_distinct(
            links.drop("record_type_id"), "contact_id", num_partitions, hot_keys
        )
        .groupBy("contact_id")
        .agg(
            count("*").alias("touches"),
            count_if(~is_before(add_months(cutoff, -12))).alias("recent_touches"),
            F.min("activity_date_time").alias("first_touch"),
            F.max(struct("activity_date_time", "activity_id")).alias("last"),
        )
    )
    engagement = (
        when(col("touches") == 0, "never")
        .when(col("recent_touches") == 0, "lapsed")
        .otherwise("active")
    )
    return (
        with_preferred_email(tables, tables.contacts, "primary_email")
        .join(touch_stats, "contact_id", "left")
        .fillna(0, ["touches", "recent_touches"])
        .select(
            "contact_id",
            "primary_email",
            "touches",
            "recent_touches",
            "first_touch",
            col("last.activity_date_time").alias("last_touch"),
            col("last.activity_id").alias("last_activity_id"),
            engagement.alias("engagement"),
        )
    )


def cohort_retention(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month of each contact's first touch."""
    tables = Tables.of(spark, data)
    activities = filter_by_period(live(tables.activities)).select(
        "activity_id", month_of().alias("month")
    )
    # The number of calendar months bounds both the collect_set and the window partitions below.
    active_months = (
        get_activity_links(tables, activities, TARGET)
        .groupBy("contact_id")
        .agg(collect_set("month").alias("months"))
        .join(tables.contacts, "contact_id", "left_semi")
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
    )
    months_since = _month_number("month") - _month_number("cohort_month")
    return (
        active_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active"))
        .withColumn(
            "cohort_size", F.max("active").over(Window.partitionBy("cohort_month"))
        )
        .withColumn("retention", col("active") / col("cohort_size"))
    )


def follow_up_gaps(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each failed contact attempt with the contact's next completed activity and wait time."""
    tables = Tables.of(spark, data)
    status = col("status_id")
    relevant_touches = touches(
        tables, "status_id", only=status.isin(COMPLETED, LEFT_MESSAGE, UNREACHABLE)
    )
    events = relevant_touches.withColumn("failed", status != COMPLETED)
    # Completed activities sort first on timestamp ties, so only strictly later ones are follow-ups.
    order_by = ["activity_date_time", "failed", "activity_id"]
    completed_activity = when(
        ~col("failed"), struct("activity_date_time", "activity_id")
    )
    timeline = _build_contact_timeline(tables, events, order_by)
    failed_attempts = timeline.with_running(
        next=RunningAggregate.min(completed_activity, "after")
    ).rows.where("failed")
    wait_time = col("next.activity_date_time") - col("activity_date_time")
    return failed_attempts.select(
        "activity_id",
        "contact_id",
        col("activity_date_time").alias("attempted_at"),
        col("next.activity_id").alias("follow_up_id"),
        floor(interval_to_seconds(wait_time)).cast("long").alias("wait_seconds"),
    )


def touch_attribution(
    spark: SparkSession,
    data: TableSource,
    outcome_type: int = 7,
    outreach_types: Sequence[int] = (35, 36),
    days: int = 90,
) -> DataFrame:
    """Attribute each outcome equally to the contact's outreach touches in the preceding ``days``.

    Uses running sums to avoid a range join between outcomes and outreach. Each outreach touch emits
    events that open and close its attribution window, and each outcome's unit of credit is divided
    by the number of open windows. A touch's credit is the increase in the running sum of those
    shares between its open and close events.
    """
    if outcome_type in outreach_types:
        raise ValueError(f"type {outcome_type} cannot be both outcome and outreach")
    tables = Tables.of(spark, data)
    activity_time = col("activity_date_time")
    activity_type = col("activity_type_id")
    step = col("step")

    def build_event(timestamp: Column, delta: int) -> Column:
        # An outcome sorts before any window that opens or closes at the same timestamp.
        is_boundary = lit(delta != 0).alias("edge")
        return struct(timestamp.alias("at"), is_boundary, lit(delta).alias("step"))

    event_array = when(
        activity_type == outcome_type, array(build_event(activity_time, 0))
    ).otherwise(
        array(
            build_event(activity_time, 1),
            build_event(activity_time + duration(days=days), -1),
        )
    )
    relevant_touches = touches(
        tables,
        "activity_type_id",
        only=activity_type.isin(outcome_type, *outreach_types),
    )
    events = relevant_touches.select("contact_id", "activity_id", inline(event_array))
    # Decimal shares keep the difference of two long running sums exact.
    is_attributed = (step == 0) & (col("open") > 0)
    share = when(is_attributed, lit(1).cast("decimal(1,0)") / col("open"))
    running_totals = (
        _build_contact_timeline(tables, events, ["at", "edge", "activity_id"])
        .with_running(open=RunningAggregate.sum(step))
        .with_running(
            outcomes=RunningAggregate.sum(is_attributed.cast("int")),
            credit=RunningAggregate.sum(share),
        )
    )

    def sum_window_deltas(column: str) -> Column:
        return F.sum(when(step < 0, col(column)).otherwise(-col(column)))

    return (
        running_totals.rows.where("edge")
        .groupBy("activity_id")
        .agg(
            sum_window_deltas("outcomes").alias("outcomes"),
            sum_window_deltas("credit").cast("double").alias("credit"),
        )
        .where(col("outcomes") > 0)
    )


def _build_contact_timeline(
    tables: Tables, events: DataFrame, order_by: Sequence[str]
) -> Timeline:
    hot_keys = find_frequent_keys(tables.links(TARGET), "contact_id")
    return Timeline.per_key(events, "contact_id", order_by, hot_keys)


def _month_number(date_column: str) -> Column:
    return year(date_column) * 12 + month(date_column)
