"""Streaming jobs over activities and links: daily counts, assignment notices and last touch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from rollbook.functions.dates import day_of
from rollbook.operators.participants import (
    drop_orphan_links,
    get_activity_links,
    with_preferred_email,
)
from rollbook.operators.pruning import IdRanges, prune_to_contacts
from rollbook.operators.selection import filter_by_period, live
from rollbook.operators.skew import salted_join
from rollbook.schemas import (
    ASSIGNEE,
    COMPLETED,
    DAY,
    INT,
    LONG,
    SCHEDULED,
    TARGET,
    TEXT,
    TIME,
    layout,
)
from rollbook.sources.stored import KeyedTable, StoredTable
from rollbook.sources.tables import Tables
from rollbook.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    read_stream,
    run_stream,
    get_dedup_table,
)
from rollbook.workspace import materialize, new_scratch_path

DAILY_COUNTS_SCHEMA = layout(
    activity_day=DAY,
    activity_type_id=INT,
    activities=LONG,
    completed=LONG,
    scheduled=LONG,
    last_date=TIME,
)
NOTICES_SCHEMA = layout(
    activity_id=LONG,
    assignee_id=LONG,
    assignee_email=TEXT,
    subject=TEXT,
    activity_date_time=TIME,
)
LAST_TOUCH_SCHEMA = layout(
    contact_id=LONG,
    touches=LONG,
    last_activity_id=LONG,
    last_touch=TIME,
    last_status_id=INT,
)


def stream_daily_counts(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain counts of live activities per day and type, with no cutoff for backdated records."""
    store = store or new_scratch_path(spark, "daily-counts")
    table = KeyedTable(
        spark,
        f"{store}/counts",
        DAILY_COUNTS_SCHEMA,
        ["activity_day", "activity_type_id"],
    )
    counts = (
        filter_by_period(live(read_stream(spark, folder, "activity", pace)))
        .groupBy(day_of().alias("activity_day"), "activity_type_id")
        .agg(
            count("*").alias("activities"),
            count_if(col("status_id") == COMPLETED).alias("completed"),
            count_if(col("status_id") == SCHEDULED).alias("scheduled"),
            F.max("activity_date_time").alias("last_date"),
        )
    )
    run_stream(counts, lambda batch: table.merge(batch.rows), store, pace, "update")
    return table.read()


def stream_assignment_notices(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append one notice to an outbox for each existing assignee of a live, scheduled activity.

    An activity and its link may arrive in either order with unbounded delay, so both are persisted
    in narrow tables and each batch joins its new rows on one side to the stored rows on the other.
    Reads of all stored and static tables are pruned to the batch's id ranges.
    """
    store = store or new_scratch_path(spark, "notices")
    activities = (
        live(read_stream(spark, folder, "activity", pace))
        .where(col("status_id") == SCHEDULED)
        .select(col("id").alias("activity_id"), "subject", "activity_date_time")
    )
    links = (
        read_stream(spark, folder, "activity_contact", pace)
        .where(col("record_type_id") == ASSIGNEE)
        .select("activity_id", col("contact_id").alias("assignee_id"))
    )
    scheduled_table = StoredTable(spark, f"{store}/scheduled", activities.schema)
    assignments_table = StoredTable(spark, f"{store}/assignments", links.schema)
    outbox_table = StoredTable(spark, f"{store}/outbox", NOTICES_SCHEMA)

    def append_notices(batch: MicroBatch) -> None:
        is_link = col("assignee_id").isNotNull()
        new_activities = batch.rows.where(~is_link).select(activities.columns)
        new_links = batch.rows.where(is_link).select(links.columns)
        batch.append(scheduled_table, new_activities)
        batch.append(assignments_table, new_links)
        in_batch_ranges = IdRanges.of(batch.rows, "activity_id").hold("activity_id")
        stored_activities, stored_links, stored_notices = (
            table.read().where(in_batch_ranges)
            for table in (scheduled_table, assignments_table, outbox_table)
        )
        matches = salted_join(new_links, stored_activities, "activity_id").union(
            salted_join(stored_links, new_activities, "activity_id")
        )
        new_notices = materialize(
            matches.distinct().join(stored_notices, links.columns, "left_anti")
        )
        assignee_ranges = IdRanges.of(new_notices, "assignee_id")
        tables = prune_to_contacts(Tables.from_parquet(spark, folder), assignee_ranges)
        contacts = with_preferred_email(tables, tables.contacts, "assignee_email")
        assignees = contacts.withColumnRenamed("contact_id", "assignee_id")
        outbox_table.append(
            salted_join(new_notices, assignees, "assignee_id").select(
                NOTICES_SCHEMA.names
            )
        )

    run_stream(
        activities.unionByName(links, allowMissingColumns=True),
        append_notices,
        store,
        pace,
    )
    return outbox_table.read()


def stream_last_touch(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update each member's touch count and latest activity as links arrive.

    Reads of activities, contacts and members are pruned to the batch's id ranges.
    """
    store = store or new_scratch_path(spark, "last-touch")
    table = KeyedTable(spark, f"{store}/members", LAST_TOUCH_SCHEMA, ["contact_id"])
    links = read_stream(spark, folder, "activity_contact", pace)
    target_links = links.where(col("record_type_id") == TARGET)
    latest_touch = F.max(struct("last_touch", "last_activity_id", "last_status_id"))

    def accumulate_touches(batch: MicroBatch) -> None:
        new_links = batch.first_arrivals(
            get_dedup_table(target_links, store), "activity_id"
        )
        activity_ranges, contact_ranges = (
            IdRanges.of(new_links, key) for key in ("activity_id", "contact_id")
        )
        tables = Tables.from_parquet(spark, folder).replacing(
            activity_contact=new_links
        )
        tables = prune_to_contacts(tables, contact_ranges)
        activities = filter_by_period(
            live(tables.activities.where(activity_ranges.hold("activity_id")))
        ).select("activity_id", "activity_date_time", "status_id")
        new_touches = drop_orphan_links(
            tables, get_activity_links(tables, activities)
        ).select("contact_id", lit(1).cast("long"), *activities.columns)
        batch.accumulate(
            table,
            new_touches.toDF(*LAST_TOUCH_SCHEMA.names),
            F.sum("touches").alias("touches"),
            *[latest_touch[name].alias(name) for name in LAST_TOUCH_SCHEMA.names[2:]],
            within=contact_ranges.hold("contact_id"),
        )

    run_stream(target_links, accumulate_touches, store, pace)
    return table.read()
