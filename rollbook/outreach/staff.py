"""Staff reports: activity rollups, assignee workloads and weekly digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    getbit,
    lit,
    sort_array,
    struct,
    when,
)

from rollbook.defaults import AS_OF, END, START
from rollbook.functions.dates import month_of, week_of
from rollbook.functions.lists import join_list, set_digest
from rollbook.operators.participants import (
    find_high_fanout_activities,
    drop_orphan_links,
    get_activity_links,
    participants,
    with_preferred_email,
)
from rollbook.operators.pruning import load_period
from rollbook.operators.ranking import top_per_group, with_rank
from rollbook.operators.selection import filter_by_period, is_before, live
from rollbook.operators.skew import (
    grid_join,
    find_hot_keys,
    salted_distinct,
    salted_join,
    task_count,
)
from rollbook.periods import parse_day
from rollbook.schemas import ASSIGNEE, COMPLETED, SCHEDULED, SOURCE, TARGET
from rollbook.sources.tables import TableSource, Tables
from rollbook.workspace import materialize


def activity_rollup(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count dated live activities and their distinct targets by month, type and status.

    Includes all subtotals. ``rolled_up`` is a bitmask of the rolled-up dimensions (4 = month,
    2 = type, 1 = status), which distinguishes a subtotal from a real null.
    """
    tables = Tables.of(spark, data)
    dimensions = ["month_start", "activity_type_id", "status_id"]
    activities = filter_by_period(live(tables.activities)).withColumn(
        "month_start", month_of()
    )
    activities = activities.select("activity_id", *dimensions)
    links = get_activity_links(tables, activities, TARGET).select(
        *dimensions, "contact_id"
    )
    num_partitions = task_count(tables.links())
    distinct_links = salted_distinct(
        links, "contact_id", num_partitions, tables.hot("contact_id", TARGET)
    )
    # A contact has at most one row per dimension combination. Partitioning by contact deduplicates
    # all eight grouping sets locally, whereas a cube would shuffle eight copies of every row.
    by_contact = drop_orphan_links(tables, distinct_links).repartition(
        num_partitions, "contact_id"
    )
    targets = _expand_grouping_sets(by_contact, dimensions, "contact_id").distinct()
    activity_counts = _expand_grouping_sets(
        activities.groupBy(dimensions).count(), dimensions, "count"
    )
    return (
        activity_counts.unionByName(targets, allowMissingColumns=True)
        .groupBy("rolled_up", *dimensions)
        .agg(F.sum("count").alias("activities"), count("contact_id").alias("targets"))
    )


def assignee_workload(
    spark: SparkSession, data: TableSource, as_of: str = AS_OF
) -> DataFrame:
    """Rank assignees by live activity count, with completed, overdue and distinct target counts.

    An activity is overdue if it is still scheduled and dated before ``as_of``.
    """
    tables = Tables.of(spark, data)
    activities = live(tables.activities).select(
        "activity_id", "activity_date_time", "status_id"
    )
    assignments = materialize(participants(tables, activities, ASSIGNEE))
    is_overdue = (col("status_id") == SCHEDULED) & is_before(parse_day(as_of))
    oldest_overdue = F.min(
        when(is_overdue, struct("activity_date_time", "activity_id"))
    )
    workloads = assignments.groupBy("contact_id").agg(
        count("*").alias("activities"),
        count_if(col("status_id") == COMPLETED).alias("completed"),
        count_if(is_overdue).alias("overdue"),
        oldest_overdue["activity_id"].alias("oldest_overdue_id"),
    )
    return (
        with_rank(workloads, "activities", "contact_id", "workload_rank")
        .join(_count_distinct_targets(tables, assignments), "contact_id", "left")
        .join(tables.contacts, "contact_id")
        .select(
            col("contact_id").alias("assignee_id"),
            col("sort_name").alias("assignee_name"),
            "activities",
            "completed",
            "overdue",
            "oldest_overdue_id",
            coalesce("targets", lit(0)).alias("targets"),
            "workload_rank",
        )
    )


def source_digest(
    spark: SparkSession,
    data: TableSource,
    start: str = START,
    end: str = END,
    latest: int = 3,
) -> DataFrame:
    """Build a weekly digest for each contact who created reported activities.

    Each row has the total, scheduled and unassigned activity counts, and the ids of the latest
    activities.
    """
    tables, activities = load_period(spark, data, start, end)
    assignments = drop_orphan_links(
        tables, get_activity_links(tables, activities.select("activity_id"), ASSIGNEE)
    )
    assigned_flags = assignments.select(
        "activity_id", lit(True).alias("staffed")
    ).distinct()
    enriched_activities = activities.select(
        "activity_id", "activity_date_time", "status_id", week_of().alias("week_start")
    ).join(assigned_flags, "activity_id", "left")
    source_links = materialize(participants(tables, enriched_activities, SOURCE))

    digest_keys = ["contact_id", "week_start"]
    counts = source_links.groupBy(digest_keys).agg(
        count("*").alias("activities"),
        count_if(col("status_id") == SCHEDULED).alias("scheduled"),
        count_if(col("staffed").isNull()).alias("unassigned"),
    )
    newest_first = [desc("activity_date_time"), desc("activity_id")]
    ranked_ids = sort_array(collect_list(struct("rank_no", "activity_id")))[
        "activity_id"
    ]
    latest_activities = (
        top_per_group(source_links, digest_keys, newest_first, latest)
        .groupBy(digest_keys)
        .agg(join_list(ranked_ids, ",").alias("latest_ids"))
    )
    return with_preferred_email(
        tables, counts.join(latest_activities, digest_keys), "source_email"
    ).select(
        col("contact_id").alias("source_id"),
        "week_start",
        "source_email",
        "activities",
        "scheduled",
        "unassigned",
        "latest_ids",
    )


def _count_distinct_targets(tables: Tables, assignments: DataFrame) -> DataFrame:
    """Return the exact number of distinct ``targets`` across each assignee's activities.

    To avoid a join explosion, assignees with the same set of high-fanout activities are grouped
    (the ``crew`` column), and those activities' targets are computed once per group.
    """
    targets = drop_orphan_links(tables, tables.links(TARGET)).select(
        "activity_id", col("contact_id").alias("target_id")
    )

    def get_assignee_targets(links: DataFrame) -> DataFrame:
        joined = tables.join_by_activity(
            targets, links.select("activity_id", "contact_id")
        )
        return joined.select("contact_id", "target_id").distinct()

    high_fanout = find_high_fanout_activities(assignments)
    if high_fanout is None:
        return (
            get_assignee_targets(assignments)
            .groupBy("contact_id")
            .agg(count("*").alias("targets"))
        )

    high_fanout_links = materialize(
        tables.join_by_activity(assignments, high_fanout, "left_semi")
    )
    group_key = set_digest("activity_id").alias("crew")
    assignee_groups = materialize(
        high_fanout_links.groupBy("contact_id").agg(group_key)
    )
    group_activities = (
        tables.join_by_contact(high_fanout_links, assignee_groups)
        .select("activity_id", "crew")
        .distinct()
    )
    joined = grid_join(
        targets,
        group_activities,
        "activity_id",
        hot_left=tables.hot("activity_id", TARGET),
        hot_right=find_hot_keys(group_activities, "activity_id"),
    )
    group_targets = materialize(joined.select("crew", "target_id").distinct())
    low_fanout_targets = get_assignee_targets(
        tables.join_by_activity(assignments, high_fanout, "left_anti")
    )
    extra_targets = tables.join_by_contact(
        low_fanout_targets, assignee_groups, "left"
    ).join(group_targets, group_targets.columns, "anti")
    group_counts = salted_join(
        assignee_groups, group_targets.groupBy("crew").count(), "crew"
    ).drop("crew")
    return (
        group_counts.union(extra_targets.groupBy("contact_id").count())
        .groupBy("contact_id")
        .agg(F.sum("count").alias("targets"))
    )


def _expand_grouping_sets(
    df: DataFrame, keys: list[str], value_column: str
) -> DataFrame:
    """Emit each row once per subset of ``keys``. ``rolled_up`` is a bitmask of the nulled keys."""
    masks = explode(lit(list(range(2 ** len(keys)))))
    masked_keys = [
        when(getbit("rolled_up", lit(bit)) == 0, col(key)).alias(key)
        for bit, key in enumerate(reversed(keys))
    ]
    return df.withColumn("rolled_up", masks).select(
        "rolled_up", *masked_keys, value_column
    )
