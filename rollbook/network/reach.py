"""Reachability and influence in the directed graph from activity sources to targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from rollbook.defaults import END, START
from rollbook.operators.forests import find_roots
from rollbook.operators.graphs import Graph, shortest_distances, page_rank
from rollbook.operators.participants import (
    find_high_fanout_activities,
    drop_orphan_links,
    get_activity_links,
    participants,
)
from rollbook.operators.selection import filter_by_period, live, filter_reported
from rollbook.periods import Period
from rollbook.schemas import ASSIGNEE, SOURCE, TARGET
from rollbook.sources.tables import TableSource, ReadScope, Tables
from rollbook.workspace import materialize


def referral_chains(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each contact's referrer, referral chain root, depth and descendant count.

    A contact's first activity is the earliest dated live activity in which they are a source or
    target. Their referrer is its source with the lowest ID, or null if they are a source of it.
    """
    tables = Tables.of(spark, data)
    activities = filter_by_period(live(tables.activities)).select(
        "activity_id", "activity_date_time"
    )
    links = drop_orphan_links(
        tables, get_activity_links(tables, activities, SOURCE, TARGET)
    )
    # SOURCE has the lower code, so it takes precedence if a contact has both roles in the activity.
    first_activity = F.min(
        struct("activity_date_time", "activity_id", "record_type_id")
    ).alias("debut")
    first_activities = (
        links.groupBy("contact_id").agg(first_activity).select("contact_id", "debut.*")
    )
    first_sources = (
        drop_orphan_links(tables, tables.links(SOURCE))
        .groupBy("activity_id")
        .agg(F.min("contact_id").alias("first_source"))
    )
    referrer = when(col("record_type_id") == TARGET, col("first_source")).alias(
        "referrer_id"
    )
    referrals = materialize(
        tables.join_by_activity(first_activities, first_sources, "left").select(
            "contact_id", referrer
        )
    )
    chains = find_roots(referrals, count_descendants=True).withColumnRenamed(
        "node", "contact_id"
    )
    return referrals.join(chains, "contact_id").select(
        "contact_id",
        "referrer_id",
        col("root").alias("root_id"),
        col("depth").cast("int"),
        "descendants",
    )


def contact_influence(
    spark: SparkSession, data: TableSource, iterations: int = 20
) -> DataFrame:
    """Score organiser influence with PageRank, so reaching influential contacts counts for more.

    Edges run from each target of a live activity to its sources, excluding self-loops.
    """
    tables = Tables.of(spark, data)
    graph = build_contact_graph(tables, live(tables.activities), TARGET, SOURCE)
    return page_rank(graph, iterations).toDF("contact_id", "score")


def outreach_distance(
    spark: SparkSession, data: TableSource, start: str = START, end: str = END
) -> DataFrame:
    """Return the fewest source-to-target hops from staff to each contact, or null if unreachable.

    Staff are the assignees of the reported activities, and only those activities contribute edges.
    """
    period = Period.parse(start, end)
    table_names = ("activity", "activity_contact", "contact")
    tables = Tables.of(spark, data).steady(ReadScope.of_report(table_names, period))
    activities = filter_reported(tables.activities, period)
    assignees = drop_orphan_links(
        tables, get_activity_links(tables, activities.select("activity_id"), ASSIGNEE)
    )
    distances = shortest_distances(
        build_contact_graph(tables, activities, SOURCE, TARGET),
        assignees.select("contact_id").distinct(),
    )
    contact_distances = distances.toDF("contact_id", "hops", "nearest_staff_id")
    return tables.contacts.select("contact_id").join(
        contact_distances, "contact_id", "left"
    )


def build_contact_graph(
    tables: Tables, activities: DataFrame, from_role: int, to_role: int
) -> Graph:
    """Build a graph between sources and targets, weighted by activity count, without self-loops.

    Activities with many sources become hub nodes, so the edge count stays roughly linear in the
    number of links.
    """

    def select_role(df: DataFrame, role: int) -> DataFrame:
        end = col("contact_id").alias("node" if role == from_role else "next")
        return df.where(col("record_type_id") == role).select("activity_id", end)

    participants_df = materialize(
        participants(tables, activities.select("activity_id"), SOURCE, TARGET)
    )
    sources = select_role(participants_df, SOURCE)
    hubs = find_high_fanout_activities(sources)
    non_hub_sources = (
        sources if hubs is None else tables.join_by_activity(sources, hubs, "left_anti")
    )
    direct_edges = (
        tables.join_by_activity(select_role(participants_df, TARGET), non_hub_sources)
        .where(col("node") != col("next"))
        .groupBy("node", "next", lit(False).alias("to_hub"))
        .agg(count("*").alias("weight"))
    )
    if hubs is None:
        return Graph(direct_edges)

    hub_participants = materialize(
        tables.join_by_activity(participants_df, hubs, "left_semi")
    )
    inbound = select_role(hub_participants, from_role)
    outbound = select_role(hub_participants, to_role)
    edges_to_hubs = inbound.select("node", "activity_id", lit(True), lit(1))
    # A hub creates a self-loop for a contact with both roles; cancel it with a negative-weight edge.
    self_loop_offsets = inbound.intersect(outbound).select(
        "node", "node", lit(False), lit(-1)
    )
    return Graph(
        direct_edges.union(edges_to_hubs).union(self_loop_offsets),
        outbound.toDF("hub", "next"),
    )
