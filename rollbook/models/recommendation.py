"""Assignee recommendations for members, based on assignment history."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    sqrt,
    when,
)

from rollbook.functions.lists import set_digest
from rollbook.operators.participants import find_high_fanout_activities, participants
from rollbook.operators.ranking import top_per_group
from rollbook.operators.running import RunningAggregate, Timeline
from rollbook.operators.selection import is_before, live
from rollbook.operators.skew import (
    grid_join,
    find_hot_keys,
    salted_join,
    with_group_totals,
)
from rollbook.periods import parse_day
from rollbook.schemas import ASSIGNEE, TARGET
from rollbook.sources.tables import TableSource, Tables
from rollbook.workspace import materialize

# Total weight of the peer group's assignees, in units of the member's own one-to-one activities.
_NEIGHBOUR_WEIGHT = 5.0


def assignee_recommendation(
    spark: SparkSession, data: TableSource, cutoff: str = "20250101", count: int = 3
) -> DataFrame:
    """Recommend the top ``count`` assignees for each member who had one before the cutoff.

    A member's past assignees are scored by shared activities, each down-weighted by its number of
    targets and assignees. Each assignee's weighted share of the member's peer group (members with
    the same main assignee) is then added, which surfaces the main assignee's colleagues. Any
    remaining slots fall back to the busiest assignees overall.
    """
    tables = Tables.of(spark, data)
    targets, assignees = _get_targets_and_assignees(tables, parse_day(cutoff))
    member_scores = _compute_pairing_scores(tables, targets, assignees)
    main_assignees = _get_top_assignees(member_scores)
    peer_shares = _compute_peer_group_shares(member_scores, main_assignees, count + 1)
    # Take one extra candidate from each source, since self-recommendations are filtered out below.
    peer_candidates = _get_peer_group_candidates(
        member_scores, main_assignees, peer_shares, count + 1
    )
    candidates = member_scores.including(
        peer_candidates.union(_get_fallback_candidates(targets, assignees, count + 1))
    )
    candidates = materialize(candidates.where(col("contact_id") != col("assignee_id")))
    scores = salted_join(
        salted_join(candidates, main_assignees, "contact_id"),
        peer_shares.select("main_id", "assignee_id", "share"),
        ["main_id", "assignee_id"],
        "left",
    ).withColumn(
        "score", col("score") + _NEIGHBOUR_WEIGHT * coalesce("share", lit(0.0))
    )
    ranked = top_per_group(scores, "contact_id", _ranking_order(), count)
    return ranked.select("contact_id", "rank_no", "assignee_id")


class _Scores(NamedTuple):
    """Assignee scores per ``key``, split into ``personal`` and ``by_crew`` components.

    ``crews`` maps each assignee of a high-fanout activity to a ``crew`` and a row number within it
    (``place``). ``store`` materializes a DataFrame derived from the crews, or replaces it with an
    empty one if there are no crews.
    """

    key: str
    personal: DataFrame
    by_crew: DataFrame
    crews: DataFrame
    store: Callable[[DataFrame], DataFrame]

    def including(self, candidates: DataFrame) -> DataFrame:
        """Return ``crew`` and total ``score`` for each pair in ``candidates`` or ``personal``."""
        pair_keys = [self.key, "assignee_id"]
        pair_scores = self.personal.union(candidates.select(*pair_keys, lit(0)))
        pair_scores = materialize(
            pair_scores.groupBy(pair_keys).agg(_sum_scores("score"))
        )
        with_crews = salted_join(pair_scores, self.crews, "assignee_id", "left")
        return salted_join(with_crews, self.by_crew, [self.key, "crew"], "left").select(
            *pair_keys,
            "crew",
            (col("score") + coalesce("crew_score", lit(0))).alias("score"),
        )


def _sum_scores(score_col: str) -> Column:
    """Sum scores, leaving enough decimal precision for later sums and products to stay exact."""
    return F.sum(score_col).cast("decimal(24,7)").alias(score_col)


def _empty_like(rows: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the same schema, built so Spark can eliminate joins to it."""
    null_cols = [
        lit(None).cast(field.dataType).alias(field.name) for field in rows.schema
    ]
    return rows.sparkSession.range(1).select(*null_cols).where(lit(False))


def _ranking_order() -> list[Column]:
    return [desc("score"), asc("assignee_id")]


def _get_targets_and_assignees(
    tables: Tables, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Return pre-cutoff targets and assignees that have a different contact in the other role."""
    past_activities = (
        live(tables.activities).where(is_before(cutoff)).select("activity_id")
    )
    contact_id = col("contact_id")
    is_target = col("record_type_id") == TARGET
    participants_df = with_group_totals(
        materialize(participants(tables, past_activities, ASSIGNEE, TARGET)),
        "activity_id",
        count_if(is_target).alias("targets"),
        count_if(~is_target).alias("assignees"),
        F.min(when(is_target, contact_id)).alias("first_target"),
        F.min(when(~is_target, contact_id)).alias("first_assignee"),
        hot=tables.hot("activity_id"),
    )

    def has_other_contact(role: str) -> Column:
        return (col(f"{role}s") > 1) | (col(f"first_{role}") != contact_id)

    is_paired = when(is_target, has_other_contact("assignee")).otherwise(
        has_other_contact("target")
    )
    paired = materialize(
        participants_df.where(is_paired).drop("first_target", "first_assignee")
    )
    return (
        paired.where(is_target).select("activity_id", "contact_id"),
        paired.where(~is_target).withColumnRenamed("contact_id", "assignee_id"),
    )


def _compute_pairing_scores(
    tables: Tables, targets: DataFrame, assignees: DataFrame
) -> _Scores:
    """Score every member-assignee pair that shares an activity.

    High-fanout activities are not expanded into individual pairs. Assignees with the same set of
    high-fanout activities form a crew, and a member's score for a crew applies to every assignee
    in it other than the member.
    """
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    weight = (1 / sqrt("targets") / sqrt("assignees")).cast("decimal(8,7)")
    assignments = assignees.select("activity_id", "assignee_id", weight.alias("score"))
    high_fanout_ids = find_high_fanout_activities(assignments)
    low_fanout = assignments
    high_fanout = _empty_like(assignments)
    store = _empty_like
    if high_fanout_ids is not None:
        store = materialize
        low_fanout = tables.join_by_activity(assignments, high_fanout_ids, "left_anti")
        high_fanout = materialize(
            tables.join_by_activity(assignments, high_fanout_ids, "left_semi")
        )
    personal = materialize(
        tables.join_by_activity(targets, low_fanout)
        .where(col("contact_id") != col("assignee_id"))
        .groupBy("contact_id", "assignee_id")
        .agg(_sum_scores("score"))
    )

    crews = store(
        high_fanout.groupBy("assignee_id").agg(set_digest("activity_id").alias("crew"))
    )
    crew_activities = store(
        salted_join(high_fanout, crews, "assignee_id").drop("assignee_id").distinct()
    )
    member_crew_pairs = grid_join(
        targets,
        crew_activities.withColumnRenamed("score", "crew_score"),
        "activity_id",
        hot_left=tables.hot("activity_id", TARGET),
        hot_right=find_hot_keys(crew_activities, "activity_id"),
    )
    by_crew = store(
        member_crew_pairs.groupBy("contact_id", "crew").agg(_sum_scores("crew_score"))
    )
    ordered_crews = Timeline.per_key(
        crews, "crew", ["assignee_id"], find_hot_keys(crews, "crew")
    )
    numbered_crews = store(
        ordered_crews.with_running(place=RunningAggregate.sum(lit(1))).rows
    )
    return _Scores("contact_id", personal, by_crew, numbered_crews, store)


def _get_top_assignees(member_scores: _Scores) -> DataFrame:
    """Return each member's highest-scoring assignee as ``main_id``.

    The first two assignees per crew are enough candidates, since at most one is the member.
    """
    crew_candidates = salted_join(
        member_scores.by_crew, member_scores.crews.where(col("place") <= 2), "crew"
    )
    candidates = member_scores.including(crew_candidates).where(
        col("contact_id") != col("assignee_id")
    )
    top_assignees = top_per_group(candidates, "contact_id", _ranking_order(), 1)
    return materialize(
        top_assignees.select("contact_id", col("assignee_id").alias("main_id"))
    )


def _compute_peer_group_shares(
    member_scores: _Scores, main_assignees: DataFrame, top_n: int
) -> DataFrame:
    """Compute each assignee's ``score`` and ``share`` of the total per peer group (``main_id``).

    Includes all assignees from the group's low-fanout activities and at least the ``top_n``
    highest-scoring assignees of each crew.
    """
    crew_score = col("crew_score")
    group_keys = ["main_id", "crew"]
    # Subtract self-pair scores for members who were served by their own crew.
    crew_members = member_scores.crews.select(
        col("assignee_id").alias("contact_id"), "crew", "assignee_id"
    )
    member_crew_pairs = salted_join(member_scores.by_crew, main_assignees, "contact_id")
    member_crew_pairs = member_crew_pairs.join(
        crew_members, ["contact_id", "crew"], "left"
    )
    personal = materialize(
        salted_join(member_scores.personal, main_assignees, "contact_id")
        .select("main_id", "assignee_id", "score")
        .union(
            member_crew_pairs.dropna(subset="assignee_id").select(
                "main_id", "assignee_id", -crew_score
            )
        )
        .groupBy("main_id", "assignee_id")
        .agg(_sum_scores("score"))
    )
    # Those members drop below the rest of their crew, so take one extra candidate for each.
    num_candidates = (F.count("assignee_id") + top_n).alias("needed")
    by_crew = member_scores.store(
        member_crew_pairs.groupBy(group_keys).agg(
            _sum_scores("crew_score"), num_candidates
        )
    )
    positions = by_crew.select(
        *group_keys, explode(sequence(lit(1), "needed")).alias("place")
    )
    crew_candidates = salted_join(positions, member_scores.crews, ["crew", "place"])

    crew_sizes = member_scores.crews.groupBy("crew").agg(
        F.count("*").cast("int").alias("size")
    )
    crew_totals = salted_join(by_crew, crew_sizes, "crew").select(
        "main_id", crew_score * col("size")
    )
    subtotals = personal.select("main_id", col("score").alias("total")).union(
        crew_totals
    )
    totals = subtotals.groupBy("main_id").agg(_sum_scores("total"))
    peer_scores = member_scores._replace(
        key="main_id", personal=personal, by_crew=by_crew
    )
    candidate_scores = peer_scores.including(crew_candidates).where("score > 0")
    share = col("score").cast("double") / col("total")
    return materialize(
        salted_join(candidate_scores, totals, "main_id").withColumn("share", share)
    )


def _get_peer_group_candidates(
    member_scores: _Scores,
    main_assignees: DataFrame,
    peer_shares: DataFrame,
    top_n: int,
) -> DataFrame:
    """Return each member's top peer group assignees, overall and per crew that served the member.

    Any other assignee with no low-fanout activity with the member ranks below ``top_n`` of these.
    """

    def get_top_candidates(members: DataFrame, *keys: str) -> DataFrame:
        top_assignees = top_per_group(peer_shares, keys, _ranking_order(), top_n)
        return salted_join(members, top_assignees, keys).select(
            "contact_id", "assignee_id"
        )

    member_crew_pairs = salted_join(member_scores.by_crew, main_assignees, "contact_id")
    return get_top_candidates(main_assignees, "main_id").union(
        get_top_candidates(member_crew_pairs, "main_id", "crew")
    )


def _get_fallback_candidates(
    targets: DataFrame, assignees: DataFrame, top_n: int
) -> DataFrame:
    """Pair every member with the ``top_n`` assignees by overall activity count."""
    activity_counts = assignees.groupBy("assignee_id").agg(F.count("*").alias("score"))
    busiest = (
        activity_counts.orderBy(_ranking_order())
        .limit(top_n)
        .agg(collect_list("assignee_id"))
    )
    members = (
        targets.select("contact_id").distinct().withColumn("busiest", busiest.scalar())
    )
    return members.select("contact_id", explode("busiest"))
