"""Predict activity completion so that staff can identify at-risk appointments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    hour,
    lit,
    log1p,
    weekday,
    when,
)

from rollbook.functions.dates import day_of
from rollbook.models.training import train_binary_classifier, with_predicted_probability
from rollbook.operators.participants import participants, with_preferred_email
from rollbook.operators.selection import filter_by_period, is_before, live
from rollbook.operators.skew import salted_join
from rollbook.periods import Period
from rollbook.schemas import ASSIGNEE, COMPLETED, TARGET
from rollbook.sources.tables import TableSource, Tables
from rollbook.workspace import materialize, new_scratch_path

_FEATURES = (
    "kind",
    "hour",
    "weekday",
    "assignee_record",
    "target_record",
    "has_mailbox",
    "crowd",
)
# Smoothing pseudo-count: the number of average activities added to each contact's history.
_SHRINKAGE = 20


def completion_model(
    spark: SparkSession,
    data: TableSource,
    start: str = "20250101",
    end: str = "20250331",
    model_path: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Return the completion probability and actual outcome of each live activity in the period.

    The model is trained on activities before the period, saved, and reloaded for scoring. Its
    features are type, hour, weekday, and the participants' completion history and email coverage.
    If ``retrain`` is false, the latest model at ``model_path`` is used as is.
    """
    period = Period.parse(start, end)
    path = model_path or new_scratch_path(spark, "completion-model")
    features = materialize(_build_features(Tables.of(spark, data), period))
    if retrain:
        train_binary_classifier(features.where("past"), _FEATURES, "completed", path)
    scored = with_predicted_probability(
        features.where(~col("past")), path, "p_completed"
    )
    return scored.select("activity_id", "completed", "p_completed")


def _build_features(tables: Tables, period: Period) -> DataFrame:
    activities = materialize(
        filter_by_period(live(tables.activities), Period(date.min, period.last))
        .where(col("status_id").isNotNull())
        .select(
            "activity_id",
            (col("status_id") == COMPLETED).alias("completed"),
            is_before(period.first).alias("past"),
            col("activity_type_id").cast("string").alias("kind"),
            hour("activity_date_time").cast("string").alias("hour"),
            weekday(day_of()).cast("string").alias("weekday"),
        )
    )
    return activities.join(
        _build_participant_features(tables, activities), "activity_id", "left"
    )


def _build_participant_features(tables: Tables, activities: DataFrame) -> DataFrame:
    """Aggregate participant features per activity. Each contact is target-encoded as their smoothed
    mean residual from the activity type's past completion rate. An activity's own outcome is
    excluded (leave-one-out) to avoid target leakage."""
    past_outcome = when(col("past"), col("completed").cast("double"))
    base_rates = materialize(
        activities.groupBy("kind").agg(avg(past_outcome).alias("usual"))
    )
    residuals = salted_join(activities, base_rates, "kind", "left").select(
        "activity_id", (past_outcome - col("usual")).alias("surprise")
    )
    activity_contacts = materialize(participants(tables, residuals, ASSIGNEE, TARGET))
    contact_role_keys = ["contact_id", "record_type_id"]
    contact_stats = activity_contacts.groupBy(contact_role_keys).agg(
        F.sum("surprise").alias("total"), count("surprise").alias("seen")
    )
    zero, residual = lit(0.0), col("surprise")
    leave_one_out_count = col("seen") - residual.isNotNull().cast("int")
    mean_residual = (coalesce("total", zero) - coalesce(residual, zero)) / (
        leave_one_out_count + _SHRINKAGE
    )

    def when_role(role: int, value: Column) -> Column:
        return when(col("record_type_id") == role, value)

    return (
        salted_join(
            activity_contacts,
            with_preferred_email(tables, contact_stats, "mailbox"),
            contact_role_keys,
        )
        .groupBy("activity_id")
        .agg(
            avg(when_role(ASSIGNEE, mean_residual)).alias("assignee_record"),
            avg(when_role(TARGET, mean_residual)).alias("target_record"),
            avg(when_role(TARGET, col("mailbox").isNotNull().cast("int"))).alias(
                "has_mailbox"
            ),
            log1p(count(when_role(TARGET, lit(1)))).alias("crowd"),
        )
    )
