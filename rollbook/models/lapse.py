"""Churn model that predicts which recently contacted members will lapse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, datediff, log1p, when

from rollbook.functions.dates import day_literal, day_of
from rollbook.models.training import train_binary_classifier, with_predicted_probability
from rollbook.operators.participants import touches
from rollbook.operators.selection import is_before
from rollbook.periods import add_months, parse_day
from rollbook.schemas import COMPLETED
from rollbook.sources.tables import TableSource, Tables
from rollbook.workspace import materialize, new_scratch_path

_RECENT_MONTHS = 12
_LOOKBACK_MONTHS = (3, 6, 12, 24)
_FEATURES = (
    "idle_days",
    "log_idle_days",
    "completed_share",
    *(f"in_{m}" for m in _LOOKBACK_MONTHS),
)


def lapse_model(
    spark: SparkSession,
    data: TableSource,
    cutoff: str = "20241001",
    months: int = 6,
    model_path: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Predict the probability that a contact has no touches in the ``months`` after the cutoff.

    Only contacts with a touch in the year before the cutoff are scored. Training uses a snapshot
    from ``months`` earlier, so its labels are known by the cutoff. The model is saved and then
    reloaded for scoring. ``lapsed`` is the observed outcome. If ``retrain`` is false, training is
    skipped and the latest model at ``model_path`` is used.
    """
    cutoff_date = parse_day(cutoff)
    path = model_path or new_scratch_path(spark, "lapse-model")
    history = materialize(touches(Tables.of(spark, data), "status_id"))
    if retrain:
        train_df = materialize(
            _build_examples_at_cutoff(
                history, add_months(cutoff_date, -months), cutoff_date
            )
        )
        train_binary_classifier(train_df, _FEATURES, "lapsed", path)
    scored = with_predicted_probability(
        _build_examples_at_cutoff(
            history, cutoff_date, add_months(cutoff_date, months)
        ),
        path,
        "p_lapse",
    )
    return scored.select("contact_id", "last_touch", "lapsed", "p_lapse")


def _build_examples_at_cutoff(
    history: DataFrame, cutoff: date, horizon: date
) -> DataFrame:
    """Build features as of ``cutoff`` for recent contacts, labelled by lapse up to ``horizon``."""
    before_cutoff = is_before(cutoff)
    log_touch_counts = [
        log1p(count_if(before_cutoff & ~is_before(add_months(cutoff, -months)))).alias(
            f"in_{months}"
        )
        for months in _LOOKBACK_MONTHS
    ]
    completed = when(before_cutoff, (col("status_id") == COMPLETED).cast("int"))
    idle_days = datediff(day_literal(cutoff), day_of("last_touch"))
    return (
        history.groupBy("contact_id")
        .agg(
            F.max(when(before_cutoff, col("activity_date_time"))).alias("last_touch"),
            (count_if(~before_cutoff & is_before(horizon)) == 0).alias("lapsed"),
            avg(completed).alias("completed_share"),
            *log_touch_counts,
        )
        .where(col(f"in_{_RECENT_MONTHS}") > 0)
        .withColumns({"idle_days": idle_days, "log_idle_days": log1p(idle_days)})
    )
