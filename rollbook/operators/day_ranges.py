"""Parse and validate date ranges, and aggregate daily metrics over them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, when, year

from rollbook.functions.dates import day_of, start_of_day, is_eight_digits, end_of_day

RANGE_COLUMNS = ["start_day", "end_day"]


def with_bounds(requests: DataFrame) -> DataFrame:
    """Parse ``start_text`` and ``end_text`` into bounds, dates and a validation ``verdict``."""
    start_text = col("start_text")
    end_text = col("end_text")
    start = col("window_start")
    end = col("window_end")
    status = (
        when(~(is_eight_digits(start_text) & is_eight_digits(end_text)), "malformed")
        .when(start.isNull() | end.isNull(), "impossible")
        .when(start > end, "reversed")
        .otherwise("ok")
    )
    bounds_df = requests.withColumns(
        {"window_start": start_of_day(start_text), "window_end": end_of_day(end_text)}
    )
    return bounds_df.withColumns(
        {
            "start_day": day_of("window_start"),
            "end_day": day_of("window_end"),
            "verdict": status,
        }
    )


def with_range_totals(
    ranges: DataFrame, daily_df: DataFrame, **metrics: Column
) -> DataFrame:
    """Add each metric's sum over the ``daily_df`` rows that fall within each date range.

    ``daily_df`` should be pre-aggregated, with its date in ``activity_day``. Distinct ranges are
    equi-joined on year to limit the rows compared. Ranges with no matching rows get 0.
    """
    years = explode(sequence(year("start_day"), year("end_day")))
    totals = (
        ranges.select(RANGE_COLUMNS)
        .distinct()
        .withColumn("year", years)
        .join(daily_df.withColumn("year", year("activity_day")), "year")
        .where(col("activity_day").between(col("start_day"), col("end_day")))
        .groupBy(RANGE_COLUMNS)
        .agg(*[F.sum(metric).alias(name) for name, metric in metrics.items()])
    )
    return ranges.join(totals, RANGE_COLUMNS, "left").fillna(0, list(metrics))
