"""Member segmentation by touch volume and activity type."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, log1p

from rollbook.defaults import REPORTED_TYPES
from rollbook.operators.participants import touches
from rollbook.sources.tables import TableSource, Tables
from rollbook.workspace import materialize_with_metrics


def contact_segments(
    spark: SparkSession, data: TableSource, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return touch counts by activity type and a k-means segment for each contact with a touch.

    Counts are log-scaled so that a few very active accounts do not dominate the clusters.
    """
    activity_type = col("activity_type_id")
    touch_counts = {
        f"touches_{type_id}": count_if(activity_type == type_id)
        for type_id in REPORTED_TYPES
    }
    touch_counts["touches_other"] = F.count("*") - count_if(
        activity_type.isin(*REPORTED_TYPES)
    )
    members, metrics = materialize_with_metrics(
        touches(Tables.of(spark, data), "activity_type_id")
        .groupBy("contact_id")
        .agg(*[count.alias(name) for name, count in touch_counts.items()]),
        members=F.count("*"),
    )
    if not metrics["members"]:
        return members.withColumn("segment", lit(0))
    features_df = members.withColumn(
        "features", array_to_vector(array(*map(log1p, touch_counts)))
    )
    model = KMeans(
        k=segments, seed=seed, maxIter=40, tol=1e-2, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
