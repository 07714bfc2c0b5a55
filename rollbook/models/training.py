"""Versioned model persistence, and training and scoring helpers for binary classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.errors import RollbookError
from rollbook.sources.folders import Folder


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a new model version at ``path``, publishing it only after the write completes."""
    with (Folder(spark, path) / "models").attempt() as model_dir:
        model.save(f"{path}/models/{model_dir}")
    (Folder(spark, path) / "versions").publish_version(model_dir.encode())


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model version saved at ``path``."""
    if not (model_dir := (Folder(spark, path) / "versions").latest_version()):
        raise RollbookError(f"no model has been saved at {path}")
    return PipelineModel.load(f"{path}/models/{model_dir.decode()}")


def train_binary_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, path: str
) -> None:
    """Fit a logistic regression on a boolean label and save it as a new model version.

    String features are treated as categorical. Null or unseen values do not affect the prediction.
    """
    labelled = train_df.select(
        *feature_cols, col(label_col).cast("double").alias("label")
    )
    # Laplace smoothing: add one featureless row per class so even empty input yields a probability.
    smoothing_rows = train_df.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label")
    )
    stages = [
        FeatureHasher(
            inputCols=list(feature_cols), outputCol="features", numFeatures=2**14
        ),
        LogisticRegression(maxIter=25, regParam=0.01, tol=1e-4),
    ]
    model = Pipeline(stages=stages).fit(
        labelled.unionByName(smoothing_rows, allowMissingColumns=True)
    )
    save_model(train_df.sparkSession, model, path)


def with_predicted_probability(df: DataFrame, path: str, output_col: str) -> DataFrame:
    """Add the positive-class probability from the latest model at ``path`` as ``output_col``."""
    scored = load_model(df.sparkSession, path).transform(df)
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
