"""Score and filter documents with a classifier trained on a labelled corpus."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from rollbook.llm.corpus import select_id_and_text, ensure_parallelism, read_table
from rollbook.llm.quality import QualityModel
from rollbook.llm.saved import fit_or_load_model
from rollbook.llm.toxicity import ToxicityModel

Classifier = QualityModel | ToxicityModel


@dataclass(frozen=True)
class ScreeningTask:
    """A binary classification task for one column of the ``labels`` table.

    Scores at or above ``threshold`` predict 1. Documents are assigned to ``folds`` by the CRC-32 of
    their id as a string, and one fold is held out from training.
    """

    fit: Callable[[DataFrame, DataFrame], Classifier]
    restore: Callable[[bytes], Classifier]
    label: str
    folds: int
    held_out_fold: int
    threshold: float

    def held_out(self) -> Column:
        return crc32(col("doc_id").cast("string")) % self.folds == self.held_out_fold

    def learn(self, docs: DataFrame, labels: DataFrame) -> Classifier:
        """Fit on the labelled ``docs`` that are not held out."""
        train_labels_df = labels.where(~self.held_out()).select(
            "doc_id", col(self.label).alias("label")
        )
        return self.fit(docs, train_labels_df)

    def classifier(
        self,
        spark: SparkSession,
        input_dir: str,
        model_path: str | None = None,
        retrain: bool = True,
    ) -> Classifier:
        """Train on ``documents`` and ``labels`` in ``input_dir`` and save a new model version.

        If ``retrain`` is false, load the latest version without reading any tables. Each label has
        its own subdirectory under ``model_path``, so one path can hold several classifiers.
        """
        tables = (
            read_table(spark, input_dir, name) for name in ("documents", "labels")
        )
        return fit_or_load_model(
            spark,
            lambda: self.learn(*tables),
            self.restore,
            name=self.label,
            model_path=model_path,
            retrain=retrain,
            kind="classifier",
        )

    def report(self, docs: DataFrame, classifier: Classifier) -> DataFrame:
        """Score each full text, returning ``doc_id``, ``held_out``, ``score`` and ``predicted``.

        Null text is treated as empty. Rows with duplicate or null ids are all scored; ``held_out``
        is null when the id is null. Empty input produces no rows.
        """
        scored_df = ensure_parallelism(select_id_and_text(docs)).select(
            "doc_id",
            self.held_out().alias("held_out"),
            classifier.score(docs.sparkSession).alias("score"),
        )
        return scored_df.withColumn("predicted", self._prediction(col("score")))

    def keep(
        self, docs: DataFrame, classifier: Classifier, predicted: int
    ) -> DataFrame:
        """Filter to rows classified as ``predicted``, preserving all columns."""
        prediction = self._prediction(classifier.score(docs.sparkSession))
        return ensure_parallelism(docs).where(prediction == predicted)

    def _prediction(self, score: Column) -> Column:
        return (score >= self.threshold).cast("int")
