"""Shared text classifier utilities: bounded training samples, serialization and scoring."""

from __future__ import annotations

import io
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, xxhash64

from rollbook.llm.batches import byte_lengths, make_arrow_udf, slice_by_size
from rollbook.llm.corpus import select_id_and_text
from rollbook.workspace import materialize

LogOdds = Callable[[Sequence[str | None]], np.ndarray]

_SCORE_BATCH_BYTES = 1 << 20


def examples(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Sample up to ``per_class`` full texts from each class, as ``text``, ``label`` and ``draw``.

    ``labels`` must have ``doc_id`` and ``label``. Labels other than 0 and 1 and ids missing from
    ``docs`` are ignored. The ids with the smallest hashes are selected, so sampling is
    deterministic, and only those ids are broadcast. Duplicate ids resolve to the maximum text
    value, and texts are deduplicated per label. ``draw`` is a hash used as a random sort key.
    """
    texts_df = select_id_and_text(docs)
    matched_df = (
        labels.select("doc_id", col("label").cast("int").alias("label"))
        .distinct()
        .join(texts_df.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    negative_df, positive_df = (
        matched_df.where(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(per_class)
        for label in (0, 1)
    )
    return (
        texts_df.join(broadcast(negative_df.union(positive_df)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label", xxhash64("text", "label").alias("draw"))
        .distinct()
    )


def limit_total_length(sample: DataFrame, char_budget: int) -> DataFrame:
    """Keep each class's ``examples`` in ``draw`` order until they total ``char_budget`` characters.

    Texts are never truncated, so the last one may overshoot the budget.
    """
    sized_df = materialize(sample.withColumn("size", length("text")))
    char_totals, cutoffs = [0, 0], [0, 0]
    # Safe to collect: the sample is bounded and only three numbers are read per row.
    for draw, label, size in sorted(sized_df.select("draw", "label", "size").collect()):
        if char_totals[label] < char_budget:
            char_totals[label], cutoffs[label] = char_totals[label] + size, draw
    return sized_df.where(col("draw") <= lit(cutoffs)[col("label")]).drop("size")


def probability(spark: SparkSession, log_odds: LogOdds, text: Column | str) -> Column:
    """Predict a probability for each text. The model is broadcast, so its size must be fixed."""
    broadcast_model = spark.sparkContext.broadcast(log_odds)

    def score(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for chunk in slice_by_size(byte_lengths(texts) + 1, _SCORE_BATCH_BYTES):
            scores[chunk] = logistic(broadcast_model.value(texts[chunk].to_pylist()))
        return pa.array(scores)

    return make_arrow_udf(spark, score, "double")(text)


def to_npz(**arrays: ArrayLike) -> bytes:
    """Serialize named arrays to NumPy's NPZ format, which can be loaded without executing code."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def from_npz(content: bytes) -> Mapping[str, np.ndarray]:
    return np.load(io.BytesIO(content), allow_pickle=False)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
