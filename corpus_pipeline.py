"""Turn raw documents into training sequences: quality and toxicity filters, dedup, packing.

Every stage takes the session, the previous stage's output and the table directory. All but the
last only filter rows and preserve the input schema. Empty input gives empty output. The classifiers
are trained on the directory's labelled documents, so a document's prediction does not depend on
the other input rows. No stage truncates text, regardless of its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.corpus import read_table
from rollbook.llm.jaccard import JaccardSettings, drop_near_duplicates
from rollbook.llm.jobs import QUALITY, TOXICITY, packing_list
from rollbook.workspace import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text the quality classifier rejects. Null text is treated as empty."""
    return QUALITY.keep(docs, QUALITY.classifier(spark, sf_dir), predicted=1)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text the toxicity classifier flags. Null text is treated as empty."""
    return TOXICITY.keep(docs, TOXICITY.classifier(spark, sf_dir), predicted=0)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Documents without words are all kept. Rows with a null id are dropped. If several rows share an
    id, only the one whose text sorts last is considered.
    """
    return drop_near_duplicates(docs, JaccardSettings(words=5, threshold=0.8))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, returning one row per chunk with its ids. Null text counts as empty."""
    return packing_list(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
