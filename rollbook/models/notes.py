"""Text classification and topic modelling on activity subjects and notes."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    lag,
    lit,
    log,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rollbook.functions.dates import month_of
from rollbook.models.training import load_model, save_model
from rollbook.operators.ranking import top_per_group
from rollbook.operators.selection import filter_by_period, is_before, live
from rollbook.operators.skew import ensure_min_parallelism
from rollbook.periods import parse_day
from rollbook.sources.tables import TableSource, Tables
from rollbook.workspace import materialize, materialize_with_metrics, new_scratch_path

NO_TOPIC = -1

_MARKUP_PATTERN = r"</?[A-Za-z][^<>]*+>|&#?\w++;"
_WORD_PATTERN = r"[\p{L}\p{M}]{2,}+"
_TERMS_PER_TOPIC = 8
_WORD_BUCKETS = 2**16
# Estimated memory overhead per vector, memory per word, and the memory budget per partition.
_VECTOR_BYTES = 150
_WORD_BYTES = 12
_PARTITION_BYTES = 48 * 1024 * 1024


def type_classifier(
    spark: SparkSession,
    data: TableSource,
    cutoff: str = "20250101",
    model_path: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Predict the type of live activities that are untyped, undated, or on or after the cutoff.

    A logistic regression is trained on the text of the remaining live activities, saved, and then
    reloaded for scoring. With no training examples, the prediction and confidence are null. If
    ``retrain`` is false, training is skipped and the latest model at ``model_path`` is used.
    """
    subject_words = transform(
        _extract_distinct_words("subject"), lambda word: concat(lit("subject:"), word)
    )
    known_type = when(is_before(parse_day(cutoff)), col("activity_type_id"))
    notes, metrics = materialize_with_metrics(
        ensure_min_parallelism(live(Tables.of(spark, data).activities)).select(
            "activity_id",
            "activity_type_id",
            known_type.alias("known_type"),
            concat(subject_words, _extract_distinct_words("details")).alias("words"),
        ),
        examples=count("known_type"),
    )
    scoring_df = notes.where(col("known_type").isNull())
    predicted_type = confidence = lit(None)
    path = model_path or new_scratch_path(spark, "type-model")
    if retrain and metrics["examples"]:
        stages = [
            StringIndexer(inputCol="known_type", outputCol="label"),
            HashingTF(
                inputCol="words", outputCol="features", numFeatures=2**14, binary=True
            ),
            LogisticRegression(family="multinomial", maxIter=15, regParam=0.003),
        ]
        save_model(
            spark, Pipeline(stages=stages).fit(notes.dropna(subset="known_type")), path
        )
    if metrics["examples"] or not retrain:
        indexer, hasher, classifier = load_model(spark, path).stages
        scoring_df = classifier.transform(hasher.transform(scoring_df))
        predicted_type = lit(list(indexer.labels))[col("prediction").cast("int")]
        confidence = array_max(vector_to_array("probability"))
    return scoring_df.select(
        "activity_id",
        "activity_type_id",
        predicted_type.cast("int").alias("predicted_type_id"),
        confidence.cast("double").alias("confidence"),
    )


def note_topics(
    spark: SparkSession, data: TableSource, topics: int = 10, seed: int = 0
) -> DataFrame:
    """Cluster dated live activities into topics and return each topic's monthly share.

    Topics are k-means clusters of all notes, using cosine distance on hashed TF-IDF vectors. IDF
    weights are always positive. ``terms`` lists a topic's most distinctive words. Activities with
    no words left after English stop word removal are assigned topic -1, which has no terms, so
    each month's rows sum to its activity count. ``shift`` is the change in a topic's share since
    the previous month with activities.
    """
    words = array_union(
        _extract_distinct_words("subject"), _extract_distinct_words("details")
    )
    activities = ensure_min_parallelism(
        filter_by_period(live(Tables.of(spark, data).activities))
    )
    notes = activities.select(month_of().alias("month_start"), words.alias("all_words"))
    remover = StopWordsRemover(
        inputCol="all_words", outputCol="words", caseSensitive=True
    )
    notes, metrics = materialize_with_metrics(
        remover.transform(notes).drop("all_words"),
        vector_bytes=F.sum(_VECTOR_BYTES + _WORD_BYTES * size("words").cast("long")),
    )
    min_partitions = (metrics["vector_bytes"] or 0) // _PARTITION_BYTES + 1
    return _compute_monthly_shares(
        materialize(_assign_topics(notes, topics, seed, min_partitions)), topics
    )


def _assign_topics(
    notes: DataFrame, topics: int, seed: int, min_partitions: int
) -> DataFrame:
    non_empty_notes = notes.where(size("words") > 0)
    empty_notes = notes.where(size("words") == 0).withColumn("topic_id", lit(NO_TOPIC))
    if non_empty_notes.isEmpty():
        return empty_notes
    hasher = HashingTF(
        inputCol="words", outputCol="held", numFeatures=_WORD_BUCKETS, binary=True
    )
    # Add an empty document to keep every IDF positive: cosine is undefined for a zero vector.
    smoothing_doc = notes.sparkSession.range(1).select(array().cast("array<string>"))
    term_frequencies = hasher.transform(
        non_empty_notes.select("words").union(smoothing_doc)
    )
    idf_model = IDF(inputCol="held", outputCol="features").fit(term_frequencies)
    features_df = idf_model.transform(hasher.transform(non_empty_notes))
    kmeans = KMeans(
        k=topics,
        seed=seed,
        distanceMeasure="cosine",
        predictionCol="topic_id",
        tol=1e-3,
    )
    # Limit partition size: KMeans holds a partition's vectors in one block, far larger than its text.
    train_df = (
        non_empty_notes.repartition(min_partitions)
        if min_partitions > non_empty_notes.rdd.getNumPartitions()
        else non_empty_notes
    )
    kmeans_model = kmeans.fit(idf_model.transform(hasher.transform(train_df)))
    return (
        kmeans_model.transform(features_df).drop("held", "features").union(empty_notes)
    )


def get_top_terms(notes: DataFrame) -> DataFrame:
    """Return the most distinctive ``words`` for each ``topic_id`` as ``terms``.

    A word's weight is the fraction of the topic's notes containing it, times the log of its lift
    over the other topics. Additive smoothing of 0.5 keeps it finite for words unique to one topic.
    """
    topic_sizes = notes.where(col("topic_id") != NO_TOPIC).groupBy("topic_id").count()
    topic_sizes = topic_sizes.toDF("topic_id", "size")
    by_topic_word = notes.select("topic_id", explode("words").alias("word")).groupBy(
        "topic_id", "word"
    )
    doc_freq = col("count")
    topic_size = col("size")
    total_doc_freq = F.sum(doc_freq).over(Window.partitionBy("word"))
    total_docs = topic_sizes.agg(F.sum(topic_size))
    topic_rate = (doc_freq + 0.5) / (topic_size + 1)
    background_rate = (total_doc_freq - doc_freq + 0.5) / (
        total_docs.scalar() - topic_size + 1
    )
    term_weights = by_topic_word.count().join(topic_sizes, "topic_id")
    term_weights = term_weights.withColumn(
        "weight", topic_rate * log(topic_rate / background_rate)
    )
    top_terms = top_per_group(
        term_weights, "topic_id", [desc("weight"), "word"], _TERMS_PER_TOPIC
    )
    sorted_terms = sort_array(collect_list(struct("rank_no", "word")))["word"]
    return top_terms.groupBy("topic_id").agg(
        array_join(sorted_terms, ", ").alias("terms")
    )


def _compute_monthly_shares(notes: DataFrame, topics: int) -> DataFrame:
    topic_ids = list(range(NO_TOPIC, topics))
    topic_counts = array(*[count_if(col("topic_id") == topic) for topic in topic_ids])
    counts_by_topic = map_from_arrays(lit(topic_ids), topic_counts)
    previous_share = lag("share").over(
        Window.partitionBy("topic_id").orderBy("month_start")
    )
    return (
        notes.groupBy("month_start")
        .agg(count("*").alias("notes"), counts_by_topic.alias("counts"))
        .select(
            "month_start", "notes", explode("counts").alias("topic_id", "activities")
        )
        .join(get_top_terms(notes), "topic_id", "left")
        .withColumn("share", col("activities") / col("notes"))
        .withColumn("shift", col("share") - previous_share)
        .select("month_start", "topic_id", "terms", "activities", "share", "shift")
    )


def _extract_distinct_words(column: str) -> Column:
    """Strip markup and tokenize into distinct lowercase words. Null yields an empty array."""
    plain_text = regexp_replace(coalesce(column, lit("")), _MARKUP_PATTERN, " ")
    return array_distinct(regexp_extract_all(lower(plain_text), lit(_WORD_PATTERN), 0))
