"""Similarity self-join on edit distance, using blocking and signatures to avoid a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    sequence,
    xxhash64,
)

from rollbook.operators.skew import (
    find_frequent_keys,
    grid_join,
    find_hot_keys,
    salt_bucket_count,
    salted_join,
    with_group_totals,
)
from rollbook.workspace import materialize, materialize_with_metrics

_MAX_EDIT_DISTANCE = 2
# Length limit for deletion signatures, whose count grows quadratically with the text length.
_SHORT_TEXT_LENGTH = 64
_SPELLING_KEYS = ["block", "text"]


def find_pairs_within_two_edits(records: DataFrame, crowded: int = 2000) -> DataFrame:
    """Return the id pairs that share a block and whose texts are within edit distance 2.

    ``records`` has id, block and text columns; an id has one text but may be in several blocks.
    The result has one row per pair, with the smaller ``id``, the ``other_id`` and ``edits``.
    """
    records = materialize(records.toDF("id", *_SPELLING_KEYS))
    spelling_counts = records.groupBy(_SPELLING_KEYS).count()
    exact_matches = spelling_counts.where(col("count") > 1).select(
        *_SPELLING_KEYS, "text", lit(0)
    )
    matches = find_similar_spellings(spelling_counts, crowded).union(exact_matches)

    hot_keys = find_hot_keys(records, _SPELLING_KEYS)
    left_matches = salted_join(records, matches, _SPELLING_KEYS, hot=hot_keys).select(
        col("id").alias("first"), "block", col("other_text").alias("text"), "edits"
    )
    left_matches = materialize(left_matches)
    pairs = grid_join(
        left_matches,
        records,
        _SPELLING_KEYS,
        hot_left=find_hot_keys(left_matches, _SPELLING_KEYS),
        hot_right=hot_keys,
    )
    ordered_ids = least("first", "id").alias("id"), greatest("first", "id").alias(
        "other_id"
    )
    keep_pair = (col("edits") > 0) | (col("first") < col("id"))
    return pairs.where(keep_pair).select(*ordered_ids, "edits").distinct()


def find_similar_spellings(spellings: DataFrame, crowded: int = 2000) -> DataFrame:
    """Find similar pairs among distinct (``block``, ``text``) rows, with ``other_text`` and ``edits``.

    Candidates are joined on signatures that any two similar texts must share, so there are no
    false negatives. Segment signatures (thirds of a text) are cheap and usually selective enough.
    Blocks of more than ``crowded`` texts use deletion signatures for short texts instead, which
    are more numerous but nearly unique.
    """
    indexed = spellings.select(
        *_SPELLING_KEYS, monotonically_increasing_id().alias("one")
    )
    spellings = materialize(indexed)
    flagged, metrics = materialize_with_metrics(
        with_group_totals(spellings, "block", (count("*") > crowded).alias("crowded")),
        crowded=F.max("crowded"),
    )
    length = F.length("text")
    segment_input = flagged.where(~col("crowded") | (length > _SHORT_TEXT_LENGTH))
    candidates = _segment_candidates(segment_input, metrics["crowded"])
    if metrics["crowded"]:
        deletion_input = flagged.where(
            col("crowded") & (length <= _SHORT_TEXT_LENGTH + _MAX_EDIT_DISTANCE)
        )
        candidates = candidates.union(_deletion_candidates(deletion_input))
    other_spellings = spellings.toDF("block", "other_text", "other")
    edit_distance = levenshtein("text", "other_text", _MAX_EDIT_DISTANCE).alias("edits")
    return (
        candidates.distinct()
        .join(spellings, "one")
        .join(other_spellings, ["other", "block"])
        .select(*_SPELLING_KEYS, "other_text", edit_distance)
        .where(col("edits") > 0)
    )


def _segment_candidates(spellings: DataFrame, crowded: bool) -> DataFrame:
    """Generate candidate pairs that share a text segment.

    Two edits leave one of the shorter text's three segments intact, shifted by at most two positions.
    """
    num_segments = _MAX_EDIT_DISTANCE + 1

    def segment_width(length: Column) -> Column:
        return floor(greatest(length, lit(0)) / num_segments).cast("int")

    def build_signatures(tolerance: int) -> DataFrame:
        length = F.length("text")
        start = col("piece") * col("width") + col("shift") + 1
        segment = col("text").substr(start, col("width"))
        return (
            spellings.withColumn("piece", explode(lit(list(range(num_segments)))))
            .withColumn(
                "width",
                explode(
                    sequence(segment_width(length - tolerance), segment_width(length))
                ),
            )
            .withColumn("shift", explode(lit(list(range(-tolerance, tolerance + 1)))))
            .where(start > 0)
            .select(xxhash64("block", "piece", segment).alias("signature"), "one")
        )

    pairs = _matched(
        build_signatures(0), build_signatures(_MAX_EDIT_DISTANCE), crowded
    ).where(col("one") != col("other"))
    return pairs.select(least("one", "other"), greatest("one", "other")).toDF(
        "one", "other"
    )


def _deletion_candidates(spellings: DataFrame) -> DataFrame:
    """Generate candidate pairs by symmetric deletion.

    Texts within edit distance 2 become equal after deleting at most two characters from each.
    """
    # Repartition first, because each row explodes into roughly a hundred.
    repartitioned = spellings.repartition(
        salt_bucket_count(spellings.sparkSession), "one"
    )
    variants = repartitioned.withColumn("at", lit(1))
    for _ in range(_MAX_EDIT_DISTANCE):
        # Deleting at the position past the end is a no-op.
        variants = variants.withColumn(
            "at", explode(sequence("at", F.length("text") + 1))
        )
        variants = variants.withColumn(
            "text", overlay("text", lit(""), col("at"), lit(1))
        )
    signatures = variants.select(xxhash64(*_SPELLING_KEYS).alias("signature"), "one")
    return _matched(signatures, signatures, crowded=True).where(
        col("one") < col("other")
    )


def _matched(left: DataFrame, right: DataFrame, crowded: bool) -> DataFrame:
    """Join on the signature. Hot keys can only occur in oversized (``crowded``) blocks."""
    # Force a sort-merge join: Spark's size estimate ignores the signature fan-out, so it would broadcast.
    left = left.hint("merge")
    if crowded and (hot_keys := find_frequent_keys(left, "signature")):
        right = right.withColumnRenamed("one", "other")
        return grid_join(
            left, right, "signature", hot_left=hot_keys, hot_right=hot_keys
        ).drop("signature")
    joined = left.alias("left").join(right.alias("right"), "signature")
    # Rename after the join so that a self-join can reuse one shuffle for both sides.
    return joined.select("left.one", col("right.one").alias("other"))
