"""Find all pairs of 64-bit fingerprints within a Hamming distance, using anchor points.

The anchors are the codewords of a Hamming code, whose covering radius is 1: every fingerprint is at
most one bit from its nearest anchor, called its home anchor. Each fingerprint is replicated to all
anchors within that radius plus the maximum distance, which include the home anchors of all its
neighbours. It is then compared with each anchor's bucket, the fingerprints with that home anchor
(Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce", 2014).

A short code over a subset of the bits keeps replication low, but can produce large buckets. Dense
buckets are therefore re-bucketed with the 63-bit code, which has at most 128 fingerprints per
bucket. This bounds the comparisons per replica, however skewed the fingerprints are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add, xor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    shiftleft,
)

from rollbook.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys, salted_join
from rollbook.workspace import materialize, materialize_with_metrics

COVERING_RADIUS = 1
# The table of bit-flip masks is broadcast. Up to this distance it has under 640,000 rows.
MAX_HAMMING_DISTANCE = 3


@dataclass(frozen=True)
class HammingCode:
    """A perfect code with ``parity_bits`` parity bits over the lowest ``length`` bits of a value.

    A word's syndrome is the XOR of the 1-based positions of its set bits. The anchors are the words
    with syndrome 0.
    """

    parity_bits: int

    @property
    def length(self) -> int:
        return 2**self.parity_bits - 1

    def word(self, value: Column) -> Column:
        return value.bitwiseAND(2**self.length - 1)

    def syndrome(self, value: Column) -> Column:
        def compute_parity(bit: int) -> Column:
            parity_mask = sum(1 << i for i in range(self.length) if i + 1 >> bit & 1)
            return shiftleft(bit_count(value.bitwiseAND(parity_mask)) % 2, bit)

        return reduce(add, map(compute_parity, range(self.parity_bits)))

    def home(self, value: Column) -> Column:
        """Return the nearest anchor. The syndrome gives the position of the bit to flip."""
        flip_masks = lit([0, *(1 << i for i in range(self.length))]).cast("array<long>")
        return self.word(value).bitwiseXOR(flip_masks[self.syndrome(value)])

    def steps(self, spark: SparkSession, radius: int) -> DataFrame:
        """List every ``flips`` mask of up to ``radius`` bits, with the ``syndrome`` it cancels."""
        positions = range(1, self.length + 1)
        flip_sets = [
            flip_set
            for size in range(radius + 1)
            for flip_set in combinations(positions, size)
        ]
        syndromes = pa.array(
            (reduce(xor, flip_set, 0) for flip_set in flip_sets), pa.int32()
        )
        flip_masks = pa.array(
            (sum(1 << pos - 1 for pos in flip_set) for flip_set in flip_sets),
            pa.int64(),
        )
        return spark.createDataFrame(
            pa.table({"syndrome": syndromes, "flips": flip_masks})
        )


SHORT_CODE = HammingCode(5)
LONG_CODE = HammingCode(6)


def find_near_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 1024
) -> DataFrame:
    """Return each pair within ``max_distance`` once: ``fingerprint`` < ``other``, and ``distance``.

    The ``fingerprint`` column must hold distinct longs and be cheap to scan; nulls are dropped.
    Short-code buckets larger than ``max_bucket_size`` are re-bucketed with the long code. This
    threshold does not affect the result.
    """
    _validate_max_distance(max_distance)
    bucketed = _assign_home_anchors(
        fingerprints.dropna(subset="fingerprint"), SHORT_CODE
    )
    flagged = _flag_dense_anchors(bucketed, max_bucket_size)
    if flagged is None:
        return _find_sparse_pairs(bucketed, SHORT_CODE, max_distance)
    dense_pairs = _find_sparse_pairs(
        _assign_home_anchors(flagged.where("crowded"), LONG_CODE),
        LONG_CODE,
        max_distance,
    )
    hot_keys = _find_hot_anchors(flagged, max_distance)
    return _find_sparse_pairs(flagged, SHORT_CODE, max_distance, hot_keys).union(
        dense_pairs
    )


def find_near_matches(
    probes: DataFrame, stored: DataFrame, max_distance: int, max_bucket_size: int = 1024
) -> DataFrame:
    """Match each probe ``fingerprint`` to every stored ``other`` within ``max_distance``.

    Only the probes are replicated to anchors, and stored fingerprints are never compared with each
    other. Each match, including exact matches, is returned once with its ``distance``. See
    ``find_near_pairs`` for the requirements on both inputs and for ``max_bucket_size``.
    """

    def find_matches(
        replicas: DataFrame, bucketed: DataFrame, hot_keys: HotKeys = NO_HOT_KEYS
    ) -> DataFrame:
        joined = _join_on_anchor(replicas, bucketed, max_distance, hot_keys)
        return joined.select("fingerprint", col("resident").alias("other"), "distance")

    _validate_max_distance(max_distance)
    bucketed_probes, bucketed_stored = (
        _assign_home_anchors(df.dropna(subset="fingerprint"), SHORT_CODE)
        for df in (probes, stored)
    )
    probe_replicas = _explode_to_anchors(bucketed_probes, SHORT_CODE, max_distance)
    hot_keys = _find_hot_anchors(
        _flag_dense_anchors(bucketed_probes, max_bucket_size), max_distance
    )
    flagged = _flag_dense_anchors(bucketed_stored, max_bucket_size)
    if flagged is None:
        return find_matches(probe_replicas, bucketed_stored, hot_keys)
    dense_stored = flagged.where("crowded")
    dense_anchors = dense_stored.select(col("home").alias("anchor")).distinct()
    dense_probes = salted_join(
        probe_replicas, dense_anchors, "anchor", "left_semi", hot=hot_keys
    ).select("fingerprint")
    long_replicas = _explode_to_anchors(
        _assign_home_anchors(dense_probes.distinct(), LONG_CODE),
        LONG_CODE,
        max_distance,
    )
    return find_matches(probe_replicas, flagged, hot_keys).union(
        find_matches(long_replicas, _assign_home_anchors(dense_stored, LONG_CODE))
    )


def _validate_max_distance(max_distance: int) -> None:
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"the distance must be 0 to {MAX_HAMMING_DISTANCE}, not {max_distance}"
        )


def _assign_home_anchors(fingerprints: DataFrame, code: HammingCode) -> DataFrame:
    home_anchor = code.home(col("fingerprint")).alias("home")
    return fingerprints.select("fingerprint", home_anchor, lit(False).alias("crowded"))


def _flag_dense_anchors(bucketed: DataFrame, max_bucket_size: int) -> DataFrame | None:
    """Set ``crowded`` on rows in buckets above ``max_bucket_size``; return None if there are none."""
    dense_anchors, metrics = materialize_with_metrics(
        bucketed.groupBy("home").count().where(col("count") > max_bucket_size),
        homes=count("*"),
    )
    if not metrics["homes"]:
        return None
    return materialize(
        salted_join(bucketed, dense_anchors, "home", "left").select(
            "fingerprint", "home", col("count").isNotNull().alias("crowded")
        )
    )


def _find_hot_anchors(flagged: DataFrame | None, max_distance: int) -> HotKeys:
    """Find the anchors that are hot join keys.

    An anchor receives replicas from a fixed number of buckets, so only dense ones can cause skew.
    """
    if flagged is None:
        return NO_HOT_KEYS
    return find_hot_keys(
        _replicate_for_self_join(flagged.where("crowded"), SHORT_CODE, max_distance),
        "anchor",
    )


def _explode_to_anchors(
    bucketed: DataFrame, code: HammingCode, max_distance: int
) -> DataFrame:
    """Replicate each row to every ``anchor`` within the covering radius plus ``max_distance``."""
    spark = bucketed.sparkSession
    fingerprint = col("fingerprint")
    flip_masks = code.steps(spark, COVERING_RADIUS + max_distance)
    # A file split holds millions of fingerprints, which is too many for one task to replicate.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        bucketed.repartition(num_partitions, fingerprint)
        .withColumn("syndrome", code.syndrome(fingerprint))
        .join(broadcast(flip_masks), "syndrome")
        .withColumn("anchor", code.word(fingerprint).bitwiseXOR(col("flips")))
    )


def _replicate_for_self_join(
    bucketed: DataFrame, code: HammingCode, max_distance: int
) -> DataFrame:
    """Replicate rows to anchors, skipping those below the home anchor unless the row is ``crowded``.

    A pair from two sparse buckets would otherwise match at both of its home anchors.
    """
    is_needed = col("crowded") | (col("anchor") >= col("home"))
    return (
        _explode_to_anchors(bucketed, code, max_distance)
        .where(is_needed)
        .select("anchor", "fingerprint")
    )


def _join_on_anchor(
    replicas: DataFrame, bucketed: DataFrame, max_distance: int, hot_keys: HotKeys
) -> DataFrame:
    """Join replicas to sparse buckets on ``anchor``, keeping pairs within ``max_distance``.

    The matched fingerprint is returned as ``resident``, along with its ``distance``.
    """
    sparse_rows = bucketed.where(~col("crowded")).select("home", "fingerprint")
    probes = replicas.select("anchor", "fingerprint")
    return (
        salted_join(
            probes, sparse_rows.toDF("anchor", "resident"), "anchor", hot=hot_keys
        )
        .withColumn(
            "distance", bit_count(col("fingerprint").bitwiseXOR(col("resident")))
        )
        .where(col("distance") <= max_distance)
    )


def _find_sparse_pairs(
    bucketed: DataFrame,
    code: HammingCode,
    max_distance: int,
    hot_keys: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Find the near pairs in which at least one fingerprint is not flagged ``crowded``."""
    probe = col("fingerprint")
    candidate = col("resident")
    anchor = col("anchor")
    is_cross_bucket = bit_count(code.word(probe).bitwiseXOR(anchor)) > COVERING_RADIUS
    return (
        _join_on_anchor(
            _replicate_for_self_join(bucketed, code, max_distance),
            bucketed,
            max_distance,
            hot_keys,
        )
        .where(is_cross_bucket | (probe < candidate))
        .select(
            least(probe, candidate).alias("fingerprint"),
            greatest(probe, candidate).alias("other"),
            "distance",
        )
    )
