"""Skew-resistant joins for data in which one key holds a large share of the rows.

Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly
from a shuffle, which is not the case once a side has been aggregated or joined on the same key.
These helpers detect hot keys up front and salt them; all other keys join as usual.
"""

from __future__ import annotations

import math
import re
from collections.abc import Hashable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

# Hot keys are stored as 64-bit hashes, so one representation covers any type or number of columns.
HotKeys = frozenset[int]
NO_HOT_KEYS: HotKeys = frozenset()
Keys = str | Sequence[str]

_MAX_SALT_BUCKETS = 4096
_SAMPLE_BYTES = 4 * 1024 * 1024
_MIN_SAMPLE_FRACTION = 0.001
_WIDE_ROW_BYTES = 16 * 1024
# Ids take a few bytes in a compressed file, but dozens in each hash table or sort.
_TASK_BYTES = 2 * 1024 * 1024
_UNKNOWN_SIZE = 2**63 - 1
_LANE, _MATCHED = "_lane", "_matched"


def key_names(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the source tables of ``df``. Spark reports unknown sizes as huge."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").lower()
    number, unit = re.fullmatch(r"\s*(-?\d+)([kmgtp]?)b?\s*", threshold).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether the total input size of ``df`` is within the session's broadcast threshold."""
    return input_bytes(df) <= broadcast_limit(df.sparkSession)


def is_fixed_width(df: DataFrame) -> bool:
    """Check whether every column has a fixed-width type.

    Variable-width types such as strings can be far larger in memory than in a compressed file.
    """
    fixed_width_types = NumericType | BooleanType | DatetimeType
    return all(isinstance(field.dataType, fixed_width_types) for field in df.schema)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work if it has fewer splits than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    has_few_splits = (
        input_bytes(df) < cores * 64 * 1024 * 1024 and len(df.inputFiles()) < cores
    )
    return df.repartition(cores) if has_few_splits else df


def find_hot_keys(df: DataFrame, keys: Keys) -> HotKeys:
    """Return the join keys that need salting, or an empty set if ``df`` can be broadcast."""
    return NO_HOT_KEYS if is_broadcastable(df) else find_frequent_keys(df, keys)


def find_frequent_keys(df: DataFrame, keys: Keys) -> HotKeys:
    """Return the hashes of the keys that each exceed one salt bucket's share of the rows."""
    return find_frequent_hashes(df, {"all": xxhash64(*key_names(keys))})["all"]


def find_frequent_hashes(
    df: DataFrame, hashes: Mapping[Hashable, Column]
) -> dict[Hashable, HotKeys]:
    """Like ``find_frequent_keys``, for several hashed keys in one pass. Null hashes are ignored.

    Each key has at most as many frequent values as there are salt buckets, which bounds what the
    driver collects. Counts come from a sample, which only affects partitioning, never results.
    """
    size_bytes = input_bytes(df)
    num_buckets = salt_bucket_count(df.sparkSession)
    is_size_known = size_bytes < _UNKNOWN_SIZE
    fraction = (
        min(max(_SAMPLE_BYTES / max(size_bytes, 1), _MIN_SAMPLE_FRACTION), 1.0)
        if is_size_known
        else 1.0
    )
    sampled = df.sample(fraction, seed=0).select(posexplode(array(*hashes.values())))
    # The null-key row holds the total for its hash expression, so it sorts first.
    counts = (
        sampled.dropna().groupingSets([["pos", "col"], ["pos"]], "pos", "col").count()
    )
    # A lower bound on the bucket size. Without it, every task would send its own top keys.
    min_count = (
        max(size_bytes * fraction / num_buckets / _WIDE_ROW_BYTES, 1)
        if is_size_known
        else 1
    )
    counts = counts.where(col("count") > min_count)
    top_counts = counts.orderBy(desc("count"), "col").take(
        len(hashes) * (num_buckets + 1)
    )
    rows_per_bucket = {
        pos: max(count / num_buckets, 1)
        for pos, key, count in top_counts
        if key is None
    }
    hot_rows = [
        row
        for row in top_counts
        if row.col is not None and row["count"] > rows_per_bucket[row.pos]
    ]
    return {
        name: frozenset(row.col for row in hot_rows if row.pos == pos)
        for pos, name in enumerate(hashes)
    }


def is_hot(keys: Keys, hot: HotKeys) -> Column:
    return xxhash64(*key_names(keys)).isin(sorted(hot))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
    hot_columns: Keys | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join whose left side may be skewed.

    A hot key's left rows are spread across salt buckets, and its right rows are replicated to each.
    If ``hot`` is omitted, hot keys are detected in an extra pass over ``left``, which should then
    be cheap to scan. ``hot_columns`` names the columns that ``hot`` was computed on, if they are a
    subset of the join keys. The join keys must have the same types on both sides.
    """
    keys = key_names(on)
    if hot is None:
        # A broadcast join does not shuffle the left side, so it needs no salting.
        hot = NO_HOT_KEYS if is_broadcastable(right) else find_hot_keys(left, keys)
    if not hot:
        return left.join(right, keys, how)
    num_buckets = when(
        is_hot(hot_columns or keys, hot), salt_bucket_count(left.sparkSession)
    ).otherwise(1)
    salted_left = left.withColumn(_LANE, _deterministic_salt(left, num_buckets))
    replicated_right = right.withColumn(
        _LANE, explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_left.join(replicated_right, [*keys, _LANE], how).drop(_LANE)


def grid_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    how: Literal["inner", "left"] = "inner",
    *,
    hot_left: HotKeys,
    hot_right: HotKeys,
) -> DataFrame:
    """Perform an equi-join in which either or both sides may be skewed.

    Each hot key is salted over a grid of cells, each joined by its own task. A left record is
    replicated across one grid row and a right record across one grid column, so each pair matches
    exactly once. The left side is read once, so joins can be chained.
    """
    keys = key_names(on)
    if not hot_right:
        return salted_join(left, right, keys, how, hot=hot_left)
    num_buckets = salt_bucket_count(left.sparkSession)
    is_hot_left = is_hot(keys, hot_left)
    is_hot_right = is_hot(keys, hot_right)
    square_side = when(is_hot_left & is_hot_right, math.isqrt(num_buckets))
    height = square_side.when(is_hot_left, num_buckets).otherwise(1)
    width = square_side.when(is_hot_right, num_buckets).otherwise(1)
    salt = col(_LANE)
    row_cells = explode(sequence(salt * width, (salt + 1) * width - 1))
    column_cells = explode(sequence(salt, height * width - 1, width))
    salted_left = left.withColumn(_LANE, _deterministic_salt(left, height)).withColumn(
        _LANE, row_cells
    )
    salted_right = right.withColumn(
        _LANE, _deterministic_salt(right, width)
    ).withColumn(_LANE, column_cells)
    if how == "inner":
        return salted_left.join(salted_right, [*keys, _LANE]).drop(_LANE)
    # A left row that is unmatched in one cell may match in another. Look up the few hot keys that
    # exist on the right, and keep any other unmatched row only in its first cell.
    key_hash = xxhash64(*keys)
    right_hot_hashes = (
        right.where(is_hot_right)
        .dropna(subset=keys)
        .agg(collect_set(key_hash))
        .scalar()
    )
    keep_unmatched = ~array_contains(right_hot_hashes, key_hash) & (salt % width == 0)
    joined = salted_left.join(
        salted_right.withColumn(_MATCHED, lit(True)), [*keys, _LANE], "left"
    )
    return joined.where(col(_MATCHED) | keep_unmatched).drop(_LANE, _MATCHED)


def with_group_totals(
    df: DataFrame, keys: Keys, *aggregates: Column, hot: HotKeys | None = None
) -> DataFrame:
    """Add group-level aggregates to every row. Keys must not be null.

    Reads ``df`` twice to avoid a window function, which would process each group in a single task.
    """
    return salted_join(df, df.groupBy(*key_names(keys)).agg(*aggregates), keys, hot=hot)


def salted_distinct(
    df: DataFrame, key: str, num_partitions: int, hot: HotKeys
) -> DataFrame:
    """Deduplicate in ``num_partitions`` partitions, co-locating each key's rows unless it is hot."""
    if not hot:
        return df.repartition(num_partitions, key).distinct()
    salted = df.withColumn(_LANE, when(is_hot(key, hot), F.hash(*df.columns)))
    return salted.repartition(num_partitions, key, _LANE).distinct().drop(_LANE)


def task_count(df: DataFrame) -> int:
    """Return a task count at which each partition of an id table of any size fits in memory.

    AQE would size partitions by compressed bytes and never exceed the shuffle partition count.
    """
    size_bytes = input_bytes(df)
    spark = df.sparkSession
    if size_bytes >= _UNKNOWN_SIZE:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        math.ceil(size_bytes / _TASK_BYTES), spark.sparkContext.defaultParallelism
    )


def salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets: several per shuffle partition, so that they hash evenly."""
    return min(
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_SALT_BUCKETS
    )


def _deterministic_salt(df: DataFrame, num_buckets: Column) -> Column:
    """Return a salt that, unlike ``rand``, is stable across task retries.

    The hash includes the partition id so that even identical rows are spread across buckets.
    """
    integer_columns = [name for name, dtype in df.dtypes if dtype in ("bigint", "int")]
    row_hash = F.hash(*integer_columns, spark_partition_id())
    return when(num_buckets > 1, pmod(row_hash, num_buckets)).otherwise(0)
