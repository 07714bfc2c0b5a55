"""Test that shared operators return correct results and distribute hot keys across partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    lit,
    nullif,
    rank,
    spark_partition_id,
    when,
)

from rollbook.functions.lists import LENIENT_COLLATION, distinct_list
from rollbook.functions.text import truncate_to_bytes
from rollbook.operators.forests import find_roots, components
from rollbook.operators.pruning import IdRanges
from rollbook.operators.ranking import page, top_per_group, with_page_numbers, with_rank
from rollbook.operators.running import RunningAggregate, Timeline
from rollbook.operators.skew import grid_join, find_hot_keys, salted_join
from tests.compare import get_query_plan, collect_row_counts
from tests.tables import settings


@pytest.fixture
def many_tasks(spark, as_if_large):
    """Disable AQE partition coalescing to simulate shuffles on large data."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def make_skewed_df(spark, num_rows=6000):
    """Build a DataFrame where key 0 has half of the rows and every other key has three."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % (num_rows // 3))
    return spark.range(num_rows, numPartitions=16).withColumn("key", key)


def max_partition_share(df):
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_hot_key_detection_skips_small_tables(spark):
    assert not find_hot_keys(make_skewed_df(spark), "key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, many_tasks, how):
    left = make_skewed_df(spark).withColumn("key", nullif(col("key"), lit(5)))
    right = spark.range(900).select(
        (col("id") % 600).alias("key"), col("id").alias("other")
    )
    assert collect_row_counts(
        salted_join(left, right, "key", how)
    ) == collect_row_counts(left.join(right, "key", how))


@pytest.mark.parametrize("columns", [["id", "key"], ["key"]])
def test_salted_join_distributes_hot_key_even_with_identical_rows(
    spark, many_tasks, columns
):
    left = make_skewed_df(spark).select(columns)
    right = spark.range(2000).toDF("key")
    assert len(find_hot_keys(left, "key")) == 1
    assert max_partition_share(left.join(right, "key")) > 0.5
    assert max_partition_share(salted_join(left, right, "key")) < 0.3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_grid_join_distributes_hot_keys_from_either_side(spark, many_tasks, how):
    def make_join_input(id_column, key_counts):
        keys = [key for key, count in key_counts.items() for _ in range(count)]
        return spark.createDataFrame(enumerate(keys), f"{id_column} long, key long")

    left = make_join_input("a", {0: 60, 1: 900, 2: 1, 3: 1, 4: 900})
    right = make_join_input("b", {0: 60, 1: 1, 2: 900, 3: 1, 5: 2})
    hot_keys = {
        "hot_left": find_hot_keys(left, "key"),
        "hot_right": find_hot_keys(right, "key"),
    }
    joined = grid_join(left, right, "key", how, **hot_keys)
    assert collect_row_counts(joined) == collect_row_counts(
        left.join(right, "key", how)
    )
    assert max_partition_share(joined) < 0.3


def test_left_grid_join_keeps_unmatched_hot_key(spark, many_tasks):
    left = make_skewed_df(spark)
    right = spark.range(1, 50).select(col("id").alias("key"), lit("found"))
    hot_keys = find_hot_keys(left, "key")
    joined = grid_join(
        left, right, "key", "left", hot_left=hot_keys, hot_right=hot_keys
    )
    assert collect_row_counts(joined) == collect_row_counts(
        left.join(right, "key", "left")
    )


def test_running_aggregates_carry_across_blocks(spark, many_tasks):
    value = when(col("id") % 1000 > 700, F.hash("id"))
    df = make_skewed_df(spark)
    timeline = Timeline.per_key(
        df, "key", ["id"], find_hot_keys(df, "key")
    ).with_running(
        total=RunningAggregate.sum(value),
        high=RunningAggregate.max(value, "before"),
        low=RunningAggregate.min(value, "after"),
    )
    asc_window, desc_window = (
        Window.partitionBy("key").orderBy(order("id")) for order in (asc, desc)
    )
    expected = df.select(
        "*",
        F.sum(value).over(asc_window).alias("total"),
        F.max(value)
        .over(asc_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("high"),
        F.min(value)
        .over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("low"),
    )
    assert collect_row_counts(
        timeline.rows.select(expected.columns)
    ) == collect_row_counts(expected)
    assert max_partition_share(timeline.rows.where("total <> 0")) < 0.3


def test_page_numbers_and_ranks_continue_across_blocks(spark, many_tasks):
    paged = with_page_numbers(spark.range(0, 3000, 3), "id", 7).collect()
    assert sorted(paged) == [(3 * n, n // 7 + 1, n % 7 + 1) for n in range(1000)]
    df = make_skewed_df(spark)
    expected = df.withColumn("rank", rank().over(Window.orderBy(desc("key"))))
    assert collect_row_counts(with_rank(df, "key", "id", "rank")) == collect_row_counts(
        expected
    )


def test_limits_are_applied_before_the_shuffle(spark):
    assert "TakeOrderedAndProject" in get_query_plan(
        page(make_skewed_df(spark), ["key", "id"], 100, 50)
    )
    assert "row_number(), 3, Partial" in get_query_plan(
        top_per_group(make_skewed_df(spark), "key", ["id"], 3)
    )
    with pytest.raises(ValueError):
        page(make_skewed_df(spark), "id", -1, 50)


def test_deep_pagination_does_not_collect_preceding_rows(spark, many_tasks):
    deep_page = page(spark.range(90_000, 0, -3), "id", 20_000, 3)
    assert "TakeOrderedAndProject" not in get_query_plan(deep_page)
    assert deep_page.collect() == [(60_003,), (60_006,), (60_009,)]


def test_outlier_id_gets_a_separate_range(spark):
    ids = spark.range(9000, 9010).union(spark.range(3, 4))
    assert IdRanges.of(ids, "id") == IdRanges(11, ((3, 3), (9000, 9009)))
    assert spark.range(9).where(IdRanges.of(ids.limit(0), "id").hold("id")).isEmpty()


def test_find_roots_converges_on_deep_tree(spark):
    path = spark.range(300).select("id", nullif(col("id") - 1, lit(-1)))
    result = find_roots(path, count_descendants=True).collect()
    assert sorted(result) == [(node, 0, node, 299 - node) for node in range(300)]


def test_find_roots_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        find_roots(spark.range(3).select("id", (col("id") + 1) % 3))


def test_connected_components_of_long_chains_in_random_order(spark):
    nodes = random.Random(0).sample(range(150), 150)
    chains = [nodes[:100], nodes[100:148], nodes[148:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [(7, 7)]
    result = components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(result.collect()) == {
        node: min(chain) for chain in chains for node in chain
    }


def test_text_is_truncated_at_code_point_boundaries(spark):
    text, limits = "aé€🙂z", range(13)
    truncated = (
        spark.range(1)
        .select(*[truncate_to_bytes(lit(text), limit) for limit in limits])
        .first()
    )
    assert list(truncated) == [
        text.encode()[:limit].decode(errors="ignore") for limit in limits
    ]


@pytest.mark.parametrize(
    "values, collation, expected",
    [
        ([None], None, None),
        ([None, ""], None, ""),
        (["b", "B", "b", "a "], None, "B|a |b"),
        (["é", "E ", "e", " e", "b", "", " "], LENIENT_COLLATION, "| e|E |b"),
    ],
)
def test_distinct_lists(spark, values, collation, expected):
    df = spark.range(1).select(explode(lit(values).cast("array<string>")))
    assert df.agg(distinct_list(col("col"), "|", collation)).first()[0] == expected
