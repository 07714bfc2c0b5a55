"""Test the top-k threshold algorithm against brute-force search."""

from __future__ import annotations

import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import equivalent_sql as sql
from rollbook.llm import jobs
from rollbook.llm.__main__ import main
from rollbook.llm.top_k import SortedLists, quantize, top_k
from tests.compare import get_query_plan
from tests.llm.corpus import assert_matches_sql, table

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query, candidates, k):
    scores = {
        vec_id: sum(a * b for a, b in zip(query, vector))
        for vec_id, vector in candidates
    }
    clamped = {
        vec_id: min(max(score, -(2**63)), 2**63 - 1) for vec_id, score in scores.items()
    }
    return sorted(clamped.items(), key=lambda match: (-match[1], match[0]))[:k]


def test_nearest_vectors_matches_equivalent_sql(spark, small):
    assert_matches_sql(jobs.nearest_vectors(spark, small), small, sql.NEAREST_VECTORS)


@settings(max_examples=300, deadline=None, database=None)
@given(
    seed=st.integers(0, 9999),
    shape=st.tuples(st.integers(1, 60), st.integers(1, 4)),
    max_abs=st.sampled_from([1, 3, 1000, 2**26, 2**33]),
    num_queries=st.integers(1, 3),
    k=st.integers(1, 8),
)
def test_search_is_exact_with_ties_and_any_magnitude(
    seed, shape, max_abs, num_queries, k
):
    rng = np.random.default_rng(seed)
    vectors, queries = (
        rng.integers(-max_abs, max_abs + 1, (n, shape[1]))
        for n in (shape[0], num_queries)
    )
    rows, scores, _ = SortedLists(vectors).search(queries, k)
    for query, *actual in zip(queries.tolist(), rows.tolist(), scores.tolist()):
        assert sorted(zip(*actual)) == sorted(
            brute_force_top_k(query, enumerate(vectors.tolist()), k)
        )


def test_search_stops_early_when_bound_allows():
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(20_000, 3)) * 1000).astype(np.int64)
    assert SortedLists(vectors).search(vectors[:50], 10).computed < 0.3 * 50 * len(
        vectors
    )


def test_blockwise_search_matches_brute_force_on_edge_case_rows(spark):
    rng = random.Random(0)
    rows = [
        (n, rng.choice([[2, 2, 2], rng.choices(range(-3, 4), k=3)]))
        for n in range(-20, 90)
    ]
    rows += [(90, []), (91, [5]), (92, [0, 0, 0, 7]), (93, [2**62] * 3)]
    ignored_rows = [
        (None, [9, 9, 9]),
        (94, None),
        (95, [9, None, 9]),
        (91, [4]),
        rows[0],
    ]
    vectors_df = table(spark, rows + ignored_rows, VECTORS_SCHEMA)

    result_df = top_k(
        vectors_df.where("vec_id > 60 OR vec_id < -15"), vectors_df, 4, block_rows=16
    )

    assert "Join" not in get_query_plan(
        result_df
    ) and "Broadcast" not in get_query_plan(result_df)
    assert sorted(result_df.collect()) == [
        (query_id, rank, *match)
        for query_id, query in rows
        if query_id > 60 or query_id < -15
        for rank, match in enumerate(
            brute_force_top_k(query, [row for row in rows if row[0] != query_id], 4), 1
        )
    ]


def test_handles_fewer_than_k_candidates(spark):
    single_df = table(spark, [(1, [2])], VECTORS_SCHEMA)
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert top_k(single_df, single_df, 3, skip_own=False).collect() == [(1, 1, 1, 4)]
    assert [
        top_k(*inputs, 3).count()
        for inputs in (
            (single_df, single_df),
            (single_df, empty_df),
            (empty_df, single_df),
        )
    ] == [0] * 3


def test_only_finite_vectors_are_quantized(spark):
    embeddings = [[0.5, -0.0001], [], None, [None], [math.nan], [1.0, -math.inf]]
    input_df = table(spark, enumerate(embeddings), "n int, embedding array<float>")
    actual = sorted(input_df.select("n", quantize("embedding", 1024)).collect())
    assert [vector for _, vector in actual] == [[512, -1], [], None, None, None, None]


def test_nearest_vectors_runs_from_cli(spark, small, tmp_path):
    main(f"nearest_vectors --source {small} --output {tmp_path}/out --set k=2".split())
    assert {row.rank for row in spark.read.parquet(f"{tmp_path}/out").collect()} == {
        1,
        2,
    }
