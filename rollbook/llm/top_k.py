"""Exact top-k inner product search using Fagin's threshold algorithm.

Candidates are sorted once per dimension. A query scans each list from the end that maximizes its
score and scores every candidate it encounters. The values at the current depth give an upper bound
on any unseen candidate's score, so the scan stops once that bound falls below the k-th best score
(Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware", 2003). It stops early with
few dimensions or skewed norms. Dense, high-dimensional unit vectors need a nearly full scan.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from rollbook.llm.batches import Batches, groups, map_batches
from rollbook.llm.corpus import deduplicate_by_key
from rollbook.operators.ranking import top_per_group

# Queries in a batch scan the lists together, so each step is scored with one matrix product.
_QUERY_BATCH_SIZE = 256
_INT64_LIMITS = np.iinfo(np.int64)


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, infinite or NaN."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. Ranks start at 1, ties go to the smaller
    id, and ``skip_own`` excludes self-matches. Rows with a null id, vector or component are
    dropped, and ids are deduplicated by keeping the greatest vector. Short vectors are zero-padded.
    Scores are clamped to the int64 range. If either input is empty, so is the result.

    Both inputs are split into blocks of about ``block_rows`` rows, and each pair of query and
    candidate blocks is searched within a task. Nothing is broadcast, so both inputs may be large.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and block_rows must be positive")
    query_blocks, num_query_blocks = _assign_blocks(queries, block_rows)
    candidate_blocks, num_candidate_blocks = _assign_blocks(candidates, block_rows)
    block = col("block")
    query_cells = sequence(
        block * num_candidate_blocks, (block + 1) * num_candidate_blocks - 1
    )
    candidate_cells = sequence(
        block,
        lit(num_query_blocks * num_candidate_blocks - 1),
        lit(num_candidate_blocks),
    )
    cells = query_blocks.withColumns(
        {"asks": lit(True), "cell": explode(query_cells)}
    ).union(
        candidate_blocks.withColumns(
            {"asks": lit(False), "cell": explode(candidate_cells)}
        )
    )

    num_partitions = min(
        num_query_blocks * num_candidate_blocks,
        int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    partitioned = cells.repartitionById(
        num_partitions, (col("cell") % num_partitions).cast("int")
    )
    matches = map_batches(
        partitioned.sortWithinPartitions("cell"),
        partial(_search_cells, k + skip_own),
        "query_id long, vec_id long, score long",
    )
    if skip_own:
        matches = matches.where(col("query_id") != col("vec_id"))
    top_matches = top_per_group(
        matches, "query_id", [desc("score"), "vec_id"], k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


class Matches(NamedTuple):
    """The top ``rows`` and ``scores`` per query, and the number of inner products ``computed``."""

    rows: np.ndarray
    scores: np.ndarray
    computed: int


class SortedLists:
    """A vector index that stores, per dimension, the row indices sorted by descending value."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = vectors
        self._rows = np.argsort(vectors, axis=0)[::-1]

    def search(self, queries: np.ndarray, k: int) -> Matches:
        """Return the top ``k`` rows for each query, unordered. Ties go to the lower row index."""
        num_rows, dimensions = self._vectors.shape
        # Pack each score and row index into one sort key, using the fastest dtype that is exact.
        key_bound = (
            _max_abs_value(queries) * _max_abs_value(self._vectors) * dimensions + 2
        ) * num_rows
        dtype = (
            np.float64
            if key_bound < 2**53
            else np.int64 if key_bound < 2**63 else object
        )
        queries = queries.astype(dtype)
        vectors = self._vectors.astype(dtype)
        k = min(k, num_rows)

        top_keys = np.full((len(queries), k), -key_bound, dtype)
        active = np.arange(len(queries))
        unseen = np.ones(num_rows, bool)
        depth = num_computed = 0
        while len(active) and unseen.any():
            weights = queries[active]
            scan_range = slice(depth, min(2 * depth + 1, num_rows))
            visited = np.zeros(num_rows, bool)
            visited[self._rows[scan_range, (weights >= 0).any(axis=0)]] = True
            visited[self._rows[::-1][scan_range, (weights < 0).any(axis=0)]] = True
            new_rows = np.flatnonzero(visited & unseen)
            unseen[new_rows], depth, num_computed = (
                False,
                scan_range.stop,
                num_computed + len(new_rows) * len(active),
            )

            new_keys = _fitted(weights @ vectors[new_rows].T) * num_rows + (
                num_rows - 1 - new_rows
            ).astype(dtype)
            top_keys[active] = np.partition(
                np.hstack([top_keys[active], new_keys]), -k, axis=1
            )[:, -k:]
            high, low = vectors[self._rows[[depth - 1, -depth]], np.arange(dimensions)]
            threshold = _fitted(
                np.maximum(weights, 0) @ high + np.minimum(weights, 0) @ low
            )
            # Keep scanning on equality: an unseen row with the k-th score could win the tie-break.
            active = active[top_keys[active].min(axis=1) // num_rows <= threshold]
        rows = num_rows - 1 - top_keys % num_rows
        return Matches(
            rows.astype(np.int64), (top_keys // num_rows).astype(np.int64), num_computed
        )


def _assign_blocks(df: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    typed = df.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("vector").cast("array<long>").alias("vector"),
    )
    valid_vectors = deduplicate_by_key(
        typed.where(forall("vector", isnotnull)), "vec_id", "vector"
    )
    num_blocks = max(math.ceil(typed.count() / block_rows), 1)
    return (
        valid_vectors.withColumn("block", pmod(xxhash64("vec_id"), lit(num_blocks))),
        num_blocks,
    )


def _search_cells(k: int, batches: Batches) -> Batches:
    for _, cell_batches in groups(batches, "cell"):
        cell = pa.Table.from_batches(cell_batches).sort_by("vec_id")
        is_query = cell["asks"].to_numpy()
        ids = cell["vec_id"].to_numpy()
        if is_query.all() or not is_query.any():
            continue
        vectors = _to_matrix(cell["vector"])
        index = SortedLists(vectors[~is_query])
        query_rows = np.flatnonzero(is_query)
        candidate_ids = ids[~is_query]
        for start in range(0, len(query_rows), _QUERY_BATCH_SIZE):
            batch_rows = query_rows[start : start + _QUERY_BATCH_SIZE]
            rows, scores, _ = index.search(vectors[batch_rows], k)
            yield pa.record_batch(
                {
                    "query_id": np.repeat(ids[batch_rows], rows.shape[1]),
                    "vec_id": candidate_ids[rows.ravel()],
                    "score": scores.ravel(),
                }
            )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _max_abs_value(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()), 1)


def _fitted(scores: np.ndarray) -> np.ndarray:
    return (
        np.clip(scores, _INT64_LIMITS.min, _INT64_LIMITS.max)
        if scores.dtype == object
        else scores
    )
