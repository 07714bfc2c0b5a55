"""Find tree roots and connected components, with iteration counts logarithmic in tree depth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from rollbook.operators.skew import HotKeys, find_hot_keys, salted_join
from rollbook.workspace import materialize, materialize_with_metrics


def find_roots(parents: DataFrame, count_descendants: bool = False) -> DataFrame:
    """Return each ``node`` with its ``root``, ``depth`` and optional ``descendants`` count.

    ``parents`` describes a forest with one row per node and two columns: the node and its parent
    (null for roots). Uses pointer jumping, which doubles the distance covered in each iteration.
    """
    initial_state = parents.toDF("node", "parent").select(
        "node",
        coalesce("parent", "node").alias("root"),
        col("parent").isNotNull().cast("long").alias("depth"),
    )
    if count_descendants:
        initial_state = initial_state.withColumn("descendants", lit(0).cast("long"))
    state, metrics = materialize_with_metrics(
        initial_state, deepest=F.max("depth"), nodes=count("*")
    )
    node_count, stride = metrics["nodes"], 1
    while (metrics["deepest"] or 0) >= stride:
        if stride >= node_count:
            raise ValueError("the parents form a cycle")
        state, metrics = materialize_with_metrics(
            _pointer_jump(state, stride), deepest=F.max("depth")
        )
        stride *= 2
    return state


def components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in an undirected edge list with the smallest node in its ``component``.

    Each iteration links nodes to their smallest neighbour and contracts the resulting trees to
    their roots. This repeats on the edges between trees; the tree count halves every two iterations.
    """
    remaining_edges, metrics = _normalize_edges(edges.toDF("node", "other"))
    labels = None
    while labels is None or metrics["edges"]:
        min_neighbours = remaining_edges.groupBy("node").agg(
            F.min("other").alias("other")
        )
        parent = when(col("other") < col("node"), col("other"))
        roots = find_roots(min_neighbours.select("node", parent)).select("node", "root")
        labels = (
            roots.toDF("node", "component")
            if labels is None
            else materialize(_relabel_with_roots(labels, "component", roots))
        )
        hot_keys = find_hot_keys(remaining_edges, "node")
        contracted_edges = _relabel_with_roots(
            _relabel_with_roots(remaining_edges, "node", roots, hot_keys),
            "other",
            roots,
            hot_keys,
        )
        remaining_edges, metrics = _normalize_edges(contracted_edges)
    return labels


def explode_edge_directions() -> Column:
    """Explode an edge (``node``, ``other``) into one row per direction."""
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return inline(array(struct("node", "other"), reversed_edge))


def _pointer_jump(state: DataFrame, stride: int) -> DataFrame:
    """Run one pointer-jumping iteration. On entry, ``root`` is at most ``stride`` levels up, and
    ``descendants`` counts the nodes fewer than ``stride`` levels down."""
    ancestors = state.select("node", "root", "depth").toDF(
        "root", "next_root", "further"
    )
    next_state = salted_join(state, ancestors, "root").withColumns(
        {"root": col("next_root"), "depth": col("depth") + col("further")}
    )
    if "descendants" in state.columns:
        propagated_counts = (
            state.where(col("depth") == stride)
            .groupBy(col("root").alias("node"))
            .agg(F.sum(col("descendants") + 1).alias("handed_up"))
        )
        total = col("descendants") + coalesce("handed_up", lit(0))
        next_state = next_state.join(propagated_counts, "node", "left").withColumn(
            "descendants", total
        )
    return next_state.select(state.columns)


def _normalize_edges(edges: DataFrame) -> tuple[DataFrame, dict]:
    """Materialize and count the distinct edges in both directions, excluding self-loops."""
    symmetric_edges = (
        edges.where(col("node") != col("other"))
        .select(explode_edge_directions())
        .distinct()
    )
    return materialize_with_metrics(symmetric_edges, edges=count("*"))


def _relabel_with_roots(
    df: DataFrame, column: str, roots: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    joined_df = salted_join(
        df, roots.withColumnRenamed("node", column), column, "left", hot=hot_keys
    )
    return joined_df.withColumn(column, coalesce("root", column)).select(df.columns)
