"""PageRank and shortest distances on directed graphs stored as edge tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial, reduce
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    log2,
    posexplode,
    shiftright,
    struct,
    when,
)

from rollbook.operators.skew import HotKeys, grid_join, find_hot_keys, salted_join
from rollbook.workspace import materialize, materialize_with_metrics

# Virtual node for the PageRank mass distributed uniformly to all nodes. No real id is this small.
_ALL_NODES_ID = -(2**63)
# Number of iterations to run in one Spark plan before materializing the result.
_PAGE_RANK_ITERATIONS_PER_PASS = 5
# Minimum budget for joined edge pairs; this many are worthwhile even if the graph is smaller.
_SHORTCUT_PAIR_BUDGET = 1_000_000
# Most searches converge within this many steps and need no shortcut edges.
_PLAIN_STEPS = 2
# Also skip shortcuts if the frontier grows or shrinks by this factor, as the search will end soon.
_FAST = 3


class Graph:
    """A weighted graph that uses hubs to connect groups of nodes without listing every pair.

    ``edges`` has ``node``, ``next``, ``weight`` and ``to_hub``. If ``to_hub`` is true, ``next`` is
    a hub id, and the row represents an edge to each of the hub's ``exits`` (``hub``, ``next``).
    Edges are materialized on first use.
    """

    def __init__(self, edges: DataFrame, exits: DataFrame | None = None) -> None:
        self.planned = edges.select("node", "next", "weight", "to_hub")
        self.exits = exits

    @cached_property
    def edges(self) -> DataFrame:
        return materialize(self.planned)

    @cached_property
    def busy_nodes(self) -> HotKeys:
        return find_hot_keys(self.edges, "node")

    @cached_property
    def _busy_hubs(self) -> HotKeys:
        return find_hot_keys(self.exits, "hub")

    def advance(
        self, values: DataFrame, message: Column, agg_func: Callable[[Column], Column]
    ) -> DataFrame:
        """Send a message based on each node's ``value`` along its edges; aggregate by recipient."""
        messages = (
            salted_join(self.edges, values, "node", hot=self.busy_nodes)
            .groupBy(col("next").alias("node"), "to_hub")
            .agg(agg_func(message).alias("value"))
        )
        if self.exits is None:
            return messages.drop("to_hub")
        messages = materialize(messages)
        hub_messages = messages.where("to_hub").select(
            col("node").alias("hub"), "value"
        )
        relayed_messages = salted_join(
            self.exits, hub_messages, "hub", hot=self._busy_hubs
        )
        direct_messages = messages.where(~col("to_hub")).select("node", "value")
        all_messages = direct_messages.union(relayed_messages.select("next", "value"))
        return all_messages.groupBy("node").agg(agg_func(col("value")).alias("value"))

    def out_weights(self) -> DataFrame:
        """Return the total outgoing edge weight of each ``node`` as ``out_weight``."""
        weights = self.edges.where(~col("to_hub")).select("node", "weight")
        if self.exits is not None:
            hub_sizes = self.exits.groupBy(col("hub").alias("next")).count()
            hub_edges = salted_join(self.edges.where("to_hub"), hub_sizes, "next")
            weights = weights.union(
                hub_edges.select("node", col("weight") * col("count"))
            )
        return weights.groupBy("node").agg(F.sum("weight").alias("out_weight"))


def page_rank(graph: Graph, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` with an edge. Scores sum to 1.

    Dangling nodes distribute their score across all nodes. That contribution and teleportation
    are both uniform, so they are routed through one virtual node. Each iteration is then a single
    join and aggregation over only the nodes with incoming edges.
    """
    contribution = col("value") * col("weight")
    senders = graph.out_weights()
    receivers = graph.advance(
        senders.withColumn("value", lit(1)), contribution, F.sum
    ).where("value > 0")
    nodes, metrics = materialize_with_metrics(
        senders.join(receivers, "node", "full").select(
            "node", "out_weight", col("value").isNotNull().alias("receives")
        ),
        nodes=F.count("*"),
    )
    uniform_prob = 1 / max(metrics["nodes"], 1)

    transition_edges = salted_join(
        graph.edges, nodes, "node", hot=graph.busy_nodes
    ).withColumn("weight", damping * col("weight") / col("out_weight"))
    teleport_prob = when(col("out_weight").isNull(), 1.0).otherwise(1 - damping)
    teleport_edges = nodes.withColumns(
        {
            "next": lit(_ALL_NODES_ID),
            "weight": teleport_prob * uniform_prob,
            "to_hub": lit(False),
        }
    )
    receiver_id = when(col("receives"), col("node"))
    source_ids = array_compact(array(receiver_id, lit(_ALL_NODES_ID)))
    reduced_edges = (
        transition_edges.unionByName(teleport_edges)
        .withColumn("node", explode(source_ids))
        .groupBy("node", "next", "to_hub")
        .agg(F.sum("weight").alias("weight"))
    )
    transition_graph = Graph(reduced_edges, graph.exits)

    ranks = nodes.sparkSession.range(1).select(
        lit(_ALL_NODES_ID).alias("node"), lit(uniform_prob).alias("value")
    )
    for iteration in range(1, iterations + 1):
        ranks = transition_graph.advance(ranks, contribution, F.sum)
        if iteration % _PAGE_RANK_ITERATIONS_PER_PASS == 0 or iteration == iterations:
            ranks = materialize(ranks)
    base_score = ranks.where(col("node") == _ALL_NODES_ID).select("value").scalar()
    score = coalesce("value", lit(0.0)) + base_score
    return nodes.join(ranks, "node", "left").select("node", score.alias("score"))


def shortest_distances(graph: Graph, seeds: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest seed (``origin``) and distance in ``hops``.

    Ties go to the smallest seed. Each iteration expands the frontier of newly improved paths.
    A roughly stable frontier size indicates long chains. In that case, edges into settled nodes
    are pruned and shortcuts are added for pairs of consecutive edges, doubling the hops covered
    per iteration.
    """
    value, weight = col("value"), col("weight")
    has_hubs = graph.exits is not None
    seed_path = struct(lit(0).alias("length"), col("seed").alias("origin")).alias(
        "value"
    )
    paths = seeds.toDF("seed").select(
        _node_key("seed", False, has_hubs).alias("node"), seed_path
    )
    graph = _with_hubs_as_nodes(graph)
    pair_budget = max(graph.edges.count(), _SHORTCUT_PAIR_BUDGET)
    paths = paths.withColumn("improved", lit(True))
    settled_paths = []
    prev_frontier_size = 0
    for step in count():
        min_frontier_length = F.min(when(col("improved"), value["length"]))
        paths, metrics = materialize_with_metrics(
            paths, nearest=min_frontier_length, now=count_if("improved")
        )
        if not metrics["now"]:
            break
        pending_paths = paths
        if (
            step >= _PLAIN_STEPS
            and prev_frontier_size / _FAST < metrics["now"] < prev_frontier_size * _FAST
        ):
            # Any future path extends a frontier path, so it must be longer than these.
            is_settled = value["length"] <= metrics["nearest"]
            settled_paths.append(paths.where(is_settled))
            settled_nodes = settled_paths[-1].select(col("node").alias("next"))
            graph = Graph(salted_join(graph.edges, settled_nodes, "next", "left_anti"))
            graph = _with_shortcut_edges(graph, pair_budget)
            pending_paths = paths.where(~is_settled)
        extended_path = value.withField("length", value["length"] + weight)
        prev_frontier_size = metrics["now"]
        candidates = graph.advance(paths.where("improved"), extended_path, F.min)
        paths = pending_paths.select("node", value.alias("known")).join(
            candidates, "node", "full"
        )
        paths = paths.select(
            "node",
            least("known", value).alias("value"),
            coalesce(value < col("known"), value.isNotNull()).alias("improved"),
        )
    result_df = reduce(DataFrame.union, settled_paths, paths)
    if has_hubs:
        result_df = result_df.where(~col("node.is_hub")).withColumn(
            "node", col("node.id")
        )
    return result_df.select(
        "node", shiftright(value["length"], 1).alias("hops"), "value.origin"
    )


def _node_key(column: str, is_hub: Column | bool, has_hubs: bool) -> Column:
    """Build a join key, tagging the id only if it could collide with a hub's. Plain ids are faster."""
    tagged_id = struct(col(column).alias("id"), lit(is_hub).alias("is_hub"))
    return tagged_id if has_hubs else col(column)


def _with_hubs_as_nodes(graph: Graph) -> Graph:
    """Convert hubs to nodes and weights to lengths: 2 for a direct edge, 1 to or from a hub."""
    to_hub = col("to_hub")
    node_key = partial(_node_key, has_hubs=graph.exits is not None)
    length = when(to_hub, 1).otherwise(2)
    edges = graph.planned.select(
        node_key("node", False), node_key("next", to_hub), length
    )
    if graph.exits is not None:
        edges = edges.union(
            graph.exits.select(node_key("hub", True), node_key("next", False), lit(1))
        )
    return Graph(edges.toDF("node", "next", "weight").withColumn("to_hub", lit(False)))


def _with_shortcut_edges(graph: Graph, pair_budget: int) -> Graph:
    """Add a shortcut edge for each two-edge path through a low-degree node.

    Nodes are selected in ascending order of edge-pair count while the total fits ``pair_budget``.
    High-degree nodes are traversed one step at a time without preventing shortcuts elsewhere.
    """
    endpoints = graph.edges.select(
        posexplode(array("node", "next")).alias("entering", "via")
    )
    in_degree = F.sum("entering").cast("double")
    pair_counts = endpoints.groupBy("via").agg(
        (in_degree * (F.count("*") - in_degree)).alias("pairs")
    )
    pair_counts = pair_counts.where("pairs > 0").withColumn(
        "magnitude", floor(log2("pairs"))
    )
    costs = dict(sorted(pair_counts.groupBy("magnitude").sum("pairs").collect()))
    cumulative_costs = zip(costs, accumulate(costs.values()))
    eligible_magnitudes = [
        magnitude for magnitude, total in cumulative_costs if total <= pair_budget
    ]
    if not eligible_magnitudes:
        return graph
    in_edges = graph.edges.select("node", "next", "weight").toDF(
        "node", "via", "so_far"
    )
    hot_keys = find_hot_keys(in_edges, "via")
    if len(eligible_magnitudes) < len(costs):
        high_degree_nodes = pair_counts.where(
            col("magnitude") > eligible_magnitudes[-1]
        ).select("via")
        in_edges = salted_join(
            in_edges, high_degree_nodes, "via", "left_anti", hot=hot_keys
        )
    out_edges = graph.edges.withColumnRenamed("node", "via")
    pairs = grid_join(
        in_edges, out_edges, "via", hot_left=hot_keys, hot_right=graph.busy_nodes
    )
    shortcuts = pairs.select("node", "next", col("so_far") + col("weight"), "to_hub")
    all_edges = graph.edges.union(shortcuts).where(col("node") != col("next"))
    return Graph(
        all_edges.groupBy("node", "next", "to_hub").agg(F.min("weight").alias("weight"))
    )
