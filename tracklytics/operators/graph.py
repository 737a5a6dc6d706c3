"""Graph algorithms implemented as iterative joins.

Each iteration is materialized to shared storage, which truncates the lineage and limits
recomputation after an executor failure to one iteration. Per-node values are pre-aggregated and
joined back with `lookup_join`, so a high-degree node's edges are never processed in a single task.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklytics.operators.joins import lookup_join
from tracklytics.session import materialize, materialize_with_metrics

_CHAIN_PRUNING_INTERVAL = 8
_PAGE_RANK_CHECKPOINT_INTERVAL = 5


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each undirected edge ``(a, b)`` in both directions."""
    return edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``least``, the minimum of node ``a`` and all of its out-neighbours ``b``."""
    min_neighbours = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return lookup_join(edges, min_neighbours, ["a"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` assignments for the undirected edges ``(a, b)``.

    Each component is identified by its minimum node, which is omitted from the output. Uses the
    alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), which halves the length of a chain in each iteration.
    """
    edges = materialize(edges.filter("a != b").select("a", "b").distinct())
    while True:
        # Link the larger neighbours to the minimum (large-star), then the smaller (small-star).
        large_star = (
            _with_min_neighbour(_symmetrize_edges(edges))
            .filter("b > a")
            .selectExpr("b AS a", "least AS b")
        )
        edges = materialize(
            _with_min_neighbour(large_star)
            .selectExpr("IF(b = least, a, b) AS a", "least AS b")
            .distinct()
        )
        if _is_star_forest(edges):
            return edges.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("a")
        .agg(F.count("*").alias("links"), F.min("b").alias("b"))
    )
    return nodes.filter("b < a AND links > 1").isEmpty()


def two_core(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return the 2-core of the bipartite graph whose edges are the distinct ``pairs``.

    This is the largest subset in which every left and right value occurs at least twice. Edges
    with a degree-1 endpoint are removed until none remain. A long chain would lose only one or two
    edges per iteration, so entire dangling chains are pruned periodically.
    """
    pairs, previous_metrics = materialize_with_metrics(pairs, size=F.count("*"))
    for iteration in count(1):
        if iteration % _CHAIN_PRUNING_INTERVAL == 0:
            pairs = _prune_dangling_chains(pairs, left_col, right_col)
        for side in (left_col, right_col):
            non_leaf_nodes = (
                pairs.groupBy(side).count().filter("count > 1").select(side)
            )
            pairs = lookup_join(pairs, non_leaf_nodes, [side], "left_semi")
        pairs, metrics = materialize_with_metrics(pairs, size=F.count("*"))
        if metrics["size"] in (0, previous_metrics["size"]):
            return pairs
        previous_metrics = metrics


def _prune_dangling_chains(
    pairs: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Remove every path of nodes with degree at most 2 that ends in a leaf node."""
    edges = pairs.selectExpr(
        "*",
        f"struct(0 AS side, {left_col} AS id) AS a",
        f"struct(1 AS side, {right_col} AS id) AS b",
    )
    chain_nodes = materialize(
        _symmetrize_edges(edges).groupBy("a").count().filter("count <= 2")
    )
    chain_edges = edges.select("a", "b")
    for endpoint in ("a", "b"):
        chain_edges = lookup_join(
            chain_edges,
            chain_nodes.select(F.col("a").alias(endpoint)),
            [endpoint],
            "left_semi",
        )
    chains = chain_nodes.toDF("node", "links").join(
        connected_components(chain_edges), "node", "left"
    )
    chains = chains.withColumn("component", F.coalesce("component", "node"))
    dangling_components = chains.filter("links = 1").select("component")
    dangling_nodes = lookup_join(
        chains, dangling_components, ["component"], "left_semi"
    )
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges,
            dangling_nodes.select(F.col("node").alias(endpoint)),
            [endpoint],
            "left_anti",
        )
    return materialize(edges.select(*pairs.columns))


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add the weighted PageRank ``score`` to ``nodes``, after exactly ``iterations`` updates.

    ``nodes`` has the column ``node``; ``edges`` has ``source``, ``target`` and ``share``, the
    edge's fraction of the source's outgoing weight. Nodes without outgoing edges distribute their
    score uniformly across all nodes.

    Each update propagates scores along the edges and then adds a uniform teleport term to every
    node. The result is therefore a weighted sum of walks of length 0, 1, 2, ... that start with
    unit mass on every node. Walks need no global aggregate, so several steps run in one Spark job,
    and the weights are derived from the total mass at each step.
    """
    node_count = nodes.count()
    if node_count == 0:
        return nodes.withColumn("score", F.lit(0.0))
    transitions = edges.select(F.col("source").alias("node"), "target", "share")
    walk = nodes.select("node", F.lit(1.0).alias("mass"))
    walks, mass_totals = [walk.withColumn("steps", F.lit(0))], [float(node_count)]
    for batch_start in range(1, iterations + 1, _PAGE_RANK_CHECKPOINT_INTERVAL):
        steps = range(
            batch_start,
            min(batch_start + _PAGE_RANK_CHECKPOINT_INTERVAL, iterations + 1),
        )
        batch_walks = []
        for step in steps:
            walk = (
                lookup_join(transitions, walk, ["node"])
                .groupBy(F.col("target").alias("node"))
                .agg((F.sum(F.col("mass") * F.col("share")) * damping).alias("mass"))
            )
            batch_walks.append(walk.withColumn("steps", F.lit(step)))
        checkpoint, metrics = materialize_with_metrics(
            reduce(DataFrame.union, batch_walks),
            **{
                f"total_{step}": F.expr(f"sum(IF(steps = {step}, mass, 0))")
                for step in steps
            },
        )
        walks.append(checkpoint)
        mass_totals += [metrics[f"total_{step}"] or 0.0 for step in steps]
        walk = checkpoint.filter(F.col("steps") == steps[-1]).drop("steps")

    # teleport_terms[k] is the amount that update k adds to every node so the scores sum to 1.
    teleport_terms = [1 / node_count]
    for _ in range(iterations):
        propagated_mass = sum(
            term * total
            for term, total in zip(reversed(teleport_terms), mass_totals[1:])
        )
        teleport_terms.append((1 - propagated_mass) / node_count)
    score = F.sum(F.get(F.lit(teleport_terms[::-1]), "steps") * F.col("mass"))
    scores = reduce(DataFrame.union, walks).groupBy("node").agg(score.alias("score"))
    return nodes.join(scores, "node")
