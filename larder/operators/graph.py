"""Connected components and PageRank for an undirected graph, given as one row (a, b) per edge.

Both iterate with joins and aggregations only, so a node incident to a third of all edges is
partially aggregated before each shuffle like any other hot key. Each iteration is checkpointed to
shared storage, replacing the previous checkpoint.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import join_dimension
from larder.workspace import IterationCheckpointer, materialize

DAMPING = 0.85
RANK_TOLERANCE = 0.0005
# A dense graph converges within this many iterations, faster than it would with momentum.
UNACCELERATED_ITERATIONS = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, identified by the component's minimum node id.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which flatten a path
    in a number of iterations logarithmic in its length.
    """
    checkpointer = IterationCheckpointer()
    oriented_edges = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    current_edges = checkpointer.advance(
        oriented_edges.filter(F.col("a") != F.col("b")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = checkpointer.advance(_small_star(_large_star(current_edges)))
    members = current_edges.toDF("node", "component")
    roots = current_edges.select(
        F.col("b").alias("node"), F.col("b").alias("component")
    ).distinct()
    return members.unionByName(roots)


def describe_components(edges: DataFrame) -> DataFrame:
    """Return each node's `degree` and component, with the component's node and edge counts."""
    edges = materialize(edges.select("a", "b"))
    degrees = (
        _symmetrize_edges(edges)
        .groupBy(F.col("a").alias("node"))
        .agg(F.count("*").alias("degree"))
    )
    nodes = connected_components(edges).join(degrees, "node")
    sizes = nodes.groupBy("component").agg(
        F.count("*").alias("nodes"), (F.sum("degree") / 2).cast("long").alias("edges")
    )
    return join_dimension(nodes, sizes, "component").select(
        "node", "component", "nodes", "edges", "degree"
    )


def weighted_pagerank(
    edges: DataFrame, damping: float = DAMPING, tolerance: float = RANK_TOLERANCE
) -> DataFrame:
    """Compute each node's `degree`, `strength` (summed `weight`) and weighted PageRank `rank`.

    Each iteration propagates the current estimate (`guess`) along the edges. If convergence is
    slow, later iterations add momentum (second-order Richardson iteration), which needs a third as
    many iterations in the worst case.

    The convergence criterion guarantees the relative `tolerance`. Let c be the minimum rank per
    unit of strength. If an iteration changes no rank by more than
    t * (1 - damping) * (1 / n + c * strength), the first term sums to at most t times the true rank
    over all later iterations, and the second to at most t times the current rank, because the
    strength vector is invariant under the transition matrix.
    """
    directed_edges = _symmetrize_edges(materialize(edges.select("a", "b", "weight")))
    node_aggs = [F.count("*").alias("degree"), F.sum("weight").alias("strength")]
    nodes = materialize(directed_edges.groupBy("a").agg(*node_aggs))
    node_count, total_strength = nodes.agg(F.count("*"), F.sum("strength")).first()
    if node_count == 0:
        return nodes.withColumnRenamed("a", "node").withColumn("rank", F.lit(0.0))

    rank, estimate, previous, strength = map(
        F.col, ("rank", "guess", "earlier_guess", "strength")
    )
    teleport = (1 - damping) / node_count
    min_rank_ratio = damping / total_strength
    initial_estimate = teleport + min_rank_ratio * strength
    estimates = nodes.withColumns(
        {"guess": initial_estimate, "earlier_guess": initial_estimate}
    )
    checkpointer = IterationCheckpointer()
    for iteration in itertools.count(1):
        new_ranks = (
            join_dimension(
                directed_edges,
                estimates.select("a", (estimate / strength).alias("share")),
                "a",
                how="left",
            )
            .groupBy(F.col("b").alias("a"))
            .agg(
                (teleport + damping * F.sum(F.col("share") * F.col("weight"))).alias(
                    "rank"
                )
            )
        )
        ranks = checkpointer.advance(estimates.join(new_ranks, "a"))
        max_residual = (
            tolerance / 2 * (teleport + (1 - damping) * min_rank_ratio * strength)
        )
        within_tolerance = F.bool_and(F.abs(rank - estimate) <= max_residual)
        min_rank_ratio, converged = ranks.agg(
            F.min(rank / strength), within_tolerance
        ).first()
        if converged:
            return ranks.select(F.col("a").alias("node"), "degree", "strength", "rank")
        step_size = (
            1
            if iteration < UNACCELERATED_ITERATIONS
            else 2 / (1 + math.sqrt(1 - damping**2))
        )
        updates = {
            "guess": previous + step_size * (rank - previous),
            "earlier_guess": estimate,
        }
        estimates = ranks.withColumns(updates).drop("rank")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    attribute_columns = edges.drop("a", "b").columns
    return edges.select(
        F.inline(F.array(F.struct("a", "b"), reversed_edge)), *attribute_columns
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    adjacency = _symmetrize_edges(edges)
    min_nodes = adjacency.groupBy("a").agg(F.min(F.least("a", "b")).alias("lowest"))
    larger_neighbors = join_dimension(
        adjacency.filter(F.col("b") > F.col("a")), min_nodes, "a"
    )
    return larger_neighbors.select("b", "lowest").toDF("a", "b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_nodes = edges.groupBy("a").agg(F.min("b").alias("lowest"))
    new_edges = join_dimension(edges, min_nodes, "a").select(
        F.explode(F.array("a", "b")), "lowest"
    )
    return new_edges.toDF("a", "b").filter(F.col("a") != F.col("b")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("a")
        .agg(F.count("*").alias("degree"), F.min("b").alias("b"))
    )
    return nodes.filter((F.col("b") < F.col("a")) & (F.col("degree") > 1)).isEmpty()
