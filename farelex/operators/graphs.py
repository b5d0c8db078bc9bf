"""Iterative graph algorithms on edge list DataFrames."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from farelex.operators.checkpoints import checkpoint, checkpoint_as_table
from farelex.operators.lookup import JoinSide

STEPS_PER_CHECKPOINT = 5


def propagate(
    edges: DataFrame,
    state: DataFrame,
    update_exprs: Mapping[str, Column],
    num_steps: int,
) -> DataFrame:
    """Update every node from its neighbours in ``num_steps`` rounds of synchronous message passing.

    ``edges`` must be checkpointed and have ``node`` and ``neighbour`` columns. ``state`` has
    ``node`` and the initial values. Each aggregate in ``update_exprs`` runs over a node's edges
    joined to the neighbours' previous values, which are null for a neighbour with no state.

    Edges are shuffled once between checkpoints, with high-degree nodes salted. The state is never
    broadcast, because that would collect all of it to the driver at every step.
    """
    join_side = JoinSide(edges, ["neighbour"], broadcast=False)
    aggregates = [aggregate.alias(name) for name, aggregate in update_exprs.items()]
    for step in range(1, num_steps + 1):
        messages = join_side.join(
            state.withColumnRenamed("node", "neighbour"), "left", hashed=True
        )
        state = messages.groupBy("node").agg(*aggregates)
        if step % STEPS_PER_CHECKPOINT == 0 and step < num_steps:
            state = checkpoint(state)
    return state


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in the undirected edges ``(node, neighbour)`` to the ``root`` of its component.

    The root is the component's smallest node and has no row of its own. This alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), so the number of iterations grows logarithmically with path length.
    """
    directed_edges = edges.filter(col("node") != col("neighbour")).select(
        greatest("node", "neighbour").alias("node"),
        least("node", "neighbour").alias("root"),
    )
    forest = checkpoint_as_table(directed_edges.distinct())
    while not _has_converged(forest):
        forest = checkpoint_as_table(_small_star_step(_large_star_step(forest)))
    return forest


def _get_min_roots(forest: DataFrame) -> DataFrame:
    return forest.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star_step(forest: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest root of its current root, if there is one."""
    next_roots = _get_min_roots(forest).withColumnRenamed("node", "root")
    joined = forest.join(next_roots, "root", "left")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star_step(forest: DataFrame) -> DataFrame:
    """Connect each node and its other roots to the node's smallest root."""
    child = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    joined = forest.join(_get_min_roots(forest), "node")
    return joined.select(child.alias("node"), col("smallest").alias("root")).distinct()


def _has_converged(forest: DataFrame) -> bool:
    """Check that no node has multiple roots and no root has a root of its own."""
    endpoints = forest.unpivot([], ["node", "root"], "role", "member")
    degrees = endpoints.groupBy("member").agg(
        count_if(col("role") == "node").alias("as_node"), count("*").alias("in_all")
    )
    return degrees.filter((col("as_node") > 0) & (col("in_all") > 1)).isEmpty()
