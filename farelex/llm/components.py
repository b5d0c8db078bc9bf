"""Group near-duplicate fingerprints or vectors into connected components.

The number of edges can be quadratic in a component's size, so tasks never emit the raw edges.
Each task emits a forest that connects the same nodes, with at most one edge per node.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from farelex.operators.checkpoints import checkpoint
from farelex.operators.graphs import connected_components
from farelex.operators.lookup import Lookup


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply union-find in place, so ``roots`` maps each node to its component's smallest node."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = left[roots_differ]
        right = right[roots_differ]
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots[:] = next_roots


def with_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Assign each ``node`` to a connected component, given ``(node, neighbour)`` edges.

    A node represents exact duplicate rows whose smallest id is ``first_id``. Adds ``component_id``,
    the smallest id in the component, and ``head``, the node with that id. ``component_id`` is null
    only if every id in the component is null.
    """
    forest_df = connected_components(edges_df)
    roots_df = forest_df.select(col("root").alias("node"), "root").distinct()
    members_df = checkpoint(
        forest_df.unionByName(roots_df).join(
            nodes_df.select("node", "first_id"), "node"
        )
    )
    min_member = F.min(struct(col("first_id").isNull(), "first_id", "node"))
    heads_df = members_df.groupBy("root").agg(
        min_member["first_id"].alias("component_id"), min_member["node"].alias("head")
    )
    components_df = (
        Lookup(heads_df, ["root"])
        .attach(members_df)
        .select("node", "component_id", "head")
    )
    return nodes_df.join(components_df, "node", "left").withColumns(
        {
            "component_id": coalesce("component_id", "first_id"),
            "head": coalesce("head", "node"),
        }
    )
