"""Assign documents to shards balanced by bytes, tokens and rows, keeping groups together.

Uses vector bin packing with the dot-product heuristic from Panigrahy et al., "Heuristics for Vector
Bin Packing" (2011): largest first, each group goes to the shard whose residual capacity has the
highest dot product with the group's demand. The few heavy groups are assigned first. The rest are
hash-partitioned into lanes, which fill their shares of the residual capacity in parallel.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from farelex.llm.columns import PassthroughColumns, null_to_empty, word_count
from farelex.operators.checkpoints import checkpoint, checkpoint_as_table
from farelex.operators.frames import with_global_aggregate
from farelex.operators.lookup import Lookup
from farelex.operators.ranking import add_rank

DIMENSIONS = ("bytes", "tokens", "rows")
GROUPS_PER_LANE = 20_000

# Heavy groups exceed this fraction of the corpus in some dimension, so there are under 3 * 4096.
HEAVY_GROUP_FRACTION = 1 / 4096


def stored_size(text: Column) -> Column:
    """Return a text's size in a shard, in bytes: its UTF-8 length plus a separator."""
    return octet_length(text).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group: Column | None = None,
    tokens: Column | None = None,
    lane_groups: int = GROUPS_PER_LANE,
) -> DataFrame:
    """Add a ``shard`` and a consecutive per-shard ``slot``, both zero-based, to ``(doc_id, text)``.

    Rows with the same ``group`` (default: the text) share a shard. A group is split into individual
    rows only if it exceeds a shard's capacity in some dimension. ``tokens`` defaults to the word
    count. Bytes take priority: a group overflows a shard only if it fits in none.

    Null text is treated as empty, and text is never truncated. Slots are ordered by ID, nulls last.
    Duplicate rows each get a slot, and empty input yields empty output. Other columns pass through
    unless overwritten by a result column of the same name.
    """
    if num_shards < 1:
        raise ValueError(f"shards must be at least 1, got {num_shards}")
    text = null_to_empty("text")
    passthrough = PassthroughColumns(docs, ("shard", "slot"))
    packing_columns = {
        "row": monotonically_increasing_id(),
        "doc_id": col("doc_id"),
        "group": xxhash64(text if group is None else group),
        "bytes": stored_size(text),
        "tokens": (
            word_count(text)
            if tokens is None
            else coalesce(tokens.cast("long"), lit(0))
        ),
        "rows": lit(1),
    }
    aliased_columns = [value.alias(name) for name, value in packing_columns.items()]
    # Materialize to keep the row IDs stable, since nothing else distinguishes duplicate rows.
    indexed_docs = checkpoint_as_table(
        docs.select(*passthrough.stowed, *aliased_columns)
    )
    rows = indexed_docs.select(*packing_columns)
    totals = np.array(
        [total or 1 for total in rows.agg(*_sum_dimensions()).first()], float
    )

    rows = _split_oversized_groups(rows, np.ceil(totals / num_shards))
    groups = checkpoint(rows.groupBy("group").agg(*_sum_dimensions()))
    assigned = Lookup(
        _assign_groups_to_shards(groups, totals, num_shards, lane_groups), ["group"]
    ).attach(rows)
    sort_keys = ["shard", asc_nulls_last("doc_id"), "group", "row"]
    ranked = add_rank(assigned.select("shard", "doc_id", "group", "row"), sort_keys)
    slots = with_global_aggregate(
        ranked, "first", F.min("rank"), within=["shard"]
    ).select("row", "shard", (col("rank") - col("first")).alias("slot"))
    return indexed_docs.join(slots, "row").select(
        *passthrough.restored, "shard", "slot"
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write Parquet files to a new directory, partitioned by shard and sorted by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def assign_best_fit(demands: np.ndarray, residual_capacity: np.ndarray) -> np.ndarray:
    """Return a shard per demand row, updating ``residual_capacity`` (one row per shard) in place.

    Candidates are the shards with enough free bytes or, failing that, those with the most.
    """
    assignments = np.empty(len(demands), np.int32)
    for index in _placement_order(demands):
        demand = demands[index]
        free_bytes = residual_capacity[:, 0]
        is_candidate = free_bytes >= min(demand[0], free_bytes.max())
        assignments[index] = shard = np.where(
            is_candidate, residual_capacity @ demand, -np.inf
        ).argmax()
        residual_capacity[shard] -= demand
    return assignments


def _placement_order(demands: np.ndarray) -> np.ndarray:
    """Order groups largest first within each dominant dimension, interleaving the dimensions.

    Sorting by size alone would leave only short texts at the end, and those cannot make up the
    byte deficit of a shard that already has too many rows.
    """
    by_size = np.argsort(-demands.sum(axis=1), kind="stable")
    dominant_dimension = demands[by_size].argmax(axis=1)
    relative_rank = np.empty(len(demands))
    for dimension in range(len(DIMENSIONS)):
        mask = dominant_dimension == dimension
        relative_rank[mask] = np.linspace(0, 1, mask.sum())
    return by_size[np.argsort(relative_rank, kind="stable")]


def _sum_dimensions() -> list[Column]:
    return [F.sum(name).alias(name) for name in DIMENSIONS]


def _exceeds_limits(limits: Sequence[float]) -> Column:
    return greatest(
        *(col(name) > float(limit) for name, limit in zip(DIMENSIONS, limits))
    )


def _split_oversized_groups(rows: DataFrame, capacity: np.ndarray) -> DataFrame:
    """Split oversized groups into single-row groups. Fewer than three per shard can be oversized."""
    oversized = (
        rows.groupBy("group")
        .agg(*_sum_dimensions())
        .filter(_exceeds_limits(capacity) & (col("rows") > 1))
    )
    oversized_flags = broadcast(oversized.select("group", lit(True).alias("oversized")))
    group_key = when(col("oversized"), xxhash64("group", "row")).otherwise(col("group"))
    return rows.join(oversized_flags, "group", "left").withColumn("group", group_key)


def _assign_groups_to_shards(
    groups: DataFrame, totals: np.ndarray, num_shards: int, lane_groups: int
) -> DataFrame:
    """Return ``(group, shard)``. Every dimension is normalized so that a shard has capacity 1."""

    def compute_demands(table: pa.Table) -> np.ndarray:
        return (
            np.column_stack([table[name].to_numpy() for name in DIMENSIONS])
            * num_shards
            / totals
        )

    is_heavy = _exceeds_limits(totals * HEAVY_GROUP_FRACTION)
    heavy = groups.filter(is_heavy).toArrow().sort_by("group")
    capacity = np.ones((num_shards, len(DIMENSIONS)))
    heavy_assignments = pa.table(
        {
            "group": heavy["group"],
            "shard": assign_best_fit(compute_demands(heavy), capacity),
        }
    )
    residual_capacity = np.maximum(capacity, np.finfo(float).eps)
    capacity_shares = residual_capacity / residual_capacity.sum(axis=0)

    def pack_lane(key: tuple[pa.Scalar, ...], lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("group")
        demands = compute_demands(lane)
        # Use a different tie-breaking order per lane so that small imbalances do not accumulate.
        shard_order = (
            np.random.default_rng(key[0].as_py())
            .permutation(num_shards)
            .astype(np.int32)
        )
        assignments = assign_best_fit(
            demands, capacity_shares[shard_order] * demands.sum(axis=0)
        )
        return pa.table({"group": lane["group"], "shard": shard_order[assignments]})

    num_lanes = max(1, math.ceil(groups.count() / max(lane_groups, 50 * num_shards)))
    light = groups.filter(~is_heavy).withColumn("lane", pmod("group", lit(num_lanes)))
    light_assignments = light.groupBy("lane").applyInArrow(
        pack_lane, "group long, shard int"
    )
    return light_assignments.union(
        groups.sparkSession.createDataFrame(heavy_assignments)
    )
