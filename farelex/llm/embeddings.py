"""Find near-duplicate embeddings with an exact, tiled cosine similarity search.

Vectors are L2-normalized, rotated onto their principal axes (PCA) and sorted by the first
coordinate. Dot products between two tiles are accumulated a few dimensions at a time. The remaining
dimensions contribute at most the product of their norms (Cauchy-Schwarz), so a vector is pruned
once no candidate can reach the threshold, and the comparison exits early when no vectors remain.
Tile pairs that are too far apart on the first axis are skipped. Without a dominant direction, that
skipping is ineffective and the number of tile pairs grows quadratically with the input size.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    mode,
    sequence,
    size,
    when,
    xxhash64,
)

from farelex.llm.columns import get_shuffle_partitions, cast_null_columns
from farelex.llm.components import merge_roots, with_components
from farelex.operators.checkpoints import checkpoint
from farelex.operators.lookup import Lookup
from farelex.operators.ranking import add_rank

COSINE_THRESHOLD = 0.95
BLOCK_VALUES = 1 << 21
TILE_ROWS = 512
AXES_PER_STEP = 16
MAX_STEPS = 8

# Cosine tolerance for the distance bound, so rounding errors in the rotation never drop a match.
_EPSILON = 1e-9


def find_near_duplicate_vectors(
    df: DataFrame, threshold: float = COSINE_THRESHOLD, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per ``(vec_id, embedding)``.

    Two rows match if and only if their cosine similarity is at least ``threshold``. ``n_links``
    counts a row's direct matches, ``component_id`` is the smallest id in its connected component,
    and ``kept`` is true for rows with that id. Each task holds two blocks of at most
    ``block_values`` values.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, match nothing.
    Vectors of different lengths never match. Duplicate rows are all returned and match each other.
    A row with a null id is matched as usual, but never supplies a component id and has ``kept``
    set to false. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    df = cast_null_columns(df, embedding="array<float>")
    vector = col("embedding")
    hash_keys = {
        "key_high": xxhash64(vector),
        "key_low": xxhash64(size(vector), vector),
    }
    hashed_df = df.select("vec_id", vector).withColumns(
        {name: when(_is_valid_vector(vector), key) for name, key in hash_keys.items()}
    )
    distinct_df = checkpoint(
        hashed_df.filter(col("key_high").isNotNull())
        .groupBy(*hash_keys, "embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("length", size(vector))
    )
    axes = df.sparkSession.sparkContext.broadcast(compute_principal_axes(distinct_df))
    nodes_df = _assign_blocks(distinct_df, axes, block_values, ties=list(hash_keys))
    edges_df = checkpoint(_compare_blocks(nodes_df, axes, threshold))

    match_counts_df = edges_df.groupBy("node").agg(F.sum("partners").alias("partners"))
    n_links = coalesce("partners", lit(0)) + col("copies") - 1
    components_df = with_components(nodes_df, edges_df).join(
        match_counts_df, "node", "left"
    )
    matched_df = components_df.select(
        *hash_keys, n_links.alias("n_links"), "component_id"
    ).filter("n_links > 0")
    component_id = coalesce("component_id", "vec_id")
    return (
        Lookup(matched_df, list(hash_keys))
        .attach(hashed_df, "left")
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
        )
    )


def compute_principal_axes(df: DataFrame) -> np.ndarray:
    """Return the principal axes, as columns, of the normalized vectors of the most common length.

    The axes only speed up pruning. Vectors of other lengths are not rotated.
    """
    n_dims, n_rows = df.agg(mode(size("embedding"), True), count("*")).first()
    if n_rows <= (n_dims or 0):
        return np.empty((0, 0))

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_dims + 1, n_dims + 1))
        for batch in filter(len, batches):
            augmented = np.column_stack(
                [
                    _l2_normalize(_to_scaled_matrix(batch["embedding"])),
                    np.ones(len(batch)),
                ]
            )
            sums += augmented.T @ augmented
        yield pa.record_batch({"axis": np.arange(len(sums)), "sums": list(sums)})

    def merge_moments(partials: pa.Table) -> pa.Table:
        rows = (
            partials["sums"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(partials), -1)
        )
        return pa.table({"axis": partials["axis"][:1], "sums": [rows.sum(axis=0)]})

    schema = "axis long, sums array<double>"
    modal_length_df = df.filter(size("embedding") == n_dims).select("embedding")
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    partials_df = modal_length_df.coalesce(n_partitions).mapInArrow(
        compute_moments, schema
    )
    totals = (
        partials_df.groupBy("axis")
        .applyInArrow(merge_moments, schema)
        .toArrow()
        .sort_by("axis")
    )
    sums = np.stack(totals["sums"].to_numpy())
    scatter = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / sums[-1, -1]
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1].copy()


class Tile:
    """A batch of vectors, with their rotated coordinates and residual norms for each pruning step.

    The steps only compute upper bounds on cosine similarity, so they use single precision. Pairs
    that pass every step are verified in double precision on the unrotated vectors.
    """

    def __init__(self, start: int, vectors: np.ndarray, axes: np.ndarray):
        self.start, self.given = start, vectors
        self.norms = np.linalg.norm(vectors, axis=1)
        rotated = _project_onto_axes(vectors, axes)
        self.low = rotated[:, 0].min()
        self.high = rotated[:, 0].max()
        n_dims = rotated.shape[1]
        step_size = max(AXES_PER_STEP, math.ceil(n_dims / MAX_STEPS))
        self.steps = [
            np.column_stack(
                [
                    rotated[:, end - step_size : end],
                    np.linalg.norm(rotated[:, end:], axis=1),
                ]
            ).astype(np.float32)
            for end in range(step_size, n_dims + step_size, step_size)
        ]
        # Each bound incurs one rounding error per axis and a few per step, each below float32 eps.
        self.slack = (n_dims + 8 * len(self.steps)) * float(np.finfo(np.float32).eps)

    def links(self, other: "Tile", threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices of pairs from this tile and ``other`` with cosine >= ``threshold``."""
        left_idx = np.arange(len(self.given))
        right_idx = np.arange(len(other.given))
        partial_dots = None
        for left_step, right_step in zip(self.steps, other.steps):
            left = left_step[left_idx]
            right = right_step[right_idx]
            bounds = (
                left @ right.T
                if partial_dots is None
                else partial_dots + left @ right.T
            )
            is_candidate = bounds >= threshold - self.slack
            rows = is_candidate.any(axis=1)
            columns = is_candidate.any(axis=0)
            left_idx = left_idx[rows]
            right_idx = right_idx[columns]
            if not len(left_idx):
                return left_idx, right_idx
            partial_dots = bounds[rows][:, columns] - np.outer(
                left[rows, -1], right[columns, -1]
            )
        norms = np.outer(self.norms[left_idx], other.norms[right_idx])
        rows, columns = np.nonzero(
            self.given[left_idx] @ other.given[right_idx].T / norms >= threshold
        )
        return self.start + left_idx[rows], other.start + right_idx[columns]


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return all_finite & exists(vector, lambda value: value != 0)


def _cosine_to_distance(threshold: float) -> float:
    """Convert a cosine threshold to the maximum Euclidean distance between unit vectors."""
    return math.sqrt(2 * (1 - threshold + _EPSILON))


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two so no square overflows."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(
        values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1], out=values
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _project_onto_axes(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return (
        _l2_normalize(vectors) @ axes
        if vectors.shape[1] == len(axes)
        else _l2_normalize(vectors)
    )


def _assign_blocks(
    df: DataFrame, axes: Broadcast, block_values: int, ties: list[str]
) -> DataFrame:
    """Rank the vectors along the first axis as ``node`` and split them into contiguous blocks."""

    @arrow_udf("double")
    def project_first_axis(embeddings: pa.Array) -> pa.Array:
        lengths = embeddings.value_lengths().to_numpy()
        coords = np.empty(len(embeddings))
        for length in np.unique(lengths):
            mask = lengths == length
            coords[mask] = _project_onto_axes(
                _to_scaled_matrix(embeddings.filter(mask)), axes.value[:, :1]
            )[:, 0]
        return pa.array(coords)

    # Size blocks so that small inputs still yield about one block pair per shuffle partition.
    target_rows = math.ceil(df.count() / math.sqrt(2 * get_shuffle_partitions(df)))
    block_rows = least(
        ceil(block_values / col("length")), lit(max(target_rows, TILE_ROWS))
    )
    ranked_df = add_rank(
        df.withColumn("lead", project_first_axis("embedding")),
        ["length", "lead", *ties],
    )
    nodes_df = ranked_df.withColumnRenamed("rank", "node")
    return nodes_df.withColumn("block", floor((col("node") - 1) / block_rows))


def _find_candidate_block_ranges(nodes_df: DataFrame, radius: float) -> DataFrame:
    """Return, for each block, the first and last block that may contain matching vectors."""
    bounds_df = nodes_df.groupBy("length", "block").agg(F.min("lead"), F.max("lead"))
    blocks = sorted(map(tuple, bounds_df.collect()))
    lower_bounds = [(length, low) for length, _, low, _ in blocks]
    upper_bounds = [(length, high) for length, _, _, high in blocks]
    first_idx = [
        bisect_left(upper_bounds, (length, low - radius))
        for length, low in lower_bounds
    ]
    last_idx = [
        bisect_right(lower_bounds, (length, high + radius)) - 1
        for length, high in upper_bounds
    ]
    lengths, ids = (np.array([block[i] for block in blocks], np.int64) for i in (0, 1))
    ranges = {
        "length": lengths,
        "block": ids,
        "first": ids[first_idx],
        "last": ids[last_idx],
    }
    return nodes_df.sparkSession.createDataFrame(pa.table(ranges))


def _compare_blocks(
    nodes_df: DataFrame, axes: Broadcast, threshold: float
) -> DataFrame:
    """Compare candidate block pairs, returning one row per block pair and matched ``node``.

    Within that pair, ``partners`` is the node's match count and ``neighbour`` is its root node.
    """
    radius = _cosine_to_distance(threshold)

    def compare_pair(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        ids = table["node"].to_numpy()
        copies = table["copies"].to_numpy()
        vectors = _to_scaled_matrix(table["embedding"].combine_chunks())
        split_idx = int(np.searchsorted(table["block"].to_numpy(), key[-1].as_py()))
        lower_tiles, upper_tiles = (
            [
                Tile(
                    start,
                    vectors[start : min(start + TILE_ROWS, block_end)],
                    axes.value,
                )
                for start in range(block_start, block_end, TILE_ROWS)
            ]
            for block_start, block_end in ((0, split_idx), (split_idx, len(ids)))
        )
        roots = np.arange(len(ids))
        match_counts = np.zeros(len(ids), np.int64)
        for tile in lower_tiles or upper_tiles:
            for other in upper_tiles:
                if other.start >= tile.start and other.low - tile.high <= radius:
                    left, right = tile.links(other, threshold)
                    left, right = left[left < right], right[left < right]
                    np.add.at(match_counts, left, copies[right])
                    np.add.at(match_counts, right, copies[left])
                    merge_roots(roots, left, right)
        edges = pa.table(
            {"node": ids, "neighbour": ids[roots], "partners": match_counts}
        )
        return edges.filter(match_counts > 0)

    range_lookup = Lookup(
        _find_candidate_block_ranges(nodes_df, radius), ["length", "block"]
    )
    exploded_df = range_lookup.attach(nodes_df).withColumn(
        "other", explode(sequence("first", "last"))
    )
    pairs_df = exploded_df.select(
        "length",
        least("block", "other").alias("lower"),
        greatest("block", "other").alias("upper"),
        "block",
        "node",
        "copies",
        "embedding",
    )
    schema = "node long, neighbour long, partners long"
    return pairs_df.groupBy("length", "lower", "upper").applyInArrow(
        compare_pair, schema
    )
