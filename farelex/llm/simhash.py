"""Detect near-duplicate documents using SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` byte positions. The index
holds a posting list of fingerprints for each ``(position, byte)``. Pairs that share at least
``8 - d`` posting lists become candidates and have their exact distance verified.

A global index would have only 2,048 posting lists, making the pair counting quadratic. It is
therefore sharded by the values of some anchor bytes, with enough anchor choices that every similar
pair shares a shard. Anchor bytes count as matches; only the remaining bytes are indexed.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from farelex.llm.columns import PassthroughColumns, null_to_empty, cast_null_columns
from farelex.llm.components import merge_roots, with_components
from farelex.operators.checkpoints import checkpoint_as_table
from farelex.operators.frames import long_array
from farelex.operators.lookup import Lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
FINGERPRINT_BYTES = 8
TILE_ROWS = 256

_HASH_BATCH_SIZE = 1 << 15


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a non-null text.

    ASCII letters are lowercased and each shingle of ``shingle_words`` words is hashed with XXH64;
    a shorter text forms a single shingle. A bit is set if more than half of the hashes have it set.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, got {shingle_words}")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each ``(doc_id, text)`` row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest ID in the connected component. The search is exact.

    Null texts and texts without words get fingerprint zero and are matched normally. Long texts are
    hashed in full. Duplicate rows are preserved. Rows with a null ID are matched but never supply
    the component ID. Other columns are ignored, and empty input yields empty output.
    """
    components = _assign_components(
        _fingerprint_documents(docs, shingle_words), max_distance, tile_rows
    )
    return components.select("doc_id", col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with columns unchanged.

    The row with the smallest ID is kept, with null IDs sorted last. Ties are broken by row
    content.
    """
    docs = cast_null_columns(docs, doc_id="long")
    keys = ["doc_id", "text_hash"]
    fingerprints = _fingerprint_documents(docs, shingle_words)
    components = _assign_components(fingerprints, max_distance, TILE_ROWS)
    key_counts = (
        components.filter("NOT leads OR copies > 1").groupBy(*keys, "leads").count()
    )
    duplicate_lookup = Lookup(
        key_counts.filter("NOT leads OR count > 1"), keys, match_nulls=True
    )
    tied_keys = duplicate_lookup.table.filter("leads")

    passthrough = PassthroughColumns(docs)
    rows = docs.select(*passthrough.stowed, "doc_id", _text_hash())
    unique_docs = duplicate_lookup.attach(
        rows, "left_anti", skewed_like=fingerprints
    ).select(*passthrough.restored)
    if tied_keys.isEmpty():
        return unique_docs
    tied_rows = Lookup(tied_keys, keys, match_nulls=True).attach(
        rows, "left_semi", skewed_like=fingerprints
    )
    by_content = Window.partitionBy(*keys).orderBy(
        struct(*passthrough.names).cast("string")
    )
    deduplicated_ties = tied_rows.withColumn(
        "place", row_number().over(by_content)
    ).filter("place = 1")
    return unique_docs.union(deduplicated_ties.select(*passthrough.restored))


def link_similar_fingerprints(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return ``(node, neighbour)`` edges that transitively connect similar, distinct fingerprints.

    Shards with more than ``tile_rows`` fingerprints are split into tiles. Each tile pair is indexed
    separately, spreading a large near-duplicate cluster over many tasks with bounded memory.
    """
    masks = _anchor_masks(max_distance)
    shard = xxhash64("mask", col("node").bitwiseAND(col("mask")))
    entries = nodes.select("node", explode(long_array(masks)).alias("mask"))
    entries = entries.withColumn("shard", shard)
    shard_sizes = entries.groupBy("shard").count().filter(col("count") > 1)

    num_tiles = ceil(col("count") / tile_rows)
    tile = pmod(xxhash64("node"), num_tiles)
    other_tiles = array_remove(sequence(lit(0), num_tiles - 1), tile)
    tiled = entries.join(shard_sizes, "shard").repartition("shard", tile)
    replicated = tiled.withColumn("other", explode_outer(other_tiles))
    cell = xxhash64("shard", least(tile, "other"), greatest(tile, "other"))
    cells = replicated.select(cell.alias("cell"), "mask", "node")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell_ids, anchors, fingerprints in _iter_cell_aligned_chunks(
            batches, 2 * tile_rows
        ):
            left, right = _count_filter(
                cell_ids, anchors, fingerprints, FINGERPRINT_BYTES - max_distance
            )
            is_similar = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            roots = np.arange(len(fingerprints))
            merge_roots(roots, left[is_similar], right[is_similar])
            is_non_root = fingerprints[roots] != fingerprints
            yield pa.record_batch(
                {
                    "node": fingerprints[is_non_root],
                    "neighbour": fingerprints[roots][is_non_root],
                }
            )

    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell", "node")
    return sorted_cells.mapInArrow(find_edges, "node long, neighbour long")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _text_hash() -> Column:
    """Hash the text to distinguish rows that share an ID."""
    return xxhash64(null_to_empty("text")).alias("text_hash")


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ID, text hash and fingerprint (as ``node``)."""
    node = fingerprint(null_to_empty("text"), shingle_words).alias("node")
    return checkpoint_as_table(docs.select("doc_id", _text_hash(), node))


def _assign_components(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Add component IDs and flag representatives as ``leads``. Equal fingerprints share a node."""
    first_doc = F.min(struct(col("doc_id").isNull(), "doc_id", "text_hash"))
    nodes = checkpoint_as_table(
        fingerprints.groupBy("node").agg(
            first_doc["doc_id"].alias("first_id"),
            first_doc["text_hash"].alias("first_hash"),
            count("*").alias("copies"),
        )
    )
    components = with_components(
        nodes, link_similar_fingerprints(nodes, max_distance, tile_rows)
    )
    duplicate_lookup = Lookup(components.filter("copies > 1 OR head != node"), ["node"])
    is_representative = expr(
        "head IS NULL OR head = node AND doc_id <=> first_id AND text_hash = first_hash"
    )
    return duplicate_lookup.attach(fingerprints, "left").withColumns(
        {"component_id": coalesce("component_id", "doc_id"), "leads": is_representative}
    )


def _anchor_masks(max_distance: int) -> list[int]:
    """Return byte masks such that any similar pair matches on one mask and at least one more byte."""
    if not 0 <= max_distance <= 6:
        raise ValueError(f"max_distance must be from 0 to 6, got {max_distance}")
    if max_distance > 3:
        return [0xFF << 8 * position for position in range(max_distance + 1)]
    block_masks = [0xFFFF, 0xFFFF << 16, 0xFFFF << 32, -1 << 48]
    return [
        sum(subset)
        for subset in combinations(block_masks, len(block_masks) - max_distance)
    ]


def _iter_cell_aligned_chunks(
    batches: Iterator[pa.RecordBatch], chunk_rows: int
) -> Iterator[np.ndarray]:
    """Rechunk cell-sorted batches into arrays of about ``chunk_rows``, never splitting a cell."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        while buffer.shape[1] > chunk_rows and buffer[0, chunk_rows] != buffer[0, -1]:
            end = np.searchsorted(buffer[0], buffer[0, chunk_rows], "right")
            yield buffer[:, :end]
            buffer = buffer[:, end:]
    if buffer.size:
        yield buffer


def _count_filter(
    cell_ids: np.ndarray,
    anchors: np.ndarray,
    fingerprints: np.ndarray,
    min_shared_bytes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of rows in the same cell with at least ``min_shared_bytes`` equal bytes."""
    byte_values = fingerprints.view(np.uint8).reshape(-1, FINGERPRINT_BYTES)
    is_anchor = anchors.view(np.uint8).reshape(-1, FINGERPRINT_BYTES) != 0
    row, position = np.nonzero(~is_anchor)
    index_keys = (
        np.searchsorted(cell_ids, cell_ids)[row] * FINGERPRINT_BYTES + position
    ) << 8
    index_keys |= byte_values[row, position]
    order = np.argsort(index_keys, kind="stable")
    index_keys = index_keys[order]
    postings = row[order]

    offsets = np.arange(len(index_keys))
    num_following = np.searchsorted(index_keys, index_keys, "right") - offsets - 1
    first = np.repeat(offsets, num_following)
    second = (
        first
        + 1
        + np.arange(len(first))
        - np.repeat(np.cumsum(num_following) - num_following, num_following)
    )
    pairs, match_counts = np.unique(
        postings[first] * len(fingerprints) + postings[second], return_counts=True
    )
    left, right = np.divmod(pairs, len(fingerprints))
    is_candidate = match_counts + is_anchor.sum(axis=1)[left] >= min_shared_bytes
    return left[is_candidate], right[is_candidate]
