"""Pack documents into training sequences of roughly equal compute cost.

With attention restricted to each document, a piece of ``n`` tokens costs ``a n + b n^2``. Pieces
are assigned longest first to the lowest-cost sequence with enough free space. This greedy algorithm
is sequential, so the corpus is split into partitions (pools) of bounded size, packed in parallel.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    floor,
    greatest,
    inline,
    input_file_block_start,
    input_file_name,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    substring,
    xxhash64,
)

from farelex.llm.columns import null_to_empty, hash_to_unit_interval
from farelex.llm.encoding import (
    ID_BYTES,
    Encoder,
    serialize_token_ids,
    make_encoder_provider,
)
from farelex.llm.records import map_records, chunk_records
from farelex.operators.frames import global_aggregate
from farelex.operators.lookup import Lookup
from farelex.operators.ranking import add_rank_and_cumulative_share

POOL_BYTES = 32 << 20

# A pool that exceeds these limits is packed in chunks.
_MAX_CHUNK_DOCS = 200_000
_MAX_CHUNK_ID_BYTES = 64 << 20

# Splitting a text into words uses over ten times its size in memory.
_ENCODE_BATCH_BYTES = 1 << 20

_SEQUENCE_SCHEMA = """sequence_id long, token_ids binary, n_tokens long, cost double, pieces array<struct<
    doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""


@dataclass(frozen=True)
class SequenceFormat:
    """Sequence length, special token ids, and the model hidden size used to estimate cost."""

    capacity: int = 2048
    end_id: int = 1
    pad_id: int = 0
    hidden_size: int = 2048

    def __post_init__(self):
        if self.capacity < 1 or self.hidden_size < 1:
            raise ValueError("capacity and hidden_size must be at least 1")

    def cost(self, n_tokens: int) -> float:
        """Return FLOPs per layer (``24 h^2 n + 4 h n^2``, hidden size ``h``) in units of ``24 h^2``."""
        return n_tokens + n_tokens * n_tokens / (6 * self.hidden_size)

    def padding(self, n_tokens: int) -> bytes:
        """Return padding up to ``capacity``. Power-of-two lengths can be batched and get none."""
        return serialize_token_ids([self.pad_id]) * (
            0 if n_tokens.bit_count() == 1 else self.capacity - n_tokens
        )


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    document: int
    start: int
    length: int


def bin_pack_documents(
    lengths: Sequence[int], seq_format: SequenceFormat
) -> list[list[Piece]]:
    """Pack documents of the given lengths into the minimum number of sequences.

    A piece that fits nowhere is split: it fills the sequence with the most free space, and the
    remainder is requeued.
    """
    sequences = [[] for _ in range(math.ceil(sum(lengths) / seq_format.capacity))]
    pending = [
        (-length, doc_idx, 0) for doc_idx, length in enumerate(lengths) if length
    ]
    heapq.heapify(pending)
    # Piece lengths never increase, so a sequence that fits one piece also fits any later one.
    space_heap = [
        (-seq_format.capacity, 0.0, seq_idx) for seq_idx in range(len(sequences))
    ]
    cost_heap = []
    while pending:
        neg_length, doc_idx, start = heapq.heappop(pending)
        length = -neg_length
        while space_heap and (-space_heap[0][0] >= length or not cost_heap):
            neg_free_space, cost, seq_idx = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (cost, seq_idx, -neg_free_space))
        cost, seq_idx, free_space = heapq.heappop(cost_heap)
        n_packed = min(length, free_space)
        sequences[seq_idx].append(Piece(doc_idx, start, n_packed))
        if n_packed < free_space:
            heapq.heappush(
                space_heap,
                (n_packed - free_space, cost + seq_format.cost(n_packed), seq_idx),
            )
        if n_packed < length:
            heapq.heappush(pending, (n_packed - length, doc_idx, start + n_packed))
    return sequences


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    seq_format: SequenceFormat = SequenceFormat(),
    progress: Column | None = None,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize ``(doc_id, text)``, append the end token to each document, and pack into sequences.

    Returns one row per sequence: ``sequence_id``, ``token_ids`` (padded, little-endian uint32),
    ``n_tokens``, ``cost`` and ``pieces``. Each piece has its ``doc_id``, its ``start`` and
    ``length`` within the document's ``doc_tokens``, and its ``offset`` in the sequence. Each pool
    holds about ``pool_bytes`` of text and leaves less than one sequence of capacity unused.

    Documents are assigned to pools by hash. To preserve a curriculum, pass each document's
    ``progress`` from 0 to 1: pools are then range-partitioned on it, and sequence ids increase
    across pools but are not consecutive.

    A null or empty text yields only the end token. Long texts are split but never truncated.
    Duplicate rows are each packed, and null ids stay null. Ties are broken by id and text. Other
    columns are ignored, and empty input returns empty output.
    """
    text = null_to_empty("text")
    hash_fraction = hash_to_unit_interval(xxhash64("doc_id", text))
    rows = docs.select(
        col("doc_id").cast("long"),
        text.cast("binary").alias("text"),
        (
            hash_fraction if progress is None else coalesce(progress, hash_fraction)
        ).alias("progress"),
    )
    total_bytes = rows.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    n_pools = math.ceil(total_bytes / pool_bytes)
    pool_id = greatest(
        lit(0), least(floor(col("progress") * n_pools), lit(n_pools - 1))
    )
    get_encoder = make_encoder_provider(docs.sparkSession, tokenizer_path)

    def pack_partition(records: Iterator[dict]) -> Iterator[dict]:
        encoded = _encode_documents(
            records, get_encoder(), serialize_token_ids([seq_format.end_id])
        )
        chunks = chunk_records(encoded, _MAX_CHUNK_DOCS, _MAX_CHUNK_ID_BYTES)
        sequences = (
            sequence
            for chunk in chunks
            for sequence in _build_sequences(chunk, seq_format)
        )
        for sequence_id, sequence in enumerate(
            sequences, TaskContext.get().partitionId() << 32
        ):
            yield {"sequence_id": sequence_id, **sequence}

    partitioned = rows.repartitionById(n_pools, pool_id.cast("int"))
    ordered = partitioned.sortWithinPartitions("progress", "doc_id", "text")
    return map_records(ordered, pack_partition, _SEQUENCE_SCHEMA)


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with the piece's ``token_ids`` and their CRC-32."""
    pieces = sequences.select("sequence_id", "token_ids", inline("pieces"))
    ids = substring("token_ids", col("offset") * ID_BYTES + 1, col("length") * ID_BYTES)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        ids.alias("token_ids"),
    )


def with_stored_progress(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``progress``, the fraction of rows stored before each row.

    Files are ordered by name, which recovers the order of a table that was written sorted. Rows
    not read from a file are ordered by partition.
    """
    split_cols = {
        "file": input_file_name(),
        "block": input_file_block_start(),
        "part": spark_partition_id(),
    }
    rows = docs.select("doc_id", "text").withColumns(split_cols)
    rows = rows.withColumn("row", monotonically_increasing_id())
    split_sizes = rows.groupBy(*split_cols).agg(
        count("*").alias("rows"), F.max("row").alias("last_row")
    )
    splits = Lookup(
        add_rank_and_cumulative_share(split_sizes, list(split_cols), "rows"),
        list(split_cols),
    )
    remaining_share = (col("last_row") - col("row") + 1) / global_aggregate(
        splits.table, F.sum("rows")
    )
    progress = (col("cumulative_share") - remaining_share).alias("progress")
    return splits.attach(rows, "left").select("doc_id", "text", progress)


def _encode_documents(
    docs: Iterator[dict], encoder: Encoder, end_token: bytes
) -> Iterator[dict]:
    for batch in chunk_records(docs, most_bytes=_ENCODE_BATCH_BYTES):
        for doc, ids in zip(batch, encoder.encode([doc["text"] for doc in batch])):
            yield {"doc_id": doc["doc_id"], "ids": ids + end_token}


def _build_sequences(
    docs: Sequence[dict], seq_format: SequenceFormat
) -> Iterator[dict]:
    for pieces in bin_pack_documents(
        [len(doc["ids"]) // ID_BYTES for doc in docs], seq_format
    ):
        id_slices, piece_records, offset = [], [], 0
        for doc_idx, start, length in pieces:
            doc_id = docs[doc_idx]["doc_id"]
            ids = docs[doc_idx]["ids"]
            id_slices.append(ids[start * ID_BYTES : (start + length) * ID_BYTES])
            piece_records.append((doc_id, start, length, len(ids) // ID_BYTES, offset))
            offset += length
        yield {
            "token_ids": b"".join([*id_slices, seq_format.padding(offset)]),
            "n_tokens": offset,
            "cost": sum(seq_format.cost(piece.length) for piece in pieces),
            "pieces": piece_records,
        }
