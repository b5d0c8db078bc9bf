"""Tests for cost-balanced sequence packing. All texts are synthetic."""

import os
import random
import statistics
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from farelex.llm import packing, queries
from farelex.llm.encoding import Encoder, WordCache, serialize_token_ids
from farelex.llm.packing import Piece, SequenceFormat
from tests.llm import corpus


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def brute_force_balanced_packing(lengths, layout):
    sequences = [[] for _ in range(-(-sum(lengths) // layout.capacity))]
    pending = [
        Piece(doc_index, 0, length)
        for doc_index, length in enumerate(lengths)
        if length
    ]

    def get_free_capacity(sequence):
        return layout.capacity - sum(piece.length for piece in sequence)

    while pending:
        piece = min(pending, key=lambda p: (-p.length, p))
        pending.remove(piece)
        packed_length = min(piece.length, max(map(get_free_capacity, sequences)))
        candidates = [
            sequence
            for sequence in sequences
            if get_free_capacity(sequence) >= packed_length
        ]
        cheapest = min(
            candidates, key=lambda pieces: sum(layout.cost(p.length) for p in pieces)
        )
        cheapest.append(piece._replace(length=packed_length))
        if packed_length < piece.length:
            pending.append(
                Piece(
                    piece.document,
                    piece.start + packed_length,
                    piece.length - packed_length,
                )
            )
    return sequences


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 25).map(lambda n: 6 * n), max_size=40))
def test_heap_based_packing_matches_brute_force(lengths):
    layout = SequenceFormat(capacity=60, hidden_size=1)
    assert packing.bin_pack_documents(lengths, layout) == brute_force_balanced_packing(
        lengths, layout
    )


def test_packing_balances_cost_across_sequences():
    layout = SequenceFormat(capacity=512, hidden_size=16)
    rng = random.Random(0)
    sequences = packing.bin_pack_documents(
        [rng.randint(1, 250) for _ in range(2000)], layout
    )
    costs = [sum(layout.cost(piece.length) for piece in pieces) for pieces in sequences]
    assert statistics.pstdev(costs) < 0.05 * statistics.mean(costs)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_encoder_matches_full_text_tokenization(monkeypatch, name, by_word):
    monkeypatch.setattr("farelex.llm.encoding.CACHED_WORDS", 500)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], f"{name}.json").read_text(
        "utf-8"
    )
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(0)
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85\u00a0\u0301'sΣςİ12.,e\U0001f600",
        "<|endoftext|>",
        "word",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    expected = [
        serialize_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert encoder.by_word is by_word
    for _ in ("with an empty cache", "with a full one"):
        assert encoder.encode([text.encode() for text in texts]) == expected


@pytest.mark.parametrize("slots", [1, 7, 1000])
def test_encoder_handles_cache_collisions_and_oversized_words(
    monkeypatch, ids_of, slots
):
    monkeypatch.setattr("farelex.llm.encoding.CACHED_WORDS", slots)
    encoder = Encoder(Path(queries.get_tokenizer_path()).read_text("utf-8"))
    texts = [
        char * n + suffix
        for char in "a1é\x00"
        for n in range(30)
        for suffix in ("", "b", "\x00")
    ]
    for batch in (
        [],
        [""],
        texts,
        *([text] for text in texts),
        [" ".join(texts)],
        texts,
    ):
        expected = [serialize_token_ids(ids_of(text)[:-1]) for text in batch]
        assert encoder.encode([text.encode() for text in batch]) == expected


def test_word_cache_stores_only_entries_that_fit_a_slot():
    words = pa.array([b"short", b"x" * 10_000, b"many", b"none", b"large"])
    ids = pa.array([[1, 2], [3], [4] * 50, [], [70_000]], pa.list_(pa.uint32()))
    cache = WordCache(1000, largest_id=70_000)
    assert not cache.find(words)[0].any()
    cache.add(words, ids)
    hit_mask, cached_ids = cache.find(words)
    assert hit_mask.tolist() == [True, False, False, True, True]
    assert cached_ids.to_pylist() == [[1, 2], [], [70_000]]


def test_packing_edge_cases_is_lossless_and_deterministic(spark, ids_of):
    rows = corpus.make_edge_case_documents()
    layout = SequenceFormat(capacity=100, pad_id=7)
    docs = corpus.add_conflicting_columns(
        corpus.make_documents(spark, rows), "progress"
    )
    packed = packing.pack_sequences(
        docs, queries.get_tokenizer_path(), layout, pool_bytes=100_000
    )
    sequences, actual = packed.collect(), Counter()
    for sequence in sequences:
        ids = [token_id for (token_id,) in struct.iter_unpack("<I", sequence.token_ids)]
        assert len(ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 100
        )
        assert set(ids[sequence.n_tokens :]) <= {7}
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            actual.update(
                (doc_id, doc_tokens, start + i, ids[offset + i]) for i in range(length)
            )
    encoded = [(row[0], ids_of(row[1])) for row in rows]
    assert actual == Counter(
        (doc, len(ids), *pair) for doc, ids in encoded for pair in enumerate(ids)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)

    reversed_docs = corpus.make_documents(spark, rows[::-1], partitions=5)
    repacked = packing.pack_sequences(
        reversed_docs, queries.get_tokenizer_path(), layout, pool_bytes=100_000
    )
    assert sorted(repacked.collect()) == sorted(sequences)


def test_packed_pieces_covers_all_documents_with_minimal_padding(
    spark, small_dir, ids_of
):
    docs = queries.read(spark, small_dir, "documents").collect()
    ids_by_doc = {doc.doc_id: ids_of(doc.text) for doc in docs}
    pieces = queries.packed_pieces(spark, small_dir).collect()
    doc_lengths = defaultdict(int)
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        doc_lengths[piece.doc_id] += piece.length
        token_ids = ids_by_doc[piece.doc_id][piece.start : doc_lengths[piece.doc_id]]
        assert piece.ids_crc32 == zlib.crc32(
            b"".join(n.to_bytes(4, "little") for n in token_ids)
        )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert (
        max(seq_lengths.values()) == 2048
        and 2048 * len(seq_lengths) - sum(seq_lengths.values()) < 2048
    )


def test_sequences_follow_document_storage_order(spark, tmp_path):
    rows = [(n, corpus.generate_text(n, 5 + n % 60)) for n in range(400)]
    partitioned_docs = corpus.make_documents(spark, rows).repartitionByRange(
        7, "doc_id"
    )
    partitioned_docs.sortWithinPartitions("doc_id").write.parquet(f"{tmp_path}/sorted")
    docs = packing.with_stored_progress(spark.read.parquet(f"{tmp_path}/sorted"))
    assert all(
        row.progress == pytest.approx(row.doc_id / 400) for row in docs.collect()
    )
    packed = packing.pack_sequences(
        docs, queries.get_tokenizer_path(), progress=col("progress"), pool_bytes=20_000
    )
    pieces = packing.sequence_pieces(packed).orderBy("doc_id").collect()
    pool_ids = [piece.sequence_id >> 32 for piece in pieces]
    assert pool_ids == sorted(pool_ids) and len(set(pool_ids)) > 3


def test_empty_input(spark):
    empty_docs = packing.with_stored_progress(corpus.make_documents(spark, []))
    assert (
        packing.pack_sequences(empty_docs, queries.get_tokenizer_path()).collect() == []
    )
