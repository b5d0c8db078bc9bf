"""Tests for shard assignment by vector bin packing. All texts are synthetic."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from farelex.llm import queries, sharding
from tests.llm import corpus


def compute_shard_imbalance(rows, num_shards):
    """Return the maximum relative deviation from the mean shard load for bytes, words and rows."""
    loads = np.zeros((num_shards, 3))
    for row in rows:
        loads[row.shard] += (
            len((row.text or "").encode()) + 1,
            len(corpus.split_words(row.text)),
            1,
        )
    return np.abs(loads / loads.mean(axis=0) - 1).max(axis=0)


def assert_slots_are_contiguous(rows):
    sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def group_shards_by(rows, column):
    shards_by_value = defaultdict(set)
    for row in rows:
        shards_by_value[row[column]].add(row.shard)
    return shards_by_value


def test_best_fit_aligns_group_demand_with_free_capacity():
    free_capacity = np.array([[0.5, 0.9, 0.1], [0.5, 0.1, 0.9], [0.05, 1.0, 1.0]])
    demands = np.array([[0.1, 0.0, 0.3], [0.1, 0.4, 0.0], [0.01, 0.1, 0.1]])
    assert sharding.assign_best_fit(demands, free_capacity).tolist() == [1, 0, 2]
    assert free_capacity[0].tolist() == pytest.approx([0.4, 0.5, 0.1])


@pytest.mark.usefixtures("as_if_large")
def test_balances_all_dimensions_despite_group_skew(spark):
    word_heavy = [(n, f"{n} " + "a " * (n % 90)) for n in range(6000)]
    byte_heavy = [(n, f"{n % 4000}" + "b" * (n % 400)) for n in range(6000, 12000)]
    docs = corpus.make_documents(
        spark, word_heavy + byte_heavy + [(7, "the same row")] * 6000
    )
    rows = sharding.assign_shards(docs, 8, lane_groups=1000).collect()
    assert (
        len(rows) == 18000
        and (compute_shard_imbalance(rows, 8) < [0.01, 0.02, 0.02]).all()
    )
    assert [
        text
        for text, shards in group_shards_by(rows, "text").items()
        if len(shards) > 1
    ] == ["the same row"]
    assert_slots_are_contiguous(rows)


def test_shard_slots_assigns_each_document_once(spark, medium_dir):
    docs = queries.read(spark, medium_dir, "documents")
    rows = queries.shard_slots(spark, medium_dir).join(docs, "doc_id").collect()
    assert len({row.doc_id for row in rows}) == len(rows) == docs.count()
    for row in rows:
        text_bytes = row.text.encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
    assert (compute_shard_imbalance(rows, 8) < [0.01, 0.03, 0.05]).all()
    assert all(len(shards) == 1 for shards in group_shards_by(rows, "text").values())
    assert_slots_are_contiguous(rows)


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path):
    docs = corpus.add_conflicting_columns(
        corpus.make_documents(spark, corpus.make_edge_case_documents()),
        "Shard",
        "bytes",
    )
    sharding.write_shards(sharding.assign_shards(docs, 4), f"{tmp_path}/shards")
    rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert Counter(row[:3] for row in rows) == Counter(
        corpus.make_edge_case_documents()
    )
    assert corpus.are_conflicting_columns_preserved(rows)
    assert_slots_are_contiguous(rows)


def test_custom_group_key_and_token_counts(spark):
    docs = corpus.make_documents(
        spark, [(n, "same", f"site{n % 12}") for n in range(120)]
    )
    token_count = when(col("doc_id") % 12 < 3, 100)
    rows = sharding.assign_shards(
        docs, 3, group=col("source"), tokens=token_count
    ).collect()
    shards_by_source = group_shards_by(rows, "source")
    assert all(len(shards) == 1 for shards in shards_by_source.values())
    assert shards_by_source["site0"] | shards_by_source["site1"] | shards_by_source[
        "site2"
    ] == {0, 1, 2}


def test_empty_input_and_invalid_shard_count(spark):
    assert sharding.assign_shards(corpus.make_documents(spark, []), 8).collect() == []
    with pytest.raises(ValueError):
        sharding.assign_shards(corpus.make_documents(spark, []), 0)
