"""Tests that compare generic operators with brute-force results on multi-partition data."""

import random
from collections import Counter
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from farelex.operators import checkpoints, graphs, ranking
from farelex.operators.lookup import Lookup, apply_bloom_filter
from tests.builders import collect_multiset, make_df, rows


@pytest.fixture
def scores():
    rng = random.Random(1)
    return [
        (rng.choice([None, 1, 1, 1, 2]), rng.choice([1, 1, 1, 2, n]), n)
        for n in range(600)
    ]


@pytest.fixture
def score_table(spark, scores):
    return make_df(spark, "team int, score long, id long", scores)


def order_by_score_desc():
    return [desc("score"), "id"]


def rank_within_teams(scores):
    ordered = sorted(scores, key=lambda row: (row[0] or 0, -row[1], row[2]))
    teams = groupby(ordered, key=lambda row: row[0])
    return [(*row, rank) for _, team in teams for rank, row in enumerate(team, 1)]


def test_ranks_continue_across_partitions_and_restart_per_group(
    scores, score_table, as_if_large
):
    result = ranking.add_rank(score_table, order_by_score_desc(), within=["team"])
    assert result.select(spark_partition_id()).distinct().count() > 3
    assert rows(result) == rank_within_teams(scores)


def test_cumulative_share_continues_across_partitions(scores, score_table, as_if_large):
    ordered = sorted(scores, key=lambda row: (-row[1], row[2]))
    running_totals = list(accumulate(row[1] for row in ordered))
    expected = [
        (*row, n + 1, round(running_totals[n] / running_totals[-1], 6))
        for n, row in enumerate(ordered)
    ]
    assert collect_multiset(
        ranking.add_rank_and_cumulative_share(
            score_table, order_by_score_desc(), "score"
        )
    ) == Counter(expected)


@pytest.mark.parametrize("k", [0, 7, 5_000, ranking.MAX_LIMIT + 1])
def test_top_k_returns_at_most_k_rows_with_tied_scores(scores, score_table, k):
    ordered = sorted(scores, key=lambda row: (-row[1], row[2]))
    expected = [(*row, rank) for rank, row in enumerate(ordered[:k], 1)]
    assert rows(ranking.get_top_k(score_table, k, order_by_score_desc())) == expected
    per_team = ranking.get_top_k_per_group(
        score_table, k, order_by_score_desc(), ["team"]
    )
    assert collect_multiset(per_team) == Counter(
        row for row in rank_within_teams(scores) if row[-1] <= k
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("limit", [0, 10_000])
def test_broadcast_and_salted_lookups_return_same_rows(
    spark, setting, how, match_nulls, limit
):
    setting("spark.farelex.broadcastBytes", str(limit))
    facts = spark.range(6_000).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 7, 5)) AS key", "id"
    )
    names = {0: "hot", 1: "one", None: "nobody", 99: "unused"}
    lookup = Lookup(
        make_df(spark, "key long, name string", names.items()), ["key"], match_nulls
    )
    assert lookup.is_small == (limit > 0)
    if not match_nulls:
        del names[None]
    joined = [(key, row_id, names.get(key)) for key, row_id in facts.collect()]
    expected = {
        "left": joined,
        "inner": [row for row in joined if row[2]],
        "left_semi": [row[:2] for row in joined if row[2]],
        "left_anti": [row[:2] for row in joined if not row[2]],
    }
    assert collect_multiset(lookup.attach(facts, how)) == Counter(expected[how])


def test_salted_lookup_spreads_hot_key_across_partitions(spark, as_if_large):
    facts = spark.range(0, 100_000, numPartitions=64).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    joined = Lookup(spark.range(100_000).toDF("key"), ["key"]).attach(facts)
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100_000
    assert max(partition_sizes) < 25_000


def test_connected_components_handles_long_chains_and_stars(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(10_000), 700)
    components = [nodes[:400], nodes[400:690], nodes[690:692]]
    edges = [
        *pairwise(components[0]),
        *((components[1][0], node) for node in components[1]),
    ]
    edges += [tuple(components[2])] * 3 + [(nodes[-1], nodes[-1])]
    result = graphs.connected_components(
        make_df(spark, "node int, neighbour int", edges)
    )
    assert collect_multiset(result) == Counter(
        (n, min(c)) for c in components for n in c if n != min(c)
    )


def test_propagation_updates_nodes_synchronously(spark):
    ring = make_df(
        spark, "node int, neighbour int", [(n, (n + 1) % 10) for n in range(10)]
    )
    initial_values = ring.selectExpr("node", "node AS value")
    result = graphs.propagate(
        checkpoints.checkpoint(ring), initial_values, {"value": F.max("value")}, 7
    )
    assert collect_multiset(result) == Counter((n, (n + 7) % 10) for n in range(10))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    facts = spark.range(100_000).selectExpr("nullif(id, 0) AS key")
    filtered = apply_bloom_filter(
        facts, facts.filter("key IS NULL OR key % 100 = 0"), ["key"]
    )
    assert {None, *range(100, 100_000, 100)} <= {key for (key,) in filtered.collect()}
    assert filtered.count() < 1_010


def make_skewed_points(spark, count):
    """Generate clustered unit vectors, a third of them identical and one an outlier."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(6, 8))[rng.integers(6, size=count)] + rng.normal(
        0, 0.3, (count, 8)
    )
    vectors[::3], vectors[1] = 1, -1
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    points = [(str(index), vector) for index, vector in enumerate(vectors.tolist())]
    return vectors, make_df(spark, "item string, vector array<double>", points)


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in checkpoints.new_scratch_path(
        spark, "test"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_local_checkpoint_fallback_raises_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoints.create_local_fallback_dir(master)
