"""Tests for curriculum-based source mixing. All texts are synthetic."""

import math
from collections import Counter

import pyarrow as pa
import pytest

from farelex.llm import mixing, queries
from tests.llm import corpus

BREAKPOINTS_SCHEMA = pa.schema(
    {"source": pa.string(), "time": pa.float64(), "weight": pa.float64()}
)


def expected_mix_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    budget, targets = 1.5 * sum(sizes.values()), {}
    while weights:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [name for name in shares if shares[name] > 2 * sizes[name]]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]
    return targets


def assert_matches_standard_mix(result, docs):
    doc_sizes = [(doc[0], len(corpus.split_words(doc[1])), doc[2]) for doc in docs]
    assert Counter((row.doc_id, row.size, row.source) for row in result) == Counter(
        doc_sizes
    )
    source_sizes = Counter()
    for _, size, source in doc_sizes:
        source_sizes[source] += size
    for source, target in expected_mix_targets(source_sizes).items():
        rows = [row for row in result if row.source == source]
        for row in rows:
            assert (row.source_size, row.target) == (
                source_sizes[source],
                pytest.approx(target),
            )
            assert row.taken in (0, row.size, 2 * row.size)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_mixed_words_meets_source_targets(spark, medium_dir):
    docs = queries.read(spark, medium_dir, "documents").select(
        "doc_id", "text", "source"
    )
    assert_matches_standard_mix(
        queries.mixed_words(spark, medium_dir).collect(), docs.collect()
    )


@pytest.mark.usefixtures("as_if_large")
def test_mixed_words_handles_edge_cases_and_source_skew(spark, tmp_path):
    rows = corpus.make_edge_case_documents() + [
        (n, "w " * (n % 300), "hot") for n in range(100, 700)
    ]
    rows += [(30, "", "no words"), (31, "after the basic plane", "\uffff")]
    corpus.make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_matches_standard_mix(
        queries.mixed_words(spark, str(tmp_path)).collect(), rows
    )


def test_positions_follow_inverse_cdf_of_each_schedule(spark):
    breakpoints = [("flat", 0, 1), ("flat", 1, 1), ("rising", 0, 0), ("rising", 1, 2)]
    breakpoints += [("late", 0, 0), ("late", 0.5, 0), ("late", 0.75, 4), ("late", 1, 0)]
    inverse_cdfs = {
        "flat": lambda q: q,
        "rising": math.sqrt,
        "late": lambda q: (
            0.5 + math.sqrt(q / 8) if q < 0.5 else 1 - math.sqrt((1 - q) / 8)
        ),
    }
    rows = [
        (n, "two words", source)
        for n in range(50)
        for source in [*inverse_cdfs, "unscheduled"]
    ]
    schedules = corpus.table(spark, BREAKPOINTS_SCHEMA, breakpoints)
    mix = mixing.mix_sources(
        corpus.make_documents(spark, rows), schedules, 1.2, most_epochs=3
    ).collect()
    assert [row.position for row in mix] == sorted(row.position for row in mix)
    assert len(mix) == 240
    for source, inverse_cdf in inverse_cdfs.items():
        source_rows = [row for row in mix if row.source == source]
        expected = [inverse_cdf((index + 0.5) / 80) for index in range(80)]
        assert [row.position for row in source_rows] == pytest.approx(expected)
        assert [row.epoch for row in source_rows] == [0] * 50 + [1] * 30


def test_order_depends_on_seed_but_not_partitioning(spark, setting):
    rows = [(n, corpus.generate_text(n, 1 + n % 9), f"s{n % 4}") for n in range(200)]

    def collect_mix(partitions, seed):
        setting("spark.sql.shuffle.partitions", str(partitions))
        docs = corpus.make_documents(spark, rows, partitions)
        schedules = mixing.assign_round_robin_schedules(docs, queries.CURRICULUM)
        return mixing.mix_sources(docs, schedules, 1.5, 2, seed).collect()

    assert collect_mix(1, seed=0) == collect_mix(7, seed=0) != collect_mix(7, seed=1)


def test_excess_volume_caps_every_source_at_max_epochs(spark):
    docs = corpus.make_documents(spark, [(1, "a b", "x"), (2, "c", "y")])
    docs = corpus.add_conflicting_columns(docs, "weight", "SIZE")
    mix = mixing.mix_sources(
        docs, mixing.assign_round_robin_schedules(docs, [(1, 1)]), 9, 2
    ).collect()
    assert Counter((row.doc_id, row.size) for row in mix) == {(1, 2): 2, (2, 1): 2}
    assert corpus.are_conflicting_columns_preserved(mix)


def test_empty_input_and_invalid_schedules(spark):
    assert queries.build_standard_mix(corpus.make_documents(spark, [])).collect() == []
    assert (
        queries.build_standard_mix(
            corpus.make_documents(spark, [(1, None, None)])
        ).collect()
        == []
    )
    invalid_schedule = corpus.table(
        spark, BREAKPOINTS_SCHEMA, [("x", 0, 1), ("x", 1, -1)]
    )
    with pytest.raises(Exception, match="A schedule needs"):
        mixing.mix_sources(
            corpus.make_documents(spark, [(1, "a", "x")]), invalid_schedule
        )
