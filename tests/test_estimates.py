"""Tests that compare sketch-based and sampled estimates with exact results."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, format_string, lit, rand

from farelex.plans import inputs, trip_patterns, vendor_reports, words
from farelex.plans.text_steps import WORDS_SQL
from farelex.plans.trip_patterns import PRICED_MOVING_TRIPS_SQL
from farelex.text.estimates import estimate_frequent_words
from farelex.text.frequency import compute_word_frequencies
from farelex.text.lexicon import Lemmatizer
from farelex.trips.confidence import bootstrap_cohort_confidence
from farelex.trips.estimates import compute_sampled_earnings_per_mile
from tests.builders import collect_multiset, make_english_lists, make_df, make_trip
from tests.comparison import connect


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_metrics(data_dir, sql, key_length=1):
    return {
        row[:key_length]: row[key_length:]
        for row in connect(data_dir).sql(sql).fetchall()
    }


def collect_by_key(df, key_length=1):
    return {row[:key_length]: row[key_length:] for row in df.collect()}


def assert_counts_are_close(estimated, exact):
    assert estimated.keys() == exact.keys()
    for key, (row_count, *distinct_counts) in exact.items():
        assert estimated[key][0] == row_count
        assert list(estimated[key][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def assert_frequent_words_are_found(lines, lemmatizer):
    exact = dict(
        compute_word_frequencies(lines, lemmatizer).select("word", "count").collect()
    )
    total = sum(exact.values())
    reported = estimate_frequent_words(lines, lemmatizer).collect()
    assert {word for word in exact if exact[word] >= total / 1000} <= {
        row[0] for row in reported
    }
    for word, estimate, reported_total in reported:
        assert reported_total == total
        assert 0.0008 * total <= exact[word] <= estimate <= exact[word] + 0.0002 * total


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    exact = query_exact_metrics(
        data_dir,
        f"""SELECT vendor_id, list_sort(list(total_amount / trip_distance))
            {PRICED_MOVING_TRIPS_SQL} GROUP BY 1""",
    )
    estimated = collect_by_key(
        trip_patterns.approx_amount_per_mile_quantiles(spark, data_dir)
    )
    assert estimated.keys() == exact.keys()
    for vendor, (values,) in exact.items():
        n, *quantiles = estimated[vendor]
        assert n == len(values)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.002) * n)
            max_rank = math.ceil((probability + 0.002) * n) + 1
            assert (
                values[max(min_rank, 1) - 1] <= quantile <= values[min(max_rank, n) - 1]
            )


def test_approx_active_vendors_are_within_tolerance_per_month_and_year(spark, data_dir):
    sql = """
        SELECT pu_location_id, file_month, count(*), count(DISTINCT vendor_id) FROM taxi_trips
        WHERE vendor_id IS NOT NULL AND pu_location_id IS NOT NULL
        GROUP BY pu_location_id, ROLLUP (file_month)"""
    estimated = collect_by_key(trip_patterns.approx_active_vendors(spark, data_dir), 2)
    assert_counts_are_close(estimated, query_exact_metrics(data_dir, sql, 2))


def test_approx_vocabulary_size_is_within_tolerance_per_work_and_overall(
    spark, data_dir
):
    sql = f"""
        SELECT work_id, count(*), count(DISTINCT token), count(DISTINCT word)
        FROM ({WORDS_SQL}) GROUP BY ROLLUP (work_id)"""
    estimated = collect_by_key(words.approx_vocabulary_size(spark, data_dir))
    assert_counts_are_close(estimated, query_exact_metrics(data_dir, sql))


def test_ten_percent_sample_approximates_exact_earnings_per_mile(spark, data_dir):
    exact = query_exact_metrics(
        data_dir,
        f"""SELECT file_month, count(*), sum(total_amount) / sum(trip_distance)
            {PRICED_MOVING_TRIPS_SQL} AND trip_distance <= 100 AND total_amount <= 1000 GROUP BY 1""",
    )
    sampled = collect_by_key(trip_patterns.sampled_earnings_per_mile(spark, data_dir))
    assert sampled.keys() == exact.keys()
    for month, (trip_count, sample_size, ratio) in sampled.items():
        assert trip_count == exact[month][0]
        assert abs(sample_size - trip_count / 10) <= 1.5 * math.sqrt(trip_count) + 2
        if sample_size >= 100:
            assert ratio == pytest.approx(
                exact[month][1], rel=5 / math.sqrt(sample_size)
            )


def test_sample_depends_on_seed_but_not_partitioning(spark, small_dir):
    trips = inputs.load_cleaned_trips(spark, small_dir)
    sample = collect_multiset(compute_sampled_earnings_per_mile(trips))
    assert (
        collect_multiset(
            compute_sampled_earnings_per_mile(trips.repartition(5, "pu_location_id"))
        )
        == sample
    )
    assert collect_multiset(compute_sampled_earnings_per_mile(trips, seed=1)) != sample


def test_duplicate_trips_are_sampled_independently(spark, tmp_path, setting):
    duplicate_trips = make_df(spark, "taxi_trips", [make_trip()] * 10_000)
    duplicate_trips.write.parquet(f"{tmp_path}/taxi_trips.parquet")
    for trips in (duplicate_trips, inputs.load_raw_trips(spark, tmp_path)):
        sample = compute_sampled_earnings_per_mile(trips).collect()
        assert 900 < sample[0].sampled_trips < 1_100
    setting("spark.sql.files.minPartitionNum", "1")
    assert (
        compute_sampled_earnings_per_mile(
            inputs.load_raw_trips(spark, tmp_path)
        ).collect()
        == sample
    )


def test_cohort_probabilities_approximate_larger_reference_bootstrap(spark, data_dir):
    trips = inputs.load_cleaned_trips(spark, data_dir)
    moving_trips = trips.where("trip_distance > 0").selectExpr(
        "nvl(string(vendor_id), 'None') AS vendor",
        "file_month",
        "total_amount",
        "trip_distance",
    )
    rng, ratios = np.random.default_rng(0), {}
    for key, group in moving_trips.toPandas().groupby(["vendor", "file_month"]):
        weights = rng.poisson(size=(1_500, len(group)))
        miles = np.where(
            weights @ group.total_amount.notna(), weights @ group.trip_distance, np.nan
        )
        ratios[key] = weights @ group.total_amount.fillna(0) / miles
    ratios = pd.DataFrame(ratios).T
    expected_probabilities = (ratios.groupby(level=0).mean() > ratios.mean()).mean(
        axis=1
    )
    actual = bootstrap_cohort_confidence(trips).collect()
    errors = np.array(
        [abs(row.chance - expected_probabilities[str(row.vendor_id)]) for row in actual]
    )
    assert len(actual) == ratios.notna().any(axis=1).groupby(level=0).any().sum()
    assert errors.max() < 0.2 and (errors < 0.1).mean() >= 0.95
    expected_cohort = vendor_reports.above_average_vendors(spark, data_dir).collect()
    assert {row.vendor_id for row in actual if row.above_average} == {
        row[0] for row in expected_cohort
    }


def test_cohort_probabilities_are_independent_of_busy_month_threshold(
    spark, monkeypatch
):
    trip_counts = {None: 30, 1: 60, 2: 7, 3: 1}
    data = [
        make_trip(v, 1 + n // 25, amount=5.0 + n % 7)
        for v in trip_counts
        for n in range(trip_counts[v])
    ]
    trips = make_df(spark, "taxi_trips", data)
    baseline = collect_multiset(bootstrap_cohort_confidence(trips))
    for threshold in (0, 20):
        monkeypatch.setattr("farelex.trips.confidence.BUSY_MONTH_TRIPS", threshold)
        assert collect_multiset(bootstrap_cohort_confidence(trips)) == baseline


def test_single_vendor_is_never_above_average(spark):
    trips = make_df(
        spark,
        "taxi_trips",
        [make_trip(None, month, amount=month) for month in (1, 2, 3)],
    )
    assert bootstrap_cohort_confidence(trips).collect() == [(None, 3, False, 0.0)]


def test_finds_all_frequent_words(spark, data_dir, as_if_large):
    assert_frequent_words_are_found(*inputs.load_corpus(spark, data_dir))


def test_finds_frequent_words_when_vocabulary_exceeds_sketch_size(spark):
    skewed_word_id = floor(F.pow(lit(200_000), rand(1)))
    lines = spark.range(0, 200_000, numPartitions=3).select(
        format_string("w%d once%d", skewed_word_id, "id").alias("line")
    )
    assert_frequent_words_are_found(lines, Lemmatizer.of(make_english_lists(spark)))
