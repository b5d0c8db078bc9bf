"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from farelex.plans import (
    pricing,
    text_steps,
    trip_patterns,
    trip_quality,
    trip_steps,
    trip_tables,
    vendor_reports,
    words,
)
from farelex.trips import activity
from tests.builders import make_timestamp, make_df, rows, make_trip

SINGLE_SCAN_QUERIES = {
    pricing.all_vendor_reports: "taxi_trips",
    pricing.surcharge_rate_sweep: "taxi_trips",
    pricing.surcharge_rate_for_target: "taxi_trips",
    vendor_reports.canceled_trips_per_month: "taxi_trips",
    vendor_reports.vendor_ranking_year: "taxi_trips",
    vendor_reports.vendor_month_trend: "taxi_trips",
    trip_quality.trip_column_profile: "taxi_trips",
    trip_quality.cleaning_effect_on_reports: "taxi_trips",
    trip_patterns.vendor_top_routes: "taxi_trips",
    trip_patterns.unrecorded_tips: "taxi_trips",
    trip_patterns.cancellation_hotspots: "taxi_trips",
    trip_patterns.trimmed_earnings_per_mile: "taxi_trips",
    trip_patterns.zone_expected_earnings: "taxi_trips",
    words.top_corpus_words: "text_lines",
    words.word_counts: "text_lines",
    words.word_collocations: "text_lines",
    words.distinctive_words_per_work: "text_lines",
}


@pytest.fixture
def plans_of(spark, small_dir, setting, monkeypatch, capsys):
    """Return a function that captures a query's checkpoint, write and final physical plans."""
    setting("spark.sql.maxMetadataStringLength", "10000")
    plans = []

    def record_plan(df):
        df.explain()
        plans.append(capsys.readouterr().out)

    def spy_on(target_class, method_name, get_df):
        original = getattr(target_class, method_name)

        def spy(self, *args, **kwargs):
            record_plan(get_df(self))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(target_class, method_name, spy)

    spy_on(type(spark.range(0)), "checkpoint", lambda df: df)
    spy_on(DataFrameWriter, "parquet", lambda writer: writer._df)

    def capture_plans(query):
        record_plan(query(spark, small_dir))
        return plans

    return capture_plans


@pytest.mark.parametrize("query", SINGLE_SCAN_QUERIES)
def test_scans_input_once_without_cross_joins_python_udfs_or_single_partition_sorts(
    plans_of, query
):
    plan = "".join(plans_of(query))
    assert plan.count(f"{SINGLE_SCAN_QUERIES[query]}.parquet") == 1
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    assert not re.search(r"(Window|Sort) \[.*\n.*Exchange SinglePartition", plan)


def test_report_uses_column_pruning_and_partial_aggregation(plans_of):
    (plan,) = plans_of(vendor_reports.earnings_per_month)
    columns = re.findall(r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan)[1])
    expected_columns = "vendor_id file_month pickup_ts dropoff_ts trip_distance payment_type total_amount"
    assert columns == expected_columns.split()
    assert re.search(r"Exchange hashpartitioning.*\n.*HashAggregate.*partial_sum", plan)


def test_filters_are_pushed_down_to_scan(plans_of):
    assert (
        "GreaterThan(trip_distance,0.0)" in plans_of(trip_steps.filter_moving_trips)[-1]
    )
    diff_plan = plans_of(trip_quality.reissue_differences)[-1]
    assert re.search(r"taxi_trips.parquet.*PushedFilters: \[In\(file_month", diff_plan)


@pytest.mark.parametrize("query", [trip_tables.clean_trips, pricing.card_surcharge])
def test_row_level_transformations_do_not_shuffle(plans_of, query):
    assert "Exchange" not in "".join(plans_of(query))


@pytest.mark.parametrize(
    "query", [vendor_reports.cohort_trips, text_steps.normalize_tokens]
)
def test_lookup_is_broadcast_when_small_and_salted_when_large(plans_of, query, request):
    assert "Exchange hashpartitioning" not in plans_of(query)[-1]
    request.getfixturevalue("as_if_large")
    assert re.search(r"SortMergeJoin \[[^\]]*_salt", plans_of(query)[-1])


def test_monthly_top_k_applies_partial_limit_before_shuffle(plans_of):
    (plan,) = plans_of(vendor_reports.top_distance_vendors_month)
    assert re.search(
        r"Exchange hashpartitioning\(file_month.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_sample_is_drawn_and_aggregated_before_single_shuffle(plans_of):
    (plan,) = plans_of(trip_patterns.sampled_earnings_per_mile)
    assert re.findall(r"Exchange \w+\((\w+)#\d+, \d", plan) == ["file_month"]
    assert plan.count("Exchange") == 1


def test_refund_matching_shuffles_only_candidate_rows(plans_of):
    (plan,) = plans_of(trip_quality.match_refunds)
    assert re.search(
        r"(?s)Exchange hashpartitioning\([^\n]*pickup_ts.*BroadcastHashJoin", plan
    )
    assert "LessThan(total_amount,0.0)" in plan


def test_peak_load_shuffles_trips_once_and_spreads_skewed_day(
    spark, plans_of, as_if_large
):
    assert plans_of(trip_patterns.vendor_peak_load)[-1].count("Exchange") == 2
    skewed_trips = make_df(
        spark,
        "taxi_trips",
        [make_trip(start=n / 2, end=n / 2 + 40) for n in range(2_800)],
    )
    partition_totals = (
        activity.slot_peaks(skewed_trips)
        .groupBy(spark_partition_id())
        .sum("trips")
        .collect()
    )
    assert max(trip_count for _, trip_count in partition_totals) < 2_800 / 4
    assert rows(activity.compute_vendor_peak_load(skewed_trips)) == [
        (1, 2_800, 80, make_timestamp(39.5))
    ]


def test_similar_works_does_not_shuffle_join_or_aggregate_on_work_pairs(plans_of):
    plan = "".join(plans_of(words.similar_works))
    assert not re.search(r"(Aggregate\(keys=|Exchange |Join ).*similar_work_id", plan)


def test_bootstrap_shuffles_small_months_before_exploding_trips(plans_of):
    (plan,) = (
        plan for plan in plans_of(vendor_reports.cohort_confidence) if "explode" in plan
    )
    branch_match = re.search(
        r"(?s)Union(.*?)Exchange hashpartitioning\(vendor_id#\d+L, \d", plan
    )
    assert (
        branch_match
        and "explode" in branch_match[1]
        and "Exchange" not in branch_match[1]
    )


def test_peak_load_partition_count_scales_with_trip_count(spark, setting):
    setting("spark.sql.shuffle.partitions", "1")
    trips = spark.range(600_000).selectExpr(
        "id % 100 AS vendor_id",
        "timestamp_seconds(id) AS pickup_ts",
        "timestamp_seconds(id + 250) AS dropoff_ts",
    )
    partition_totals = (
        activity.compute_vendor_peak_load(trips)
        .groupBy(spark_partition_id())
        .sum("trips")
        .collect()
    )
    partition_sizes = [size for _, size in partition_totals]
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) <= 300_000


def test_keyword_rank_does_not_broadcast_scores_between_iterations(plans_of):
    joins = re.findall(r"(\w+Join) \[neighbour#", "".join(plans_of(words.keyword_rank)))
    assert joins == ["ShuffledHashJoin"] * 20
