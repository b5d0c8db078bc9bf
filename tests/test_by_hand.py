"""Tests for reports on small synthetic datasets with hand-calculated expected values."""

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import lit

from farelex.models import fares
from farelex.plans import pricing, trip_quality, vendor_reports
from farelex.text import coverage, frequency
from farelex.text.lexicon import Lemmatizer
from farelex.trips import activity, quality, routes, tips
from tests.awkward_data import write_folder
from tests.builders import (
    collect_multiset,
    make_english_lists,
    make_df,
    rows,
    text_lines,
    make_trip,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that writes the given trips, runs a query on them and collects the rows."""
    return lambda query_fn, *data: collect_multiset(
        query_fn(spark, write_folder(tmp_path, {"taxi_trips": data}))
    )


@pytest.fixture
def trips(spark):
    return lambda *data: make_df(spark, "taxi_trips", data)


@pytest.fixture(scope="module")
def corpus(spark):
    first_doc = ["The kings loved the king", None, "good"]
    second_doc = ["king men men quickly"]
    return text_lines(spark, first_doc, second_doc, ["the"]), Lemmatizer.of(
        make_english_lists(spark)
    )


def test_month_trend_respects_month_gaps_and_counts_miles_with_null_amounts(query):
    assert query(
        vendor_reports.vendor_month_trend,
        make_trip(1, 1, miles=2.0, amount=10.0),
        make_trip(1, 2, miles=2.0, amount=6.0),
        make_trip(1, 4, miles=4.0, amount=None),
        make_trip(None, 2, miles=3.0, amount=24.0),
    ) == Counter(
        [
            (1, 1, 5.0, None, 5.0, 5.0),
            (1, 2, 3.0, 5.0, 6.0, 4.0),
            (1, 4, None, None, None, 2.0),
            (None, 2, 8.0, None, 6.0, 8.0),
        ]
    )


def test_subtotals_distinguish_null_keys_from_rolled_up_keys(query):
    total = (2, 12.0, 4.0, 3.0)
    card = (1, 6.0, 1.0, 6.0)
    unknown = (1, 6.0, 3.0, 2.0)
    data = make_trip(7, 3, paid=1, amount=6.0), make_trip(
        7, 3, paid=None, miles=3.0, amount=6.0
    )
    assert query(
        vendor_reports.earnings_subtotals, *data, make_trip(8, miles=0.0)
    ) == Counter(
        (vendor == 7, month == 3, by_payment, vendor, month, payment, *metrics)
        for vendor in (7, None)
        for month in (3, None)
        for by_payment, payment, metrics in [
            (0, None, total),
            (1, 1, card),
            (1, None, unknown),
        ]
    )


def test_surcharge_is_rounded_per_trip(query):
    assert query(
        pricing.surcharge_effect_on_earnings,
        *[make_trip(paid=1, amount=1.25)] * 2,
        make_trip(paid=1, amount=None),
        make_trip(paid=2, amount=7.5),
        make_trip(2, amount=None),
    ) == Counter([(1, 1, 3, 0.06, 2.5, 2.515), (2, 1, 0, 0.0, None, None)])


def test_card_surcharge_can_change_vendor_ranking(query):
    shifts = [(1, 10.0, 2, 10.2, 1, 1), (2, 10.1, 1, 10.1, 2, -1)]
    actual = query(
        pricing.surcharge_rank_shift,
        make_trip(1, paid=1, amount=10.0),
        make_trip(2, amount=10.1),
    )
    assert actual == Counter(
        (row[0], month, *row[1:]) for row in shifts for month in (1, None)
    )


def test_column_profile_counts_nulls_zeros_and_negatives(query):
    distances = [0.0, -0.0, -2.5, 4.0, 4.0, None]
    profile = query(
        trip_quality.trip_column_profile, *(make_trip(None, miles=m) for m in distances)
    )
    assert len(profile) == 12
    assert (1, "trip_distance", 6, 1, 3, 2, 1, -2.5, 4.0) in profile
    assert (1, "vendor_id", 6, 6, 0, None, None, None, None) in profile


def test_cleaning_can_change_which_vendor_is_above_average(query):
    assert query(
        trip_quality.cleaning_effect_on_reports,
        make_trip(1, amount=-8.0),
        make_trip(2, amount=5.0),
        make_trip(2, end=0, miles=1.0, amount=1.0),
    ) == Counter([(1, -8.0, 8.0, False, True, 0, 0), (2, 3.0, 5.0, True, False, 0, 1)])


def test_reports_trips_outside_file_month_or_with_null_pickup_time(query):
    assert query(
        trip_quality.trips_outside_file_month,
        make_trip(month=3, start=0),
        *[make_trip(month=3, start=-1, amount=-2.5)] * 2,
        make_trip(month=3, start=365 * MINUTES_PER_DAY, end=None, amount=None),
        make_trip(month=3, start=None),
    ) == Counter(
        [
            (3, date(2022, 2, 1), 1, 2, 5.0),
            (3, date(2023, 3, 1), -12, 1, None),
            (3, None, None, 1, 5.0),
        ]
    )


def test_reissue_diff_counts_updated_trip_as_removal_and_addition(trips):
    trips_by_issue = {
        0: [*[make_trip(1)] * 3, make_trip(None, amount=4.0), make_trip(3, month=2)],
        1: [make_trip(9)],
        2: [make_trip(1), make_trip(None, amount=4.5), make_trip(2, amount=None)],
    }
    first, second, latest = (
        trips(*trips_by_issue[n]).withColumn("issue_no", lit(n)) for n in trips_by_issue
    )
    assert collect_multiset(
        quality.diff_reissues(first.union(second).union(latest))
    ) == Counter(
        [(1, 1, 1, 2, 0, -10.0), (1, None, 0, 1, 1, 0.5), (1, 2, 0, 0, 1, 0.0)]
    )


def test_duplicate_trips_inflate_cleaned_earnings(trips):
    trips_df = trips(
        *[make_trip(amount=-3.0)] * 3, make_trip(amount=3.0), make_trip(month=2)
    )
    assert collect_multiset(quality.summarize_duplicate_trips(trips_df)) == Counter(
        [(1, 1, 4, 2, 6.0), (1, 2, 1, 0, 0.0)]
    )


def test_top_routes_break_ties_by_zone(trips):
    vendor_trips = [
        make_trip(pu=1, amount=9.0),
        *(make_trip(pu=zone) for zone in (4, 3, 2)),
        make_trip(pu=None),
    ]
    other_vendor_trip = make_trip(2, pu=1, miles=3.0, amount=3.0)
    assert collect_multiset(
        routes.get_vendor_top_routes(trips(*vendor_trips, other_vendor_trip))
    ) == Counter(
        [
            (1, 1, 20, 1, 9.0, 9.0, 3.0, 1),
            (1, 2, 20, 1, 5.0, 5.0, 5.0, 2),
            (1, 3, 20, 1, 5.0, 5.0, 5.0, 3),
            (2, 1, 20, 1, 3.0, 1.0, 3.0, 1),
        ]
    )


def test_hotspots_compare_cancellation_rate_to_baseline(trips):
    canceled = make_trip(start=59, end=59, miles=0.0, do=10, amount=2.5)
    next_hour = [make_trip(start=60, end=70)] * 2
    trips_df = trips(
        canceled,
        make_trip(start=MINUTES_PER_DAY, end=MINUTES_PER_DAY + 5),
        *next_hour,
        make_trip(pu=None),
    )
    expected = [(10, 0, 2, 1, 2.5, 0.5, 2.0), (10, 1, 2, 0, 0.0, 0.0, 0.0)]
    assert collect_multiset(routes.find_cancellation_hotspots(trips_df)) == Counter(
        expected
    )


def test_expected_earnings_per_ride_decay_with_an_absorbing_zone(trips):
    trips_df = trips(
        make_trip(pu=1, do=1, amount=4.0), make_trip(pu=1, do=2, miles=3.0, amount=8.0)
    )
    expected_rides = 2 - 0.5**9
    expected = [
        (1, 2, round(6 * expected_rides, 6), round(2 * expected_rides, 6), 3.0),
        (2, 0, 0.0, 0.0, None),
    ]
    assert collect_multiset(routes.compute_zone_expected_earnings(trips_df)) == Counter(
        expected
    )


def test_hourly_earnings_count_trips_excluded_by_bounds(trips):
    half_hour = make_trip(end=30, miles=5.0, amount=20.0)
    trips_df = trips(
        half_hour,
        make_trip(end=30, miles=195.0, amount=20.0),
        make_trip(end=181),
        make_trip(start=None),
    )
    null_time_row = (None, None, 0, 1, None, None, None)
    assert collect_multiset(activity.compute_earnings_per_hour(trips_df)) == Counter(
        [(6, 0, 1, 2, 4, 40, 10), null_time_row]
    )
    lenient = activity.compute_earnings_per_hour(trips_df, most_miles=195)
    assert collect_multiset(lenient) == Counter(
        [(6, 0, 2, 1, 0.2, 40, 200), null_time_row]
    )


def test_vendor_tariffs_match_least_squares_fit(trips):
    vendor_trips = [
        make_trip(miles=m, amount=a) for m, a in [(1, 5), (2, 9), (3, 10), (101, 1)]
    ]
    tariffs = fares.fit_vendor_tariffs(
        trips(*vendor_trips, make_trip(2), make_trip(2, amount=6.0))
    )
    assert collect_multiset(tariffs) == Counter([(1, 3, 3.0, 2.5), (2, 2, None, None)])


def test_cash_tips_are_imputed_from_card_tip_rate_by_zone(trips):
    def make_trip_with_tip(vendor, zone, payment_type, fare, tip):
        return (
            *make_trip(vendor, pu=zone, paid=payment_type, amount=fare + tip)[:9],
            fare,
            tip,
        )

    card = make_trip_with_tip(1, 1, 1, 10.0, 3.0), make_trip_with_tip(
        1, None, 1, 30.0, 1.0
    )
    cash = (
        make_trip_with_tip(2, 1, 2, 20.0, 0.0),
        make_trip_with_tip(2, 2, 2, 20.0, 0.0),
        make_trip_with_tip(2, None, 2, 10.0, 0.0),
    )
    assert collect_multiset(
        tips.estimate_unrecorded_tips(
            trips(*card, *cash, make_trip_with_tip(2, 1, 2, 9.0, 1.0))
        )
    ) == Counter([(1, 2, 0.1, 0.0, 22.0, 22.0), (2, 4, None, 6 + 2 + 1, 15.0, 17.25)])


def test_top_words_are_ranked_per_category(corpus):
    expected = [
        ("adverb", "quickly", 1, 1),
        ("noun", "king", 3, 1),
        ("verb", "love", 1, 1),
    ]
    assert sorted(rows(frequency.get_top_words_per_category(*corpus, n=1))) == expected


def test_lexicon_usage_counts_every_word_form(spark, corpus):
    usage = collect_multiset(
        coverage.compute_lexicon_usage(corpus[0], make_english_lists(spark))
    )
    expected_used = [
        ("king", "n", 2, 2, 3),
        ("man", "n", 3, 1, 2),
        ("love", "v", 4, 1, 1),
    ]
    expected_used += [
        ("good", "n", 2, 1, 1),
        ("good", "a", 1, 1, 1),
        ("quickly", "r", 1, 1, 1),
    ]
    assert {row for row in usage if row[-1]} == set(expected_used)
    assert ("leaf", "n", 3, 0, 0) in usage and len(usage) == 13
