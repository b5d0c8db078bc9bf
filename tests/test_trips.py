"""Tests for trip transformations against hand-computed results."""

from collections import Counter
from decimal import Decimal

import pytest

from farelex.sources.tables import read_table
from farelex.trips import (
    activity,
    cleaning,
    cohort,
    earnings,
    quality,
    routes,
    surcharge,
)
from farelex.trips.estimates import compute_trimmed_earnings_per_mile
from farelex.trips.rate_search import find_surcharge_rate_for_target
from farelex.trips.totals import compute_trip_totals
from tests.builders import (
    EDGE_TRIPS,
    make_timestamp,
    collect_multiset,
    make_df,
    rows,
    make_trip,
)


@pytest.fixture
def trips_of(spark):
    return lambda data: make_df(spark, "taxi_trips", data)


@pytest.fixture
def edge_trips(trips_of):
    return cleaning.clean_trips(trips_of(EDGE_TRIPS))


def test_cleaning_modifies_only_invalid_trips(edge_trips):
    expected = list(EDGE_TRIPS)
    expected[1] = make_trip(1, 1, 660, 690, 6.0, 10, 30, 2, 30.0)
    expected[2] = make_trip(1, 1, 720, 720, 0.0, 10, 10, 2, 5.0)
    expected[3] = make_trip(1, 1, 780, 780, 0.0, 15, 15, 3, 0.0)
    expected[12] = make_trip(1, 3, 1080, 1080, 0.0, None, None, 2, None)
    assert rows(edge_trips) == expected


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned = cleaning.clean_trips(read_table(spark, awkward_dir, "taxi_trips"))
    assert collect_multiset(cleaning.clean_trips(cleaned)) == collect_multiset(cleaned)
    assert set(rows(cleaning.audit_cleaning(cleaned), "changed_trips")) == {(0,)}
    assert cleaned.filter("total_amount < 0 OR pickup_ts > dropoff_ts").isEmpty()


def test_null_vendor_counts_toward_average_but_is_excluded_from_cohort_trips(
    edge_trips,
):
    vendors = cohort.get_above_average_vendors(compute_trip_totals(edge_trips))
    assert collect_multiset(vendors) == Counter([(1, 6.0, 5.998), (None, 6.0, 5.998)])
    assert collect_multiset(cohort.get_cohort_trips(edge_trips), "vendor_id") == {
        (1,): 8
    }


def test_cancellation_rate_includes_months_without_cancellations(edge_trips):
    rates = cohort.cancellation_rate(compute_trip_totals(edge_trips))
    assert collect_multiset(rates) == Counter(
        [(1, 1, 4, 2, 0.5), (1, 2, 2, 1, 0.5), (1, 3, 2, 0, 0.0)]
    )


def test_top_distance_vendors_accept_custom_top_n(edge_trips):
    totals = compute_trip_totals(edge_trips)
    yearly = earnings.get_top_distance_vendors_yearly(totals, 1)
    assert rows(yearly, "vendor_id", "distance") == [(1, 13.0)]
    monthly = earnings.get_top_distance_vendors_monthly(totals, 1)
    assert collect_multiset(monthly, "file_month", "distance") == Counter(
        [(1, 10.0), (2, 2.0), (3, 1.0)]
    )


@pytest.mark.parametrize(
    "months_by_vendor",
    [
        {1: [(0.1, 0.07), (1.1, 0.03), (123.45, 0.7), (5.0, 3.0)]},
        {vendor: [(0.1, 1.0)] * vendor for vendor in range(1, 12)},
        {1: [(2.0, 3.0), (2.0, 3.0), (1.0, 6.0)], 2: [(1.0, 2.0)]},
    ],
    ids=["lone vendor", "one flat rate", "thirds against a half"],
)
def test_mathematically_equal_means_are_not_above_average(trips_of, months_by_vendor):
    data = [
        make_trip(vendor, month, amount=amount, miles=miles)
        for vendor, months in months_by_vendor.items()
        for month, (amount, miles) in enumerate(months, 1)
    ]
    assert (
        rows(cohort.get_above_average_vendors(compute_trip_totals(trips_of(data))))
        == []
    )


def test_above_average_detects_difference_below_double_precision(trips_of):
    data = [
        make_trip(1, amount=2e6 + 0.01, miles=2e6),
        make_trip(2, amount=2e6 + 0.02, miles=2e6 + 0.01),
    ]
    assert rows(
        cohort.get_above_average_vendors(compute_trip_totals(trips_of(data))),
        "vendor_id",
    ) == [(1,)]


def test_ranking_breaks_ties_by_vendor_and_puts_zero_total_distance_last(trips_of):
    data = [
        make_trip(3, amount=0.9, miles=0.3),
        make_trip(2, amount=0.3, miles=0.1),
        make_trip(None, amount=3.0),
    ]
    data += [make_trip(1, miles=miles) for miles in (0.1, 0.2, -0.3)]
    data += [make_trip(5, amount=0.0), make_trip(4, amount=0.0, miles=-1.0)]
    ranking = earnings.vendor_ranking_year(compute_trip_totals(trips_of(data)))
    assert rows(ranking, "vendor_id", "average_gains", "rank") == [
        (None, 3.0, 1),
        (2, 3.0, 2),
        (3, 3.0, 3),
        (4, 0.0, 4),
        (5, 0.0, 5),
        (1, None, 6),
    ]


def test_surcharge_accepts_custom_rate_and_payment_type(trips_of):
    data = [
        make_trip(paid=payment_type, amount=1.25) for payment_type in (1, 2, None)
    ] + [make_trip(paid=2, amount=None)]
    surcharged = surcharge.apply_card_surcharge(
        trips_of(data), rate="0.1", payment_type=2
    )
    assert rows(surcharged, "total_amount") == [(1.25,), (1.38,), (1.25,), (None,)]


def test_surcharge_can_change_cohort_membership(edge_trips):
    changes = surcharge.compute_surcharge_cohort_changes(edge_trips)
    assert sorted(rows(changes)) == [
        (1, "leaves", 6.0, 6.013333, 1.5),
        (2, "enters", 5.99, 6.11, 1.0),
    ]


def test_sweep_reports_only_requested_rates(edge_trips):
    assert rows(surcharge.sweep_surcharge_rates(edge_trips, [200])) == [
        (200, 1.63, 6.03, 1, 1)
    ]


@pytest.mark.parametrize("target", ["0.02", "0.333"])
def test_rate_search_matches_brute_force(trips_of, target):
    card_cents = {
        1: [1, 1, 1, 3],
        2: [1999, 250, 250, 7],
        3: [10],
        4: [1] * 40 + [900],
        5: [2],
    }
    cash_cents = {1: 0, 2: 1500, 3: 490, 4: 100, 5: 900}
    data = [
        make_trip(v, paid=1, amount=c / 100)
        for v, fares in card_cents.items()
        for c in fares
    ]
    data += [
        make_trip(vendor, amount=cents / 100) for vendor, cents in cash_cents.items()
    ]

    def find_min_rate(vendor):
        target_cents = Decimal(target) * (sum(card_cents[vendor]) + cash_cents[vendor])
        for rate_bp in range(10_001):
            surcharge_cents = sum(
                (fare * rate_bp + 5_000) // 10_000 for fare in card_cents[vendor]
            )
            if surcharge_cents >= target_cents:
                return vendor, rate_bp, surcharge_cents / 100
        return vendor, None, None

    actual = find_surcharge_rate_for_target(trips_of(data), target)
    assert collect_multiset(
        actual, "vendor_id", "rate_bp", "surcharge_total"
    ) == Counter(map(find_min_rate, card_cents))


def test_peak_load_counts_overlaps_across_midnight_but_not_adjacent_or_duplicate_trips(
    trips_of,
):
    intervals = [
        (0, 10),
        (10, 20),
        (10, 20),
        (1430, 4400),
        (1435, 1450),
        (4330, 4340),
        (5, 5),
    ]
    peaks = activity.compute_vendor_peak_load(
        trips_of([make_trip(start=start, end=end) for start, end in intervals])
    )
    assert rows(peaks) == [(1, 5, 2, make_timestamp(1435))]


@pytest.mark.parametrize("gap", [7, 60, 2000])
def test_gap_equal_to_threshold_continues_shift(trips_of, gap):
    pickups = [1430, 1430 + gap, 1430 + 2 * gap + 1e-4]
    shifts = activity.vendor_shifts(
        trips_of([make_trip(start=minute) for minute in pickups]), gap
    )
    assert collect_multiset(shifts, "first_pickup_ts", "trips") == Counter(
        [(make_timestamp(1430), 2), (make_timestamp(pickups[2]), 1)]
    )


def test_each_charge_is_refunded_at_most_once(trips_of):
    data = [
        make_trip(None, pu=None, amount=amount)
        for amount in (9.5, -9.5, -9.5, -2.0, 3.0)
    ]
    assert rows(quality.match_refunds(trips_of(data))) == [(None, 3, 1, 9.5, 11.5)]


def test_distance_exactly_at_threshold_is_not_an_outlier(trips_of):
    data = [make_trip(miles=miles) for miles in (0.09, 0.1, 0.2, 0.4, 0.9, 0.91)]
    outliers = routes.find_route_distance_outliers(trips_of(data))
    assert collect_multiset(outliers, "trip_distance", "route_median") == Counter(
        [(0.09, 0.3), (0.91, 0.3)]
    )


def test_trimming_removes_outliers_iteratively_up_to_pass_limit(trips_of):
    data = [make_trip(miles=miles) for miles in [1.0] * 14 + [1.1, 5.0, 9000.0]] + [
        make_trip(2)
    ]
    columns = "vendor_id", "trips", "kept_trips", "rounds"
    trimmed = compute_trimmed_earnings_per_mile(trips_of(data))
    assert collect_multiset(trimmed, *columns) == Counter(
        [(1, 17, 14, 3), (2, 1, 1, 0)]
    )
    two_pass_result = compute_trimmed_earnings_per_mile(trips_of(data), passes=2)
    assert collect_multiset(two_pass_result, *columns) == Counter(
        [(1, 17, 15, 2), (2, 1, 1, 0)]
    )
