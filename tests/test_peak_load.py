"""Tests for peak load shuffle volume, skew handling and independence from time slot boundaries."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from farelex.trips import activity
from tests.builders import (
    make_timestamp,
    collect_multiset,
    make_df,
    count_rows_shuffled,
    make_trip,
)


@pytest.mark.parametrize("fleet_trips", [0, 2_000])
def test_each_trip_is_shuffled_about_once(spark, fleet_trips):
    data = [make_trip(n % 100, start=n * 7, end=n * 7 + 20) for n in range(2_000)]
    data += [make_trip(100, start=n * 15, end=n * 15 + 20) for n in range(fleet_trips)]
    peaks = activity.compute_vendor_peak_load(make_df(spark, "taxi_trips", data))
    assert len(data) <= count_rows_shuffled(peaks) < 1.1 * len(data)


def test_skewed_day_is_spread_across_partitions(spark, monkeypatch):
    original_slot_peaks = activity.slot_peaks
    captured = []

    def spy(*args):
        captured.append(original_slot_peaks(*args))
        return captured[0]

    monkeypatch.setattr(activity, "slot_peaks", spy)
    starts = [n / 2 for n in range(2_800)] + [day * 1_440 for day in range(2, 202)]
    activity.compute_vendor_peak_load(
        make_df(spark, "taxi_trips", [make_trip(1, 1, n, n + 40) for n in starts])
    )
    partition_sizes = [
        size
        for _, size in captured[0].groupBy(spark_partition_id()).sum("trips").collect()
    ]
    assert sum(partition_sizes) == 3_000 and max(partition_sizes) < 3_000 / 4


@pytest.mark.parametrize(
    "task_groups, most_fleets", [(1, 9), (8, 9), (8, 1), (1_000, 99)]
)
def test_peak_load_matches_brute_force_on_edge_cases(
    spark, monkeypatch, task_groups, most_fleets
):
    monkeypatch.setattr(activity, "TASK_GROUPS", task_groups)
    monkeypatch.setattr(activity, "MOST_FLEETS", most_fleets)
    # Synthetic trips around a DST transition, including back-to-back and duplicate trips,
    # negative, zero and multi-day durations, and null vendors or timestamps.
    rng, records = random.Random(0), [
        (1, None, 5),
        (1, 5, None),
        (50, 5, 5),
        (2, -(10**7), 10**7),
    ]
    for _ in range(1_500):
        vendor = rng.choice([None, 1, 1, 2**40, rng.randrange(2, 40)])
        start = 70 * 1_440 + 15 * rng.randrange(400)
        records.append(
            (vendor, start, start + rng.choice([-15, 0, 0.5, 15, 30, 1_440, 5_000]))
        )
    records += records[::3]
    valid_records = {
        record for record in records if None not in record and record[1] < record[2]
    }

    def compute_expected_peak(vendor):
        intervals = sorted(
            (start, end)
            for trip_vendor, start, end in valid_records
            if trip_vendor == vendor
        )
        loads = [
            sum(start <= instant < end for start, end in intervals)
            for instant, _ in intervals
        ]
        return (
            vendor,
            len(intervals),
            max(loads),
            make_timestamp(intervals[loads.index(max(loads))][0]),
        )

    trips = make_df(
        spark,
        "taxi_trips",
        [make_trip(vendor, 1, *interval) for vendor, *interval in records],
    )
    assert collect_multiset(activity.compute_vendor_peak_load(trips)) == Counter(
        map(compute_expected_peak, {record[0] for record in valid_records})
    )
