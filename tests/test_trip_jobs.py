"""Tests for the trip batch jobs, including reruns and failure recovery."""

from itertools import permutations

import pytest

from farelex.jobs import trip_reports, trip_tables
from farelex.sources.folders import Folder
from farelex.sources.store import Table, TableStore
from farelex.sources.trip_files import Delivery
from tests.awkward_data import write_table
from tests.builders import EDGE_TRIPS, collect_multiset, make_df, rows, make_trip


@pytest.fixture
def month_files(tmp_path):
    paths = {month: tmp_path / f"{month}.parquet" for month in trip_reports.MONTHS}
    for month, path in paths.items():
        write_table(path, "taxi_trips", [row for row in EDGE_TRIPS if row[1] == month])
    return paths


@pytest.fixture
def issues(tmp_path):
    trips_by_revision = {
        (1, 0): [make_trip(1), make_trip(1)],
        (2, 0): [make_trip(1), make_trip(2)],
        (2, 1): [make_trip(3)],
        (2, 2): [make_trip(2, amount=-7.0), make_trip(4, end=0)],
        (1, 1): [],
    }
    paths = {key: tmp_path / f"{key[0]}-{key[1]}.parquet" for key in trips_by_revision}
    for key, data in trips_by_revision.items():
        write_table(paths[key], "taxi_trips", data)
    return paths


def test_yearly_job_builds_and_saves_ten_sorted_reports(spark, month_files, store):
    reports = trip_reports.build_yearly_reports(spark, list(month_files.values()))
    monthly_columns = "vendor_id", "file_month", "average_gains"
    assert rows(reports["base", "earnings_per_month"], *monthly_columns) == [
        (None, 1, 6.0),
        (1, 1, 5.0),
        (1, 2, 7.0),
        (1, 3, 6.0),
        (2, 1, 5.99),
    ]
    assert rows(
        reports["surcharged", "vendor_ranking_month"], *monthly_columns, "rank"
    ) == [
        (2, 1, 8.15, 1),
        (None, 1, 8.0, 2),
        (1, 1, 5.54, 3),
        (1, 2, 7.64, 1),
        (2, 2, None, 2),
        (1, 3, 6.0, 1),
    ]
    ranking = rows(reports["base", "vendor_ranking_year"], "vendor_id", "average_gains")
    assert ranking == [(2, 8.375), (None, 8.0), (1, 5.865385)]
    assert sorted(rows(reports["base", "canceled_trips_per_month"])) == [
        (1, 1, 2),
        (1, 2, 1),
    ]
    assert rows(reports["base", "average_canceled_trips"]) == [(1, 1.5)]
    assert rows(reports["surcharged", "canceled_trips_per_month"]) == [(2, 2, 1)]

    reports.save(store)
    assert len(reports) == 10
    for (scenario, name), report in reports.items():
        assert collect_multiset(
            store.read(Table(f"{scenario}_{name}"))
        ) == collect_multiset(report)


def test_yearly_job_requires_twelve_files(spark, month_files):
    with pytest.raises(ValueError, match="twelve"):
        trip_reports.build_yearly_reports(spark, [month_files[1]])


def test_preview_skips_cleaning_and_sorts_labels_lexicographically(spark, month_files):
    paths = {"january": month_files[1], "february": month_files[2]}
    report = trip_reports.build_preview_reports(spark, paths)[
        "base", "earnings_per_month"
    ]
    assert rows(report, "vendor_id", "month_label", "average_gains") == [
        (None, "january", 6.0),
        (1, "february", 7.0),
        (1, "january", -0.416667),
        (2, "january", 5.99),
    ]


def test_publish_clean_trips_is_idempotent(spark, store):
    for _ in range(2):
        published_trips = trip_tables.publish_clean_trips(
            make_df(spark, "taxi_trips", EDGE_TRIPS), store
        )
    assert published_trips.count() == len(EDGE_TRIPS)
    partition_dirs = {file.split("/")[-2] for file in published_trips.inputFiles()}
    assert partition_dirs == {"file_month=1", "file_month=2", "file_month=3"}


def test_quarantined_and_accepted_counts_reconcile_with_input(spark, store):
    quarantine = trip_tables.quarantine_trips(
        make_df(spark, "taxi_trips", EDGE_TRIPS), store
    )
    assert collect_multiset(quarantine, "reasons") == {
        ("no_time,no_payment",): 1,
        ("bad_distance",): 1,
        ("no_vendor",): 2,
        ("no_location,no_amount",): 1,
    }
    assert store.read(trip_tables.ACCEPTED).count() == len(EDGE_TRIPS) - 5


def test_row_count_mismatch_aborts_publish(spark, store, monkeypatch):
    monkeypatch.setattr(trip_tables, "usable_trips", lambda trips: trips)
    with pytest.raises(RuntimeError, match="13 trips but saved 18"):
        trip_tables.quarantine_trips(make_df(spark, "taxi_trips", EDGE_TRIPS), store)
    assert not store.has(trip_tables.ACCEPTED)


@pytest.mark.parametrize("order", list(permutations([(2, 0), (2, 1), (2, 2)])))
def test_keeps_latest_revision_regardless_of_arrival_order(spark, issues, store, order):
    for key in [(1, 0), *order, *order]:
        trip_tables.replace_reissued_months(
            Delivery.of_files(spark, {key: issues[key]}), store
        )
    current_trips = collect_multiset(
        store.read(trip_tables.CURRENT_TRIPS), "file_month", "issue_no", "vendor_id"
    )
    assert current_trips == {(1, 0, 1): 2, (2, 2, 2): 1, (2, 2, 4): 1}


def test_totals_upsert_resumes_without_rereading_processed_files(
    spark, issues, store, monkeypatch
):
    def run_upsert(paths):
        reopened_store = TableStore(spark, store.folder.path)
        applied_revisions = trip_tables.upsert_month_totals(
            Delivery.of_files(spark, paths), reopened_store
        )
        return applied_revisions, sorted(
            rows(reopened_store.read(trip_tables.MONTH_TOTALS))
        )

    run_upsert({key: issues[key] for key in [(1, 0), (2, 0)]})
    updated_paths = {
        (1, 0): "never/opened",
        (2, 0): "never/opened",
        (2, 2): issues[2, 2],
    }
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Folder, "create_text")
        run_upsert(updated_paths)
    expected_totals = [
        (1, 1, 0, 2, 10.0, 2.0, 0),
        (2, 2, 2, 1, 7.0, 1.0, 0),
        (4, 2, 2, 1, 5.0, 0.0, 1),
    ]
    assert run_upsert(updated_paths) == ({2: 2}, expected_totals)
    assert run_upsert(updated_paths) == ({}, expected_totals)
    assert run_upsert({(1, 1): issues[1, 1]}) == ({1: 1}, expected_totals[1:])
