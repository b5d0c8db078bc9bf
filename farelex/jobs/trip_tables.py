"""Jobs that publish trip tables and update them as new versions (issues) of monthly files arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from farelex.sources.store import Table, TableStore
from farelex.sources.trip_files import Delivery, IssuesByMonth
from farelex.trips.cleaning import clean_trips, find_invalid_trips, usable_trips
from farelex.trips.estimates import build_vendor_sketches
from farelex.trips.totals import (
    VENDOR_MONTH_KEYS,
    build_earnings_columns,
    compute_trip_totals,
)

CLEAN_TRIPS = Table("clean_trips", split_by="file_month")
ACCEPTED = Table("accepted", split_by="file_month")
QUARANTINE = Table("quarantine")
CURRENT_TRIPS = Table("current_trips", split_by="file_month")
MONTH_TOTALS = Table("vendor_month_totals", split_by="file_month")
VENDOR_SKETCHES = Table("vendor_sketches")


def publish_clean_trips(raw_trips: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite the table of cleaned trips, partitioned by month, and return its rows."""
    return store.publish(CLEAN_TRIPS, clean_trips(raw_trips))


def publish_vendor_sketches(trips: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite the table of vendor sketches per zone and month, and return its rows."""
    return store.publish(VENDOR_SKETCHES, build_vendor_sketches(trips))


def quarantine_trips(raw_trips: DataFrame, store: TableStore) -> DataFrame:
    """Clean trips, write valid and invalid rows to separate tables, and return the invalid rows.

    Nothing is published unless the combined row count of both tables matches the input row count.
    """
    trips = clean_trips(raw_trips)
    with store.update():
        store.replace(ACCEPTED, usable_trips(trips))
        store.replace(QUARANTINE, find_invalid_trips(trips))
        quarantine_df = store.read(QUARANTINE)
        output_count = (
            store.read(ACCEPTED).select().union(quarantine_df.select()).count()
        )
        input_count = raw_trips.count()
        if output_count != input_count:
            raise RuntimeError(f"Received {input_count} trips but saved {output_count}")
    return quarantine_df


def replace_reissued_months(delivery: Delivery, store: TableStore) -> IssuesByMonth:
    """Overwrite ``CURRENT_TRIPS`` partitions that have a newer file; return the applied versions."""
    return _upsert_newer_versions(delivery, store, CURRENT_TRIPS, lambda trips: trips)


def upsert_month_totals(delivery: Delivery, store: TableStore) -> IssuesByMonth:
    """Overwrite ``MONTH_TOTALS`` partitions that have a newer file; return the applied versions.

    Overwriting a whole month inserts new vendors, updates existing ones and deletes missing ones.
    """
    return _upsert_newer_versions(
        delivery, store, MONTH_TOTALS, _aggregate_month_totals
    )


def _aggregate_month_totals(raw_trips: DataFrame) -> DataFrame:
    keys = [*VENDOR_MONTH_KEYS, "issue_no"]
    totals = compute_trip_totals(clean_trips(raw_trips), keys)
    earnings, distance, _ = build_earnings_columns()
    return totals.select(*keys, "trips", earnings, distance, "canceled_trips")


def _upsert_newer_versions(
    delivery: Delivery,
    store: TableStore,
    table: Table,
    transform: Callable[[DataFrame], DataFrame],
) -> IssuesByMonth:
    """Load only files newer than their month's stored version, and overwrite only those partitions.

    Version metadata is committed with the data, so a duplicate or stale file is a no-op.
    """
    stored_versions = store.notes.get(table.name, {})
    new_versions = {
        month: version
        for month, version in delivery.issues.items()
        if str(month) not in stored_versions or version > stored_versions[str(month)]
    }
    if new_versions or not store.has(table):
        with store.update():
            store.replace(
                table, transform(delivery.load(new_versions)), parts=new_versions
            )
            store.notes[table.name] = stored_versions | {
                str(month): version for month, version in new_versions.items()
            }
    return new_versions
