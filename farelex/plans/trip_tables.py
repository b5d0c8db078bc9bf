"""Queries that load, publish and maintain trip tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelex.jobs import trip_tables
from farelex.plans import inputs
from farelex.plans.inputs import (
    CANCELED_COUNT_SQL,
    CLEANED_TRIPS_TEMPLATE,
    CLEANED_TRIPS_SQL,
    DELIVERIES_SQL,
    SUMS_SQL,
)
from farelex.sources.tables import get_table_path
from farelex.sources.trip_files import (
    FIRST_ISSUE,
    Delivery,
    reorder_columns,
    read_trip_file,
)


def scan_parquet_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a Parquet file in the publisher's schema and conform it to the standard trip schema."""
    return reorder_columns(
        read_trip_file(spark, get_table_path(data_dir, "trip_reissues"))
    )


def union_trip_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union original and reissued trips without cleaning them or dropping superseded rows."""
    return inputs.load_deliveries(spark, data_dir)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the trips and publish them as a table partitioned by month."""
    store = inputs.create_scratch_store(spark, "clean-trips")
    return trip_tables.publish_clean_trips(
        inputs.load_raw_trips(spark, data_dir), store
    )


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine trips that remain invalid after cleaning and return them with failure reasons."""
    store = inputs.create_scratch_store(spark, "validated-trips")
    return trip_tables.quarantine_trips(inputs.load_raw_trips(spark, data_dir), store)


QUARANTINED_TRIPS_SQL = f"""
SELECT *, concat_ws(',',
    if(vendor_id IS NULL, 'no_vendor', NULL),
    if(pickup_ts IS NULL OR dropoff_ts IS NULL, 'no_time', NULL),
    if(trip_distance >= 0, NULL, 'bad_distance'),
    if(pu_location_id IS NULL OR do_location_id IS NULL, 'no_location', NULL),
    if(payment_type IS NULL, 'no_payment', NULL),
    if(total_amount IS NULL, 'no_amount', NULL)) AS reasons
FROM ({CLEANED_TRIPS_SQL}) WHERE reasons <> ''
"""


def replace_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored trip table after overwriting the partition of each reissued month."""
    store = inputs.create_scratch_store(spark, "current-trips")
    for delivery in _load_delivery_batches(spark, data_dir):
        trip_tables.replace_reissued_months(delivery, store)
    return store.read(trip_tables.CURRENT_TRIPS)


NEWEST_ISSUES_SQL = f"""
FROM ({DELIVERIES_SQL}) QUALIFY issue_no = max(issue_no) OVER (PARTITION BY file_month)
"""


def upsert_vendor_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored vendor-month totals of cleaned trips after upserting the reissues."""
    store = inputs.create_scratch_store(spark, "month-totals")
    for delivery in _load_delivery_batches(spark, data_dir):
        trip_tables.upsert_month_totals(delivery, store)
    return store.read(trip_tables.MONTH_TOTALS)


NEWEST_ISSUE_TOTALS_SQL = f"""
SELECT vendor_id, file_month, issue_no, count(*) AS trips, {SUMS_SQL},
    {CANCELED_COUNT_SQL} AS canceled_trips
FROM ({CLEANED_TRIPS_TEMPLATE.format(trips=NEWEST_ISSUES_SQL)}) GROUP BY ALL
"""


def _load_delivery_batches(spark: SparkSession, data_dir: str) -> list[Delivery]:
    """Load the deliveries as two batches: the original issues, then the reissues."""
    trips = inputs.load_deliveries(spark, data_dir)
    is_first_issue = col("issue_no") == FIRST_ISSUE
    return [
        Delivery.of_table(trips.filter(is_first_issue)),
        Delivery.of_table(trips.filter(~is_first_issue)),
    ]
