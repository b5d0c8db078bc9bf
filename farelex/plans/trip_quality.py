"""Data quality queries for the trip files."""

from pyspark.sql import DataFrame, SparkSession

from farelex.plans import inputs
from farelex.plans.inputs import (
    AMOUNT_SQL,
    CANCELED_COUNT_SQL,
    CLEANED_TRIPS_TEMPLATE,
    CLEANED_TRIPS_SQL,
    DISTANCE_SQL,
    REPORT_COLUMNS_SQL,
)
from farelex.plans.trip_tables import NEWEST_ISSUES_SQL
from farelex.plans.vendor_reports import VENDOR_AVERAGES_TEMPLATE
from farelex.sources.tables import TRIP_TYPES
from farelex.trips import cleaning, quality, routes

FILE_YEAR = 2022


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw file's columns: null, distinct, zero and negative counts, min and max."""
    return quality.profile_trip_columns(inputs.load_raw_trips(spark, data_dir))


COLUMN_PROFILE_TEMPLATE = """
SELECT file_month, '{column}' AS column_name, count(*) AS row_count,
    count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
    if({measured}, count(*) FILTER ({number} = 0), NULL) AS zero_count,
    if({measured}, count(*) FILTER ({number} < 0), NULL) AS negative_count,
    min({number})::DOUBLE AS min_value, max({number})::DOUBLE AS max_value
FROM taxi_trips GROUP BY file_month
"""
TRIP_COLUMN_PROFILE_SQL = "UNION ALL".join(
    COLUMN_PROFILE_TEMPLATE.format(
        column=column,
        measured=column in quality.MEASURED_COLUMNS,
        number=column if column in quality.MEASURED_COLUMNS else "NULL",
    )
    for column in TRIP_TYPES
    if column != "file_month"
)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips changed by each cleaning rule, per monthly file."""
    return cleaning.audit_cleaning(inputs.load_raw_trips(spark, data_dir))


CLEANING_AUDIT_SQL = """
SELECT file_month, count(*) AS trips, count(*) FILTER (recoded) AS recoded_payment,
    count(*) FILTER (zeroed) AS zeroed_amount, count(*) FILTER (flipped) AS flipped_amount,
    count(*) FILTER (swapped) AS swapped_times, count(*) FILTER (stale) AS reset_distance,
    count(*) FILTER (moved) AS reset_location,
    count(*) FILTER (recoded OR zeroed OR flipped OR swapped OR stale OR moved) AS changed_trips
FROM (
    SELECT file_month, payment_type = 0 AS recoded,
        payment_type = 3 AND total_amount IS DISTINCT FROM 0 AS zeroed,
        payment_type IS DISTINCT FROM 3 AND total_amount < 0 AS flipped,
        pickup_ts > dropoff_ts AS swapped,
        pickup_ts = dropoff_ts AND trip_distance IS DISTINCT FROM 0 AS stale,
        pickup_ts = dropoff_ts AND pu_location_id IS DISTINCT FROM do_location_id AS moved
    FROM taxi_trips)
GROUP BY ALL
"""


def cleaning_effect_on_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vendor averages, cohort status and cancellations before and after cleaning."""
    return quality.compute_cleaning_effect_on_reports(
        inputs.load_raw_trips(spark, data_dir)
    )


VENDOR_COHORT_STATUS_TEMPLATE = f"""
SELECT c.*, vendor_avg, coalesce(above, false) AS above
FROM (SELECT vendor_id, {CANCELED_COUNT_SQL} AS canceled FROM ({{trips}}) GROUP BY ALL) c
LEFT JOIN ({VENDOR_AVERAGES_TEMPLATE}) a ON c.vendor_id IS NOT DISTINCT FROM a.vendor_id
"""
CLEANING_EFFECT_ON_REPORTS_SQL = f"""
SELECT r.vendor_id, r.vendor_avg AS raw_vendor_avg, c.vendor_avg AS clean_vendor_avg,
    r.above AS raw_above, c.above AS clean_above,
    r.canceled AS raw_canceled, c.canceled AS clean_canceled
FROM ({VENDOR_COHORT_STATUS_TEMPLATE.format(trips="FROM taxi_trips")}) r
JOIN ({VENDOR_COHORT_STATUS_TEMPLATE.format(trips=CLEANED_TRIPS_SQL)}) c
    ON r.vendor_id IS NOT DISTINCT FROM c.vendor_id
"""


def trips_outside_file_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count and revenue of trips picked up outside their file's month."""
    return quality.summarize_trips_outside_file_month(
        inputs.load_cleaned_trips(spark, data_dir), FILE_YEAR
    )


TRIPS_OUTSIDE_FILE_MONTH_SQL = f"""
SELECT file_month, pickup_month, months_late, count(*) AS trips, sum({AMOUNT_SQL})::DOUBLE AS gains
FROM (
    SELECT *, date_trunc('month', pickup_ts)::DATE AS pickup_month,
        date_diff('month', pickup_month, make_date({FILE_YEAR}, file_month, 1))::INT AS months_late
    FROM ({CLEANED_TRIPS_SQL}))
WHERE months_late IS DISTINCT FROM 0 GROUP BY ALL
"""


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vendor's negative amounts that match a charge (refunds, not sign errors)."""
    return quality.match_refunds(inputs.load_raw_trips(spark, data_dir))


MATCHED_REFUNDS_SQL = f"""
WITH copies AS (
    SELECT vendor_id, {AMOUNT_SQL} AS amount,
        row(vendor_id, pickup_ts, dropoff_ts, pu_location_id, do_location_id)::VARCHAR AS ride,
        row_number() OVER (PARTITION BY ride, amount) AS copy_no
    FROM taxi_trips)
SELECT r.vendor_id, count(*) AS negative_trips, count(c.amount) AS matched_refunds,
    coalesce(sum(c.amount), 0)::DOUBLE AS matched_amount,
    coalesce(sum(-r.amount) FILTER (c.amount IS NULL), 0)::DOUBLE AS unmatched_amount
FROM copies r
LEFT JOIN copies c ON c.ride = r.ride AND c.amount = -r.amount AND c.copy_no = r.copy_no
WHERE r.amount < 0 GROUP BY ALL
"""


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and sum the revenue they add, per vendor and month."""
    return quality.summarize_duplicate_trips(inputs.load_raw_trips(spark, data_dir))


NUMBERED_DUPLICATES_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY {", ".join(TRIP_TYPES)}) AS copy_no FROM taxi_trips
"""
REPEATED_TRIPS_SQL = f"""
SELECT vendor_id, file_month, count(*) AS trips, count(*) FILTER (copy_no > 1) AS repeated_trips,
    coalesce(sum({AMOUNT_SQL}) FILTER (copy_no > 1), 0)::DOUBLE AS repeated_gains
FROM ({CLEANED_TRIPS_TEMPLATE.format(trips=NUMBERED_DUPLICATES_SQL)}) GROUP BY ALL
"""


def reissue_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, removed and added rows in each month's latest reissue, per vendor."""
    return quality.diff_reissues(inputs.load_deliveries(spark, data_dir))


REISSUE_DIFFERENCES_SQL = f"""
WITH newest AS (SELECT {REPORT_COLUMNS_SQL} FROM ({NEWEST_ISSUES_SQL}) WHERE issue_no > 0),
oldest AS (
    SELECT {REPORT_COLUMNS_SQL} FROM taxi_trips WHERE file_month IN (SELECT file_month FROM newest))
SELECT file_month, vendor_id, count(*) FILTER (change = 0) AS kept_rows,
    count(*) FILTER (change = -1) AS removed_rows, count(*) FILTER (change = 1) AS added_rows,
    coalesce(sum(change * {AMOUNT_SQL}), 0)::DOUBLE AS amount_change
FROM (
    SELECT *, 0 AS change FROM (FROM oldest INTERSECT ALL FROM newest)
    UNION ALL SELECT *, -1 FROM (FROM oldest EXCEPT ALL FROM newest)
    UNION ALL SELECT *, 1 FROM (FROM newest EXCEPT ALL FROM oldest))
GROUP BY ALL
"""


def route_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose distance is over three times, or under a third of, the route median."""
    return routes.find_route_distance_outliers(
        inputs.load_cleaned_trips(spark, data_dir)
    )


ROUTE_DISTANCE_OUTLIERS_SQL = f"""
SELECT {REPORT_COLUMNS_SQL}, route_trips, usual / 100 AS route_median
FROM (
    SELECT *, ({DISTANCE_SQL} * 100)::BIGINT AS own, count(*) OVER route AS route_trips,
        median(({DISTANCE_SQL} * 100)::BIGINT) OVER route AS usual
    FROM ({CLEANED_TRIPS_SQL})
    WHERE trip_distance > 0 AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
    WINDOW route AS (PARTITION BY pu_location_id, do_location_id))
WHERE own > 3 * usual OR 3 * own < usual
"""
