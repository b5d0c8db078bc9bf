"""Individual transformations from the trip jobs, exposed so each can be inspected in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last

from farelex.functions import amounts
from farelex.functions.trips import (
    SURCHARGE_RATE,
    distance_centimiles,
    total_amount_cents,
    is_canceled,
    has_positive_distance,
)
from farelex.operators.frames import union_all
from farelex.operators.ranking import add_rank
from farelex.plans import inputs
from farelex.plans.inputs import (
    AMOUNT_SQL,
    CLEANED_TRIPS_SQL,
    DELIVERIES_SQL,
    IS_CANCELED_SQL,
    REPORT_COLUMNS_SQL,
    SUMS_SQL,
)
from farelex.plans.vendor_reports import (
    COHORT_TRIPS_TEMPLATE,
    EARNINGS_PER_MONTH_SQL,
    VENDOR_AVERAGES_SQL,
    VENDOR_RANKING_MONTH_TEMPLATE,
)
from farelex.sources import trip_files
from farelex.trips import cleaning, cohort, earnings
from farelex.trips.totals import (
    VENDOR_MONTH_KEYS,
    build_earnings_columns,
    compute_trip_totals,
    compute_yearly_totals,
)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the column names of reissued files, preserving column order and types."""
    return trip_files.rename_columns(inputs.load_raw_reissues(spark, data_dir))


RENAMED_REISSUES_SQL = """
SELECT * RENAME (vendorid AS vendor_id, tpep_pickup_datetime AS pickup_ts,
    tpep_dropoff_datetime AS dropoff_ts, pulocationid AS pu_location_id,
    dolocationid AS do_location_id)
FROM trip_reissues
"""


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the trip columns used by the reports."""
    return trip_files.select_report_columns(inputs.load_raw_trips(spark, data_dir))


NARROWED_TRIPS_SQL = f"SELECT {REPORT_COLUMNS_SQL} FROM taxi_trips"


def drop_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ``file_month``, which the monthly source files do not contain."""
    return inputs.load_raw_trips(spark, data_dir).drop("file_month")


UNTAGGED_TRIPS_SQL = "SELECT * EXCLUDE (file_month) FROM taxi_trips"


def tag_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set ``file_month`` to the literal ``year``, so monthly reports aggregate the whole year."""
    return trip_files.tag_month(inputs.load_raw_trips(spark, data_dir), "year")


TRIPS_UNDER_ONE_LABEL_SQL = "SELECT * REPLACE ('year' AS file_month) FROM taxi_trips"


def union_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the report columns of all original and reissued files by name, keeping duplicates."""
    trip_dfs = [
        inputs.load_raw_trips(spark, data_dir),
        inputs.load_raw_reissues(spark, data_dir),
    ]
    return trip_files.select_report_columns(
        union_all(map(trip_files.conform_trips, trip_dfs))
    )


STACKED_MONTHS_SQL = f"SELECT {REPORT_COLUMNS_SQL} FROM ({DELIVERIES_SQL})"


def recode_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode unrecorded payment types as cash in the raw trips."""
    return cleaning.recode_payment_type(inputs.load_raw_trips(spark, data_dir))


RECODED_PAYMENTS_SQL = """
SELECT * REPLACE (if(payment_type = 0, 2, payment_type) AS payment_type) FROM taxi_trips
"""


def zero_no_charge_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the total amount to zero for raw no-charge trips."""
    return cleaning.zero_no_charge_amount(inputs.load_raw_trips(spark, data_dir))


ZEROED_AMOUNTS_SQL = """
SELECT * REPLACE (if(payment_type = 3, 0, total_amount) AS total_amount) FROM taxi_trips
"""


def abs_negative_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace negative total amounts in the raw trips with their absolute values."""
    return cleaning.abs_negative_amount(inputs.load_raw_trips(spark, data_dir))


UNSIGNED_AMOUNTS_SQL = (
    "SELECT * REPLACE (abs(total_amount) AS total_amount) FROM taxi_trips"
)


def swap_reversed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap the timestamps of raw trips whose pickup is later than their dropoff."""
    return cleaning.swap_reversed_timestamps(inputs.load_raw_trips(spark, data_dir))


ORDERED_TIMES_SQL = """
SELECT * REPLACE (
    if(pickup_ts > dropoff_ts, dropoff_ts, pickup_ts) AS pickup_ts,
    if(pickup_ts > dropoff_ts, pickup_ts, dropoff_ts) AS dropoff_ts)
FROM taxi_trips
"""


def reset_instant_trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the distance to zero for raw trips with zero duration."""
    return cleaning.reset_instant_trip_distance(inputs.load_raw_trips(spark, data_dir))


RESET_DISTANCES_SQL = """
SELECT * REPLACE (if(pickup_ts = dropoff_ts, 0, trip_distance) AS trip_distance) FROM taxi_trips
"""


def reset_instant_trip_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the dropoff location to the pickup location for raw trips with zero duration."""
    return cleaning.reset_instant_trip_location(inputs.load_raw_trips(spark, data_dir))


RESET_LOCATIONS_SQL = """
SELECT * REPLACE (if(pickup_ts = dropoff_ts, pu_location_id, do_location_id) AS do_location_id)
FROM taxi_trips
"""


def filter_moving_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw trips with a positive distance."""
    return inputs.load_raw_trips(spark, data_dir).filter(has_positive_distance())


MOVING_TRIPS_SQL = "SELECT * FROM taxi_trips WHERE trip_distance > 0"


def filter_canceled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned trips classified as canceled."""
    return inputs.load_cleaned_trips(spark, data_dir).filter(is_canceled())


CANCELED_TRIPS_SQL = f"SELECT * FROM ({CLEANED_TRIPS_SQL}) WHERE {IS_CANCELED_SQL}"


def gains_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute earnings per mile for each cleaned trip; null if the distance is zero or null."""
    ratio = amounts.earnings_per_mile(
        total_amount_cents(), distance_centimiles()
    ).alias("gains_per_mile")
    trips = inputs.load_cleaned_trips(spark, data_dir)
    return trips.select(*VENDOR_MONTH_KEYS, "total_amount", "trip_distance", ratio)


TRIP_GAINS_PER_MILE_SQL = f"""
SELECT vendor_id, file_month, total_amount, trip_distance,
    round(total_amount * 100) / nullif(round(trip_distance * 100), 0) AS gains_per_mile
FROM ({CLEANED_TRIPS_SQL})
"""


def scale_and_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw amount and its rounded value with 2% added, for any sign or payment type."""
    factor = 1 + amounts.exact(SURCHARGE_RATE)
    scaled_cents = amounts.scale_and_round(
        total_amount_cents(), factor.numerator, factor.denominator
    )
    return inputs.load_raw_trips(spark, data_dir).select(
        *VENDOR_MONTH_KEYS,
        "total_amount",
        amounts.from_hundredths(scaled_cents).alias("scaled_amount"),
    )


SCALED_AMOUNTS_SQL = f"""
SELECT vendor_id, file_month, total_amount, round({AMOUNT_SQL} * 1.02, 2)::DOUBLE AS scaled_amount
FROM taxi_trips
"""


def count_by_vendor_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by vendor and month."""
    return inputs.load_monthly_totals(spark, data_dir).select(
        *VENDOR_MONTH_KEYS, "trips"
    )


VENDOR_MONTH_COUNTS_SQL = """
SELECT vendor_id, file_month, count(*) AS trips FROM taxi_trips GROUP BY ALL
"""


def sum_by_vendor_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum earnings and distance by vendor and month over all cleaned trips."""
    totals = inputs.load_monthly_totals(spark, data_dir)
    return totals.select(*VENDOR_MONTH_KEYS, *build_earnings_columns()).drop(
        "average_gains"
    )


VENDOR_MONTH_SUMS_SQL = f"""
SELECT vendor_id, file_month, {SUMS_SQL} FROM ({CLEANED_TRIPS_SQL}) GROUP BY ALL
"""


def sum_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum earnings and distance by vendor over the year."""
    totals = compute_yearly_totals(inputs.load_monthly_totals(spark, data_dir))
    return totals.select("vendor_id", *build_earnings_columns()).drop("average_gains")


VENDOR_SUMS_SQL = (
    f"SELECT vendor_id, {SUMS_SQL} FROM ({CLEANED_TRIPS_SQL}) GROUP BY ALL"
)


def attach_overall_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-null vendor average with the overall average and an above-average flag."""
    averages = cohort.compute_vendor_averages(
        inputs.load_monthly_totals(spark, data_dir)
    )
    return averages.select("vendor_id", "vendor_avg", "total_avg", "above").dropna(
        subset="vendor_avg"
    )


COMPARED_AVERAGES_SQL = (
    f"SELECT * FROM ({VENDOR_AVERAGES_SQL}) WHERE vendor_avg IS NOT NULL"
)


def vendor_average_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean of monthly earnings per mile for each vendor."""
    return attach_overall_average(spark, data_dir).select("vendor_id", "vendor_avg")


VENDOR_AVERAGE_GAINS_SQL = (
    f"SELECT vendor_id, vendor_avg FROM ({COMPARED_AVERAGES_SQL})"
)


def overall_average_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean of earnings per mile over all vendor-months."""
    return attach_overall_average(spark, data_dir).agg(
        F.max("total_avg").alias("total_avg")
    )


OVERALL_AVERAGE_GAINS_SQL = f"""
SELECT favg(average_gains) AS total_avg FROM ({EARNINGS_PER_MONTH_SQL})
"""


def join_cohort_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw trips of above-average vendors, computing the averages on uncleaned data."""
    return cohort.get_cohort_trips(inputs.load_raw_trips(spark, data_dir))


RAW_COHORT_TRIPS_SQL = COHORT_TRIPS_TEMPLATE.format(trips="FROM taxi_trips")


def sort_vendor_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort and rank the vendor-month totals by vendor and month."""
    return add_rank(sum_by_vendor_month(spark, data_dir), VENDOR_MONTH_KEYS)


SUMS_IN_KEY_ORDER_SQL = f"""
SELECT *, row_number() OVER (ORDER BY vendor_id NULLS FIRST, file_month) AS rank
FROM ({VENDOR_MONTH_SUMS_SQL})
"""


def sort_metric_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort and rank all vendors by total distance, descending."""
    return add_rank(
        sum_by_vendor(spark, data_dir), [desc_nulls_last("distance"), "vendor_id"]
    )


VENDORS_BY_DISTANCE_SQL = f"""
SELECT *, row_number() OVER (ORDER BY distance DESC NULLS LAST, vendor_id NULLS FIRST) AS rank
FROM ({VENDOR_SUMS_SQL})
"""


def sort_month_then_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vendors by earnings per mile within each month, using raw trips."""
    return earnings.vendor_ranking_month(
        compute_trip_totals(inputs.load_raw_trips(spark, data_dir))
    )


RAW_RANKING_MONTH_SQL = VENDOR_RANKING_MONTH_TEMPLATE.format(trips="FROM taxi_trips")
