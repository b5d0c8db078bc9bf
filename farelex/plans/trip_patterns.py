"""Queries for trip patterns by location and time, and for earnings estimates."""

from pyspark.sql import DataFrame, SparkSession

from farelex.jobs.trip_tables import publish_vendor_sketches
from farelex.plans import inputs
from farelex.plans.inputs import (
    AMOUNT_SQL,
    CANCELED_COUNT_SQL,
    CLEANED_TRIPS_SQL,
    DISTANCE_SQL,
    IS_CANCELED_SQL,
    PER_MILE_SQL,
)
from farelex.trips import activity, estimates, routes, tips

PRICED_MOVING_TRIPS_SQL = f"""
FROM ({CLEANED_TRIPS_SQL}) WHERE trip_distance > 0 AND total_amount IS NOT NULL
"""
ROUTED_MOVING_TRIPS_SQL = f"""
{PRICED_MOVING_TRIPS_SQL} AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
"""


def vendor_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's top three routes by revenue, with all-vendor earnings per mile."""
    return routes.get_vendor_top_routes(inputs.load_cleaned_trips(spark, data_dir))


VENDOR_TOP_ROUTES_SQL = f"""
WITH rides AS ({ROUTED_MOVING_TRIPS_SQL})
SELECT *, row_number() OVER (
    PARTITION BY vendor_id ORDER BY gains DESC, pu_location_id, do_location_id) AS rank
FROM (
    SELECT vendor_id, pu_location_id, do_location_id, count(*) AS trips,
        sum({AMOUNT_SQL})::DOUBLE AS gains, {PER_MILE_SQL} AS average_gains
    FROM rides GROUP BY ALL)
JOIN (
    SELECT pu_location_id, do_location_id, {PER_MILE_SQL} AS route_average_gains
    FROM rides GROUP BY ALL) USING (pu_location_id, do_location_id)
QUALIFY rank <= 3
"""


def cancellation_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate canceled trips and their charges by pickup zone and hour."""
    return routes.find_cancellation_hotspots(inputs.load_cleaned_trips(spark, data_dir))


CANCELLATION_HOTSPOTS_SQL = f"""
SELECT *, canceled_trips / trips AS rate,
    rate / nullif(sum(canceled_trips) OVER () / sum(trips) OVER (), 0) AS lift
FROM (
    SELECT pu_location_id, hour(pickup_ts)::INT AS pickup_hour, count(*) AS trips,
        {CANCELED_COUNT_SQL} AS canceled_trips,
        coalesce(sum({AMOUNT_SQL}) FILTER ({IS_CANCELED_SQL}), 0)::DOUBLE AS canceled_amount
    FROM ({CLEANED_TRIPS_SQL})
    WHERE pickup_ts IS NOT NULL AND pu_location_id IS NOT NULL GROUP BY ALL)
"""


def zone_expected_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected earnings per mile over ten consecutive trips starting from each zone."""
    return routes.compute_zone_expected_earnings(
        inputs.load_cleaned_trips(spark, data_dir)
    )


ZONE_EXPECTED_EARNINGS_SQL = f"""
WITH RECURSIVE rides AS MATERIALIZED ({ROUTED_MOVING_TRIPS_SQL}),
zones AS (SELECT pu_location_id AS location_id FROM rides UNION SELECT do_location_id FROM rides),
chain AS (
    SELECT location_id, 0::BIGINT AS departures, 0::DOUBLE AS expected_gains,
        0::DOUBLE AS expected_distance, 0 AS step FROM zones
    UNION ALL
    SELECT here.location_id, count(pu_location_id),
        coalesce(favg(total_amount + there.expected_gains), 0),
        coalesce(favg(trip_distance + there.expected_distance), 0), here.step + 1
    FROM chain here
    LEFT JOIN rides ON pu_location_id = here.location_id
    LEFT JOIN chain there ON do_location_id = there.location_id
    WHERE here.step < 10 GROUP BY here.location_id, here.step)
SELECT * EXCLUDE (step), expected_gains / nullif(expected_distance, 0) AS average_gains
FROM chain WHERE step = 10
"""


def earnings_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute earnings and miles per metered hour, by weekday and pickup hour."""
    return activity.compute_earnings_per_hour(
        inputs.load_cleaned_trips(spark, data_dir)
    )


EARNINGS_PER_HOUR_SQL = f"""
WITH judged AS (
    SELECT *, date_sub('second', pickup_ts, dropoff_ts) AS metered,
        total_amount IS NOT NULL AND trip_distance > 0 AND trip_distance <= 100
            AND metered BETWEEN 1 AND 10800 AS counts
    FROM ({CLEANED_TRIPS_SQL}))
SELECT isodow(pickup_ts)::INT AS weekday, hour(pickup_ts)::INT AS pickup_hour,
    count(seconds) AS trips, count(*) - count(seconds) AS left_out_trips,
    {PER_MILE_SQL} AS average_gains,
    sum({AMOUNT_SQL})::DOUBLE / (sum(seconds) / 3600) AS gains_per_hour,
    sum({DISTANCE_SQL})::DOUBLE / (sum(seconds) / 3600) AS miles_per_hour
FROM (
    SELECT pickup_ts, if(counts, total_amount, NULL) AS total_amount,
        if(counts, trip_distance, NULL) AS trip_distance, if(counts, metered, NULL) AS seconds
    FROM judged)
GROUP BY ALL
"""


def unrecorded_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's unrecorded cash tips and tip-adjusted earnings per mile."""
    return tips.estimate_unrecorded_tips(inputs.load_cleaned_trips(spark, data_dir))


UNRECORDED_TIPS_SQL = f"""
WITH kept AS (
    SELECT *, if(payment_type = 1, tip_amount, NULL) AS tip,
        if(payment_type = 1, fare_amount, NULL) AS fare
    {PRICED_MOVING_TRIPS_SQL} AND payment_type IN (1, 2) AND fare_amount > 0 AND tip_amount >= 0),
rated AS (
    SELECT *, coalesce(if(pu_location_id IS NULL, NULL, sum(tip) OVER here / sum(fare) OVER here),
        sum(tip) OVER () / sum(fare) OVER (), 0) AS rate
    FROM kept WINDOW here AS (PARTITION BY pu_location_id))
SELECT vendor_id, count(*) AS trips, sum(tip) / sum(fare) AS tip_rate,
    sum(if(payment_type = 2 AND tip_amount = 0, fare_amount * rate, 0)) AS missing_tips,
    {PER_MILE_SQL} AS average_gains,
    (sum(total_amount) + missing_tips) / sum(trip_distance) AS adjusted_average_gains
FROM rated GROUP BY vendor_id
"""


def vendor_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's peak concurrent trips, to distinguish fleets from single taxis."""
    return activity.compute_vendor_peak_load(inputs.load_cleaned_trips(spark, data_dir))


VENDOR_PEAK_LOAD_SQL = f"""
WITH rides AS (
    SELECT DISTINCT vendor_id, pickup_ts, dropoff_ts FROM ({CLEANED_TRIPS_SQL})
    WHERE vendor_id IS NOT NULL AND pickup_ts < dropoff_ts),
loads AS (
    SELECT *, sum(change) OVER (PARTITION BY vendor_id ORDER BY ts)::BIGINT AS under_way
    FROM (SELECT vendor_id, pickup_ts AS ts, 1 AS change FROM rides
        UNION ALL SELECT vendor_id, dropoff_ts, -1 FROM rides))
SELECT vendor_id, count(*) // 2 AS trips, max(under_way) AS peak_trips,
    first(ts ORDER BY under_way DESC, ts) AS peak_ts
FROM loads GROUP BY ALL
"""


def vendor_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vendor's trips into shifts, splitting on pickup gaps of over an hour."""
    return activity.vendor_shifts(inputs.load_cleaned_trips(spark, data_dir))


MOVING_TRIP_MEASURES_SQL = f"""
SELECT * REPLACE (
    if(trip_distance > 0, total_amount, NULL) AS total_amount,
    if(trip_distance > 0, trip_distance, NULL) AS trip_distance), {IS_CANCELED_SQL} AS canceled
FROM ({CLEANED_TRIPS_SQL})
"""
VENDOR_SHIFTS_SQL = f"""
WITH pauses AS (
    SELECT *, pickup_ts - lag(pickup_ts) OVER (PARTITION BY vendor_id ORDER BY pickup_ts) AS pause
    FROM ({MOVING_TRIP_MEASURES_SQL}) WHERE vendor_id IS NOT NULL AND pickup_ts IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 60 MINUTES)
        OVER (PARTITION BY vendor_id ORDER BY pickup_ts) AS shift
    FROM pauses)
SELECT vendor_id, min(pickup_ts) AS first_pickup_ts, max(pickup_ts) AS last_pickup_ts,
    count(*) AS trips, {PER_MILE_SQL} AS average_gains
FROM numbered GROUP BY vendor_id, shift
"""


def trimmed_earnings_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's earnings per mile, excluding that vendor's distance outliers."""
    return estimates.compute_trimmed_earnings_per_mile(
        inputs.load_cleaned_trips(spark, data_dir)
    )


TRIMMED_EARNINGS_PER_MILE_SQL = f"""
WITH RECURSIVE remaining AS (
    SELECT vendor_id, trip_distance, total_amount, 0 AS passes {PRICED_MOVING_TRIPS_SQL}
    UNION ALL
    SELECT vendor_id, trip_distance, total_amount, passes + 1 FROM remaining WHERE passes < 10
    WINDOW own AS (PARTITION BY vendor_id)
    QUALIFY abs(ln(trip_distance) - avg(ln(trip_distance)) OVER own)
        <= 3 * coalesce(stddev_samp(ln(trip_distance)) OVER own, 0) + 1e-6)
SELECT vendor_id, max(size) AS trips, min(size) AS kept_trips,
    (count(DISTINCT size) - 1)::INT AS rounds, arg_max(ratio, passes) AS average_gains
FROM (SELECT vendor_id, passes, count(*) AS size, {PER_MILE_SQL} AS ratio
    FROM remaining GROUP BY ALL)
GROUP BY ALL
"""


def approx_amount_per_mile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of trip amount per mile for each vendor."""
    return estimates.estimate_amount_per_mile_quantiles(
        inputs.load_cleaned_trips(spark, data_dir)
    )


def approx_active_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vendors per zone by month and year from stored monthly sketches."""
    store = inputs.create_scratch_store(spark, "vendor-sketches")
    sketches = publish_vendor_sketches(inputs.load_raw_trips(spark, data_dir), store)
    return estimates.estimate_active_vendors(sketches)


def sampled_earnings_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's earnings per mile from a reproducible 10% sample of its trips."""
    return estimates.compute_sampled_earnings_per_mile(
        inputs.load_cleaned_trips(spark, data_dir)
    )
