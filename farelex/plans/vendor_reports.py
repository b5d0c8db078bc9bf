"""Queries for the individual vendor reports, computed on cleaned trips."""

from pyspark.sql import DataFrame, SparkSession

from farelex.plans import inputs
from farelex.plans.inputs import (
    CANCELED_COUNT_SQL,
    CLEANED_TRIPS_SQL,
    EARNINGS_SQL,
    IS_CANCELED_SQL,
    REPORT_COLUMNS_SQL,
)
from farelex.trips import cohort, confidence, earnings


def earnings_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute earnings per mile by vendor and month over trips with a positive distance."""
    return earnings.earnings_per_month(inputs.load_monthly_totals(spark, data_dir))


EARNINGS_PER_MONTH_TEMPLATE = f"""
SELECT vendor_id, file_month, {EARNINGS_SQL} FROM ({{trips}}) WHERE trip_distance > 0 GROUP BY ALL
"""
EARNINGS_PER_MONTH_SQL = EARNINGS_PER_MONTH_TEMPLATE.format(trips=CLEANED_TRIPS_SQL)


def above_average_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendors whose mean monthly earnings per mile exceed the overall mean."""
    return cohort.get_above_average_vendors(inputs.load_monthly_totals(spark, data_dir))


VENDOR_AVERAGES_TEMPLATE = f"""
WITH months AS ({EARNINGS_PER_MONTH_TEMPLATE})
SELECT *, coalesce(vendor_avg - total_avg > 1e-13 * abs(total_avg), false) AS above
FROM (
    SELECT vendor_id, favg(average_gains) AS vendor_avg,
        (SELECT favg(average_gains) FROM months) AS total_avg
    FROM months GROUP BY vendor_id)
"""
VENDOR_AVERAGES_SQL = VENDOR_AVERAGES_TEMPLATE.format(trips=CLEANED_TRIPS_SQL)
ABOVE_AVERAGE_VENDORS_SQL = (
    f"SELECT * EXCLUDE (above) FROM ({VENDOR_AVERAGES_SQL}) WHERE above"
)


def cohort_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's probability of being above average by bootstrapping the trips."""
    return confidence.bootstrap_cohort_confidence(
        inputs.load_cleaned_trips(spark, data_dir)
    )


def cohort_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned trips of above-average vendors with the vendor and overall means."""
    return cohort.get_cohort_trips(inputs.load_cleaned_trips(spark, data_dir))


COHORT_TRIPS_TEMPLATE = f"""
SELECT {REPORT_COLUMNS_SQL}, vendor_avg, total_avg
FROM ({{trips}}) JOIN ({VENDOR_AVERAGES_TEMPLATE}) USING (vendor_id) WHERE above
"""
COHORT_TRIPS_SQL = COHORT_TRIPS_TEMPLATE.format(trips=CLEANED_TRIPS_SQL)


def canceled_trips_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count canceled trips by above-average vendor and month, omitting zero counts."""
    return cohort.canceled_trips_per_month(inputs.load_monthly_totals(spark, data_dir))


CANCELED_TRIPS_PER_MONTH_TEMPLATE = f"""
SELECT vendor_id, file_month, count(*) AS canceled_trips
FROM ({COHORT_TRIPS_TEMPLATE}) WHERE {IS_CANCELED_SQL} GROUP BY ALL
"""
CANCELED_TRIPS_PER_MONTH_SQL = CANCELED_TRIPS_PER_MONTH_TEMPLATE.format(
    trips=CLEANED_TRIPS_SQL
)


def average_canceled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean monthly cancellations per above-average vendor, excluding months with none."""
    return cohort.average_canceled_trips(canceled_trips_per_month(spark, data_dir))


AVERAGE_CANCELED_TRIPS_TEMPLATE = f"""
SELECT vendor_id, sum(canceled_trips) / count(*) AS avg_canceled_trips
FROM ({CANCELED_TRIPS_PER_MONTH_TEMPLATE}) GROUP BY ALL
"""
AVERAGE_CANCELED_TRIPS_SQL = AVERAGE_CANCELED_TRIPS_TEMPLATE.format(
    trips=CLEANED_TRIPS_SQL
)


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly cancellation rate of each above-average vendor."""
    return cohort.cancellation_rate(inputs.load_monthly_totals(spark, data_dir))


CANCELLATION_RATE_SQL = f"""
SELECT vendor_id, file_month, count(*) AS trips, {CANCELED_COUNT_SQL} AS canceled_trips,
    canceled_trips / trips AS rate
FROM ({COHORT_TRIPS_SQL}) GROUP BY vendor_id, file_month
"""


def vendor_ranking_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all vendors by earnings per mile over the year."""
    return earnings.vendor_ranking_year(inputs.load_monthly_totals(spark, data_dir))


VENDOR_RANKING_YEAR_TEMPLATE = f"""
SELECT *, row_number() OVER (ORDER BY average_gains DESC NULLS LAST, vendor_id NULLS FIRST) AS rank
FROM (SELECT vendor_id, {EARNINGS_SQL} FROM ({{trips}}) GROUP BY ALL)
"""
VENDOR_RANKING_YEAR_SQL = VENDOR_RANKING_YEAR_TEMPLATE.format(trips=CLEANED_TRIPS_SQL)


def vendor_ranking_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all vendors by earnings per mile within each month."""
    return earnings.vendor_ranking_month(inputs.load_monthly_totals(spark, data_dir))


VENDOR_RANKING_MONTH_TEMPLATE = f"""
SELECT *, row_number() OVER (
    PARTITION BY file_month ORDER BY average_gains DESC NULLS LAST, vendor_id NULLS FIRST) AS rank
FROM (SELECT vendor_id, file_month, {EARNINGS_SQL} FROM ({{trips}}) GROUP BY ALL)
"""
VENDOR_RANKING_MONTH_SQL = VENDOR_RANKING_MONTH_TEMPLATE.format(trips=CLEANED_TRIPS_SQL)


def top_distance_vendors_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return earnings per mile for the top ten vendors by distance over the year."""
    return earnings.get_top_distance_vendors_yearly(
        inputs.load_monthly_totals(spark, data_dir)
    )


TOP_DISTANCE_VENDORS_YEAR_SQL = f"""
SELECT *, row_number() OVER (ORDER BY distance DESC NULLS LAST, vendor_id NULLS FIRST) AS rank
FROM (SELECT vendor_id, {EARNINGS_SQL} FROM ({CLEANED_TRIPS_SQL}) GROUP BY ALL)
QUALIFY rank <= 10
"""


def top_distance_vendors_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return earnings per mile for the top ten vendors by distance in each month."""
    return earnings.get_top_distance_vendors_monthly(
        inputs.load_monthly_totals(spark, data_dir)
    )


TOP_DISTANCE_VENDORS_MONTH_SQL = f"""
SELECT *, row_number() OVER (
    PARTITION BY file_month ORDER BY distance DESC NULLS LAST, vendor_id NULLS FIRST) AS rank
FROM (SELECT vendor_id, file_month, {EARNINGS_SQL} FROM ({CLEANED_TRIPS_SQL}) GROUP BY ALL)
QUALIFY rank <= 10
"""


def vendor_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly earnings per mile with previous-month, all-vendor and year-to-date values."""
    return earnings.compute_vendor_month_trend(
        inputs.load_monthly_totals(spark, data_dir)
    )


VENDOR_MONTH_TREND_SQL = f"""
SELECT vendor_id, file_month, average_gains,
    if(lag(file_month) OVER own = file_month - 1, lag(average_gains) OVER own, NULL)
        AS previous_average_gains,
    sum(round(gains * 100)) OVER market / sum(round(distance * 100)) OVER market
        AS month_average_gains,
    sum(round(gains * 100)) OVER own / sum(round(distance * 100)) OVER own AS ytd_average_gains
FROM ({EARNINGS_PER_MONTH_SQL})
WINDOW own AS (PARTITION BY vendor_id ORDER BY file_month), market AS (PARTITION BY file_month)
"""


def earnings_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute earnings per mile over a cube of vendor, month and payment type."""
    return earnings.compute_earnings_subtotals(
        inputs.load_cleaned_trips(spark, data_dir)
    )


EARNINGS_SUBTOTALS_SQL = f"""
SELECT grouping(vendor_id) = 0 AS by_vendor, grouping(file_month) = 0 AS by_month,
    grouping(payment_type) = 0 AS by_payment, vendor_id, file_month, payment_type,
    count(*) AS trips, {EARNINGS_SQL}
FROM ({CLEANED_TRIPS_SQL}) WHERE trip_distance > 0
GROUP BY CUBE (vendor_id, file_month, payment_type) HAVING trips > 0
"""
