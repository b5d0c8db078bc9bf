"""Queries that analyze the 2% card surcharge and apply it to the vendor reports."""

from pyspark.sql import DataFrame, SparkSession

from farelex.jobs import trip_reports
from farelex.plans import inputs
from farelex.plans.inputs import (
    AMOUNT_SQL,
    CANCELED_COUNT_SQL,
    CLEANED_TRIPS_SQL,
    IS_CANCELED_SQL,
    PER_MILE_SQL,
)
from farelex.plans.vendor_reports import (
    AVERAGE_CANCELED_TRIPS_TEMPLATE,
    CANCELED_TRIPS_PER_MONTH_TEMPLATE,
    EARNINGS_PER_MONTH_TEMPLATE,
    VENDOR_AVERAGES_TEMPLATE,
    VENDOR_AVERAGES_SQL,
    VENDOR_RANKING_MONTH_TEMPLATE,
    VENDOR_RANKING_MONTH_SQL,
    VENDOR_RANKING_YEAR_TEMPLATE,
    VENDOR_RANKING_YEAR_SQL,
)
from farelex.trips import cohort, earnings, rate_search, surcharge
from farelex.trips.totals import compute_trip_totals


def card_surcharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned trips with 2% added to each card payment, rounded to cents."""
    return surcharge.apply_card_surcharge(inputs.load_cleaned_trips(spark, data_dir))


SURCHARGED_TRIPS_TEMPLATE = f"""
SELECT * REPLACE (
    if(payment_type = 1, round({AMOUNT_SQL} * 1.02, 2)::DOUBLE, total_amount) AS total_amount)
FROM ({{trips}})
"""
SURCHARGED_TRIPS_SQL = SURCHARGED_TRIPS_TEMPLATE.format(trips=CLEANED_TRIPS_SQL)


def earnings_per_month_surcharged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly earnings per mile with the surcharge applied."""
    return earnings.earnings_per_month(
        compute_trip_totals(card_surcharge(spark, data_dir))
    )


def canceled_trips_surcharged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly cancellations for vendors with above-average surcharged earnings."""
    return cohort.canceled_trips_per_month(
        compute_trip_totals(card_surcharge(spark, data_dir))
    )


def average_canceled_surcharged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean monthly cancellations for vendors with above-average surcharged earnings."""
    return cohort.average_canceled_trips(canceled_trips_surcharged(spark, data_dir))


def vendor_ranking_year_surcharged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vendors over the year with the surcharge applied."""
    return earnings.vendor_ranking_year(
        compute_trip_totals(card_surcharge(spark, data_dir))
    )


def vendor_ranking_month_surcharged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vendors within each month with the surcharge applied."""
    return earnings.vendor_ranking_month(
        compute_trip_totals(card_surcharge(spark, data_dir))
    )


SURCHARGED_EARNINGS_SQL = EARNINGS_PER_MONTH_TEMPLATE.format(trips=SURCHARGED_TRIPS_SQL)
SURCHARGED_CANCELED_TRIPS_SQL = CANCELED_TRIPS_PER_MONTH_TEMPLATE.format(
    trips=SURCHARGED_TRIPS_SQL
)
SURCHARGED_AVERAGE_CANCELED_SQL = AVERAGE_CANCELED_TRIPS_TEMPLATE.format(
    trips=SURCHARGED_TRIPS_SQL
)
SURCHARGED_RANKING_YEAR_SQL = VENDOR_RANKING_YEAR_TEMPLATE.format(
    trips=SURCHARGED_TRIPS_SQL
)
SURCHARGED_RANKING_MONTH_SQL = VENDOR_RANKING_MONTH_TEMPLATE.format(
    trips=SURCHARGED_TRIPS_SQL
)


def all_vendor_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five vendor reports, with and without the surcharge, in one trip table scan."""
    return trip_reports.build_vendor_reports(
        inputs.load_cleaned_trips(spark, data_dir)
    ).stacked()


VENDOR_REPORTS_TEMPLATE = f"""
SELECT 'earnings_per_month' AS report, vendor_id, file_month, average_gains AS value,
    NULL::BIGINT AS rank FROM ({EARNINGS_PER_MONTH_TEMPLATE})
UNION ALL SELECT 'canceled_trips_per_month', vendor_id, file_month, canceled_trips, NULL
    FROM ({CANCELED_TRIPS_PER_MONTH_TEMPLATE})
UNION ALL SELECT 'average_canceled_trips', vendor_id, NULL, avg_canceled_trips, NULL
    FROM ({AVERAGE_CANCELED_TRIPS_TEMPLATE})
UNION ALL SELECT 'vendor_ranking_year', vendor_id, NULL, average_gains, rank
    FROM ({VENDOR_RANKING_YEAR_TEMPLATE})
UNION ALL SELECT 'vendor_ranking_month', vendor_id, file_month, average_gains, rank
    FROM ({VENDOR_RANKING_MONTH_TEMPLATE})
"""
SCENARIO_REPORTS_TEMPLATE = f"""
WITH base AS ({{trips}}), surcharged AS ({SURCHARGED_TRIPS_TEMPLATE.format(trips="FROM base")})
SELECT 'base' AS scenario, * FROM ({VENDOR_REPORTS_TEMPLATE.format(trips="FROM base")})
UNION ALL SELECT 'surcharged', * FROM ({VENDOR_REPORTS_TEMPLATE.format(trips="FROM surcharged")})
"""
ALL_VENDOR_REPORTS_SQL = SCENARIO_REPORTS_TEMPLATE.format(trips=CLEANED_TRIPS_SQL)


def surcharge_effect_on_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly earnings per mile before and after the surcharge."""
    return surcharge.compute_surcharge_effect_on_earnings(
        inputs.load_cleaned_trips(spark, data_dir)
    )


MOVING_CARD_TOTALS_TEMPLATE = f"""
SELECT vendor_id, file_month, count(*) FILTER (payment_type = 1) AS card_trips,
    sum({AMOUNT_SQL}) AS gains, {PER_MILE_SQL} AS average_gains
FROM ({{trips}}) WHERE trip_distance > 0 GROUP BY ALL
"""
SURCHARGE_EFFECT_ON_EARNINGS_SQL = f"""
SELECT b.vendor_id, b.file_month, b.card_trips,
    coalesce(s.gains - b.gains, 0)::DOUBLE AS surcharge_total,
    b.average_gains, s.average_gains AS surcharged_average_gains
FROM ({MOVING_CARD_TOTALS_TEMPLATE.format(trips=CLEANED_TRIPS_SQL)}) b
JOIN ({MOVING_CARD_TOTALS_TEMPLATE.format(trips=SURCHARGED_TRIPS_SQL)}) s
    ON b.vendor_id IS NOT DISTINCT FROM s.vendor_id AND b.file_month = s.file_month
"""


def surcharge_cohort_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vendors that enter, leave or stay in the above-average cohort under the surcharge."""
    return surcharge.compute_surcharge_cohort_changes(
        inputs.load_cleaned_trips(spark, data_dir)
    )


SURCHARGE_COHORT_CHANGES_SQL = f"""
SELECT vendor_id, if(b.above, if(s.above, 'stays', 'leaves'), 'enters') AS status,
    b.vendor_avg, s.vendor_avg AS surcharged_vendor_avg, avg_canceled_trips
FROM ({VENDOR_AVERAGES_SQL}) b
JOIN ({VENDOR_AVERAGES_TEMPLATE.format(trips=SURCHARGED_TRIPS_SQL)}) s USING (vendor_id)
LEFT JOIN (
    SELECT vendor_id, count(*) / count(DISTINCT file_month) AS avg_canceled_trips
    FROM ({CLEANED_TRIPS_SQL}) WHERE {IS_CANCELED_SQL} GROUP BY ALL) USING (vendor_id)
WHERE b.above OR s.above
"""


def surcharge_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many places each vendor gains in the rankings under the surcharge."""
    return surcharge.compute_surcharge_rank_shift(
        inputs.load_cleaned_trips(spark, data_dir)
    )


SURCHARGE_RANK_SHIFT_SQL = f"""
SELECT b.vendor_id, b.file_month, b.average_gains, b.rank,
    s.average_gains AS surcharged_average_gains, s.rank AS surcharged_rank,
    b.rank - s.rank AS places_gained
FROM (({VENDOR_RANKING_MONTH_SQL}) UNION ALL BY NAME ({VENDOR_RANKING_YEAR_SQL})) b
JOIN (({SURCHARGED_RANKING_MONTH_SQL}) UNION ALL BY NAME ({SURCHARGED_RANKING_YEAR_SQL})) s
    ON b.vendor_id IS NOT DISTINCT FROM s.vendor_id
    AND b.file_month IS NOT DISTINCT FROM s.file_month
"""


def surcharge_rate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare surcharge rates from 0% to 5% by revenue, earnings per mile and cohort."""
    return surcharge.sweep_surcharge_rates(inputs.load_cleaned_trips(spark, data_dir))


SURCHARGE_RATE_SWEEP_SQL = f"""
WITH priced AS (
    SELECT * REPLACE (
        if(payment_type = 1, round({AMOUNT_SQL} * (10000 + rate_bp) * 0.0001, 2), {AMOUNT_SQL})
            AS total_amount), {AMOUNT_SQL} AS base_amount
    FROM (SELECT *, unnest(range(0, 501, 50))::INT AS rate_bp FROM ({CLEANED_TRIPS_SQL}))),
months AS (
    SELECT rate_bp, vendor_id, file_month, {PER_MILE_SQL} AS ratio
    FROM priced WHERE trip_distance > 0 GROUP BY ALL),
vendors AS (
    SELECT *, vendor_avg - total_avg > 1e-13 * total_avg AS above
    FROM (SELECT rate_bp, vendor_id, sum(total_amount - base_amount) AS added,
        {CANCELED_COUNT_SQL} AS canceled FROM priced GROUP BY ALL)
    LEFT JOIN (SELECT rate_bp, vendor_id, favg(ratio) AS vendor_avg FROM months GROUP BY ALL)
        USING (rate_bp, vendor_id)
    LEFT JOIN (SELECT rate_bp, favg(ratio) AS total_avg FROM months GROUP BY ALL) USING (rate_bp))
SELECT rate_bp, coalesce(sum(added), 0)::DOUBLE AS surcharge_total, max(total_avg) AS total_avg,
    count(*) FILTER (above) AS cohort_vendors,
    coalesce(sum(canceled) FILTER (above), 0)::BIGINT AS cohort_canceled_trips
FROM (SELECT unnest(range(0, 501, 50))::INT AS rate_bp) LEFT JOIN vendors USING (rate_bp)
GROUP BY rate_bp
"""


def surcharge_rate_for_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest card surcharge rate that raises each vendor's yearly earnings by 2%."""
    return rate_search.find_surcharge_rate_for_target(
        inputs.load_cleaned_trips(spark, data_dir)
    )


SURCHARGE_RATE_FOR_TARGET_SQL = f"""
WITH RECURSIVE vendors AS (
    SELECT vendor_id, sum(cents) AS cents, list(cents) FILTER (payment_type = 1) AS fares
    FROM (SELECT *, ({AMOUNT_SQL} * 100)::BIGINT AS cents FROM ({CLEANED_TRIPS_SQL}))
    GROUP BY vendor_id HAVING sum(cents) > 0),
bisection AS (
    SELECT *, 0 AS low, 10001 AS high FROM vendors
    UNION ALL
    SELECT vendor_id, cents, fares, if(reached, low, middle + 1), if(reached, middle, high)
    FROM (
        SELECT *, list_sum([(f * middle + 5000) // 10000 FOR f IN fares]) * 50 >= cents AS reached
        FROM (SELECT *, (low + high) // 2 AS middle FROM bisection WHERE low < high)))
SELECT vendor_id, cents / 100 AS gains, rate_bp,
    list_sum([(f * rate_bp + 5000) // 10000 FOR f IN fares]) / 100 AS surcharge_total
FROM (SELECT *, nullif(high, 10001) AS rate_bp FROM bisection WHERE low = high)
"""
