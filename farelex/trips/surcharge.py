"""Apply a card payment surcharge, rounded to cents per trip, and measure its effect on reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, when

from farelex.functions.amounts import (
    Number,
    from_hundredths,
    earnings_per_mile,
    scale_and_round,
    sum_or_zero,
)
from farelex.functions.trips import (
    CARD,
    SURCHARGE_RATE,
    distance_centimiles,
    total_amount_cents,
    has_positive_distance,
    surcharged_cents,
)
from farelex.operators.checkpoints import checkpoint
from farelex.operators.frames import global_aggregate
from farelex.trips.cohort import (
    is_in_cohort,
    mean_monthly_cancellations,
    compute_vendor_averages,
)
from farelex.trips.earnings import vendor_rankings
from farelex.trips.totals import (
    VENDOR_MONTH_KEYS,
    compute_scenario_totals,
    build_sum_columns,
)

BASE = "base"
SURCHARGED = "surcharged"

BASIS_POINTS = 10_000
SWEEP_RATES_BP = tuple(range(0, 501, 50))


def apply_card_surcharge(
    trips: DataFrame,
    rate: Number = SURCHARGE_RATE,
    payment_type: int = CARD,
    into: str = "total_amount",
) -> DataFrame:
    """Surcharge ``payment_type`` trips by ``rate`` and write all amounts to column ``into``."""
    surcharged_amount = from_hundredths(surcharged_cents(rate, payment_type))
    amount = when(col("payment_type") == payment_type, surcharged_amount).otherwise(
        col("total_amount")
    )
    return trips.withColumn(into, amount)


def compute_surcharge_totals(
    trips: DataFrame, rate: Number = SURCHARGE_RATE
) -> DataFrame:
    """Compute vendor-month totals for the ``base`` and ``surcharged`` scenarios."""
    return compute_scenario_totals(
        trips, {BASE: total_amount_cents(), SURCHARGED: surcharged_cents(rate)}
    )


def compute_surcharge_effect_on_earnings(
    trips: DataFrame, rate: Number = SURCHARGE_RATE
) -> DataFrame:
    """Compare base and surcharged monthly earnings per mile for trips with positive distance."""
    cents_before = total_amount_cents()
    cents_after = surcharged_cents(rate)
    total_distance = F.sum(distance_centimiles())
    return (
        trips.filter(has_positive_distance())
        .groupBy(*VENDOR_MONTH_KEYS)
        .agg(
            count_if(col("payment_type") == CARD).alias("card_trips"),
            from_hundredths(sum_or_zero(cents_after - cents_before)).alias(
                "surcharge_total"
            ),
            earnings_per_mile(F.sum(cents_before), total_distance).alias(
                "average_gains"
            ),
            earnings_per_mile(F.sum(cents_after), total_distance).alias(
                "surcharged_average_gains"
            ),
        )
    )


def compute_surcharge_cohort_changes(
    trips: DataFrame, rate: Number = SURCHARGE_RATE
) -> DataFrame:
    """Return vendors that enter, leave or stay in the above-average cohort under the surcharge."""
    averages = compute_vendor_averages(
        compute_surcharge_totals(trips, rate),
        mean_monthly_cancellations(),
        by=["scenario"],
    )
    in_cohort_before = _pick_scenario_value(BASE, is_in_cohort())
    in_cohort_after = _pick_scenario_value(SURCHARGED, is_in_cohort())
    status = (
        when(in_cohort_before & in_cohort_after, "stays")
        .when(in_cohort_after, "enters")
        .when(in_cohort_before, "leaves")
    )
    vendors = averages.groupBy("vendor_id").agg(
        status.alias("status"),
        _pick_scenario_value(BASE, col("vendor_avg")).alias("vendor_avg"),
        _pick_scenario_value(SURCHARGED, col("vendor_avg")).alias(
            "surcharged_vendor_avg"
        ),
        F.max("avg_canceled_trips").alias("avg_canceled_trips"),
    )
    return vendors.filter(isnotnull("status"))


def compute_surcharge_rank_shift(
    trips: DataFrame, rate: Number = SURCHARGE_RATE
) -> DataFrame:
    """Compute each vendor's rank change per month and for the year (null ``file_month``)."""
    rankings = vendor_rankings(
        checkpoint(compute_surcharge_totals(trips, rate)), by=["scenario"]
    )
    average_gains = col("average_gains")
    rank = col("rank")
    pivoted = rankings.groupBy(*VENDOR_MONTH_KEYS).agg(
        _pick_scenario_value(BASE, average_gains).alias("average_gains"),
        _pick_scenario_value(BASE, rank).alias("rank"),
        _pick_scenario_value(SURCHARGED, average_gains).alias(
            "surcharged_average_gains"
        ),
        _pick_scenario_value(SURCHARGED, rank).alias("surcharged_rank"),
    )
    return pivoted.withColumn("places_gained", rank - col("surcharged_rank"))


def sweep_surcharge_rates(
    trips: DataFrame, rates_bp: Sequence[int] = SWEEP_RATES_BP
) -> DataFrame:
    """Compute added revenue, overall earnings per mile and cohort metrics for each rate.

    Rates are given in basis points and are all evaluated in a single pass over the trips.
    """
    is_card = col("payment_type") == CARD
    base_cents = col("cents")

    def build_price_column(rate_bp: int) -> Column:
        scaled_cents = scale_and_round(base_cents, BASIS_POINTS + rate_bp, BASIS_POINTS)
        return when(is_card, scaled_cents).otherwise(base_cents)

    prices = {
        rate_bp: build_price_column(rate_bp) for rate_bp in sorted({0, *rates_bp})
    }
    vendors = compute_vendor_averages(
        compute_scenario_totals(trips, prices),
        *build_sum_columns("cents", "canceled_trips"),
        by=["scenario"],
    ).withColumnRenamed("scenario", "rate_bp")
    base_total_cents = global_aggregate(
        vendors.filter(col("rate_bp") == 0), F.sum("cents")
    )
    rate_metrics = vendors.groupBy("rate_bp").agg(
        F.sum("cents").alias("cents"),
        F.max("total_avg").alias("total_avg"),
        count_if(is_in_cohort()).alias("cohort_vendors"),
        F.sum(when(is_in_cohort(), col("canceled_trips"))).alias(
            "cohort_canceled_trips"
        ),
    )
    rates = trips.sparkSession.tvf.explode(lit(sorted(set(rates_bp)))).toDF("rate_bp")
    sweep = rates.join(rate_metrics, "rate_bp", "left").select(
        "rate_bp",
        from_hundredths(col("cents") - base_total_cents).alias("surcharge_total"),
        "total_avg",
        "cohort_vendors",
        "cohort_canceled_trips",
    )
    return sweep.fillna(
        0, ["surcharge_total", "cohort_vendors", "cohort_canceled_trips"]
    )


def _pick_scenario_value(scenario: str, value: Column) -> Column:
    """Build an aggregate that selects ``value`` from a group's single row for ``scenario``."""
    return F.max(when(col("scenario") == scenario, value))
