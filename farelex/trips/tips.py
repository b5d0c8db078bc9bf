"""Estimate cash tips, which meters never record, from card tip rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from farelex.functions.amounts import (
    from_hundredths,
    to_hundredths,
    earnings_per_mile,
    sum_or_zero,
)
from farelex.functions.trips import (
    CARD,
    CASH,
    distance_centimiles,
    total_amount_cents,
    has_distance_and_amount,
)
from farelex.operators.checkpoints import checkpoint
from farelex.operators.frames import global_aggregate
from farelex.operators.lookup import Lookup
from farelex.trips.totals import build_sum_columns


def estimate_unrecorded_tips(trips: DataFrame) -> DataFrame:
    """Compute each vendor's tip rate, ``missing_tips``, and raw and adjusted earnings per mile.

    Tips for untipped cash trips are imputed from the card tip rate of the pickup zone, falling
    back to the overall card tip rate if the zone is unknown or has no card trips.
    """
    payment_type = col("payment_type")
    fare = to_hundredths("fare_amount")
    tip = to_hundredths("tip_amount")
    valid_trips = trips.filter(
        payment_type.isin(CARD, CASH)
        & has_distance_and_amount()
        & (fare > 0)
        & (tip >= 0)
    )
    totals = checkpoint(
        valid_trips.groupBy("vendor_id", "pu_location_id").agg(
            count("*").alias("trips"),
            F.sum(total_amount_cents()).alias("cents"),
            F.sum(distance_centimiles()).alias("centimiles"),
            F.sum(when(payment_type == CARD, tip)).alias("card_tips"),
            F.sum(when(payment_type == CARD, fare)).alias("card_fares"),
            sum_or_zero(when((payment_type == CASH) & (tip == 0), fare)).alias(
                "untipped_fares"
            ),
        )
    )
    zone_rates = totals.groupBy("pu_location_id").agg(_tip_rate().alias("zone_rate"))
    imputed_rate = coalesce(
        "zone_rate", global_aggregate(totals, _tip_rate()), lit(0.0)
    )
    totals_with_rates = Lookup(zone_rates, ["pu_location_id"]).attach(totals, "left")
    vendor_totals = (
        totals_with_rates.withColumn("missing", col("untipped_fares") * imputed_rate)
        .groupBy("vendor_id")
        .agg(
            *build_sum_columns("trips", "cents", "centimiles", "missing"),
            _tip_rate().alias("tip_rate")
        )
    )
    return vendor_totals.select(
        "vendor_id",
        "trips",
        "tip_rate",
        from_hundredths("missing").alias("missing_tips"),
        earnings_per_mile().alias("average_gains"),
        earnings_per_mile(col("cents") + col("missing")).alias(
            "adjusted_average_gains"
        ),
    )


def _tip_rate() -> Column:
    return try_divide(F.sum("card_tips"), F.sum("card_fares"))
