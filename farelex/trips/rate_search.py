"""Search for the minimum card surcharge rate at which each vendor meets a revenue target.

Per-trip rounding makes revenue a step function of the rate, so the rate must be found by search.
The rounding error is at most half a cent per trip, which brackets the solution within a few basis
points for typical fares. Candidate rates in the bracket are then evaluated against the vendor's
histogram of card amounts rather than against individual trips.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from farelex.functions.amounts import (
    Number,
    exact,
    from_hundredths,
    scale_and_round,
    integer_divide,
)
from farelex.functions.trips import CARD, total_amount_cents
from farelex.operators.checkpoints import checkpoint
from farelex.operators.frames import union_all
from farelex.operators.lookup import Lookup
from farelex.trips.surcharge import BASIS_POINTS

RATES_PER_PASS = 32

_VENDOR_COLUMNS = ("vendor_id", "cents", "target")


def find_surcharge_rate_for_target(
    trips: DataFrame, target: Number = "0.02"
) -> DataFrame:
    """Find the lowest ``rate_bp`` that raises each vendor's revenue by the fraction ``target``.

    ``trips`` must be cleaned, so no amount is negative. Vendors without revenue are excluded. The
    rate and its ``surcharge_total`` are null if even a 100% surcharge misses the target.
    """
    target_fraction = exact(target)
    if target_fraction <= 0:
        raise ValueError(f"The target must be above 0, got {target}")
    card_fare = when(col("payment_type") == CARD, total_amount_cents()).alias("fare")
    histogram = checkpoint(
        trips.groupBy("vendor_id", card_fare).agg(
            count("*").alias("trips"), F.sum(total_amount_cents()).alias("paid")
        )
    )
    has_card_fare = col("fare") > 0
    ceil_numerator = F.sum("paid") * target_fraction.numerator + (
        target_fraction.denominator - 1
    )
    vendors = histogram.groupBy("vendor_id").agg(
        F.sum("paid").alias("cents"),
        integer_divide(ceil_numerator, target_fraction.denominator).alias("target"),
        F.sum(when(has_card_fare, col("paid")).otherwise(0)).alias("card_cents"),
        F.sum(when(has_card_fare, col("trips"))).alias("card_trips"),
    )
    vendors = vendors.filter(col("cents") > 0)
    is_feasible = col("card_cents") >= col("target")
    vendor_rates = _search_rates(
        histogram.filter(has_card_fare),
        _build_initial_brackets(vendors.filter(is_feasible)),
    )
    return union_all([vendor_rates, vendors.filter(~is_feasible)]).select(
        "vendor_id",
        from_hundredths("cents").alias("gains"),
        col("high").cast("int").alias("rate_bp"),
        from_hundredths("added").alias("surcharge_total"),
    )


def _build_initial_brackets(vendors: DataFrame) -> DataFrame:
    """Compute each vendor's search bounds, ``low`` and ``high``; ``high`` meets the target."""
    max_rounding_error = col("card_trips") / 2
    rate_per_cent = try_divide(lit(BASIS_POINTS), "card_cents")
    low = floor((col("target") - max_rounding_error) * rate_per_cent)
    high = floor((col("target") + max_rounding_error) * rate_per_cent) + 1
    return vendors.select(
        *_VENDOR_COLUMNS,
        greatest(low, lit(0)).alias("low"),
        least(high, lit(BASIS_POINTS)).alias("high"),
    )


def _search_rates(histogram: DataFrame, brackets: DataFrame) -> DataFrame:
    """Narrow each bracket to a single rate. Only vendors with very low fares need a second pass."""
    lookup = Lookup(brackets, ["vendor_id"], match_nulls=True)
    narrowed_brackets = checkpoint(_narrow_brackets(lookup.attach(histogram)))
    is_unresolved = col("low") < col("high")
    if narrowed_brackets.filter(is_unresolved).isEmpty():
        return narrowed_brackets
    remaining_rates = _search_rates(
        histogram, narrowed_brackets.filter(is_unresolved).drop("added")
    )
    return narrowed_brackets.filter(~is_unresolved).unionByName(remaining_rates)


def _narrow_brackets(fares: DataFrame) -> DataFrame:
    """Evaluate evenly spaced rates in each bracket and keep the interval containing the solution."""
    rate = col("rate")
    total_surcharge = col("added")
    surcharge_per_trip = scale_and_round(col("fare"), rate, BASIS_POINTS)
    candidates = (
        fares.withColumn("rate", explode(_build_candidate_rates()))
        .groupBy(*_VENDOR_COLUMNS, "low", "rate")
        .agg(F.sum(col("trips") * surcharge_per_trip).alias("added"))
    )
    meets_target = total_surcharge >= col("target")
    return candidates.groupBy(*_VENDOR_COLUMNS).agg(
        F.max(when(meets_target, col("low")).otherwise(rate + 1)).alias("low"),
        F.min(when(meets_target, rate)).alias("high"),
        F.min(when(meets_target, total_surcharge)).alias("added"),
    )


def _build_candidate_rates() -> Column:
    low, high = col("low"), col("high")
    step = integer_divide(high - low, RATES_PER_PASS) + 1
    return sequence(high, low, -step)
