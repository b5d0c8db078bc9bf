"""Row-level predicates and metrics for trips."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, lit, make_date, when

from farelex.functions.amounts import Number, exact, to_hundredths, scale_and_round

# Codes of the payment_type column.
NOT_RECORDED = 0
CARD = 1
CASH = 2
NO_CHARGE = 3

SURCHARGE_RATE = "0.02"

# Outlier thresholds: the estimates and models treat higher readings as meter faults.
MAX_PLAUSIBLE_MILES = 100
MAX_PLAUSIBLE_AMOUNT = 1000
MAX_PLAUSIBLE_MINUTES = 180


def total_amount_cents() -> Column:
    """Return the trip's total amount in cents."""
    return to_hundredths("total_amount")


def distance_centimiles() -> Column:
    """Return the trip's distance in hundredths of a mile."""
    return to_hundredths("trip_distance")


def trip_duration_seconds() -> Column:
    """Return whole seconds from pickup to drop-off, using the meter's timezone-naive timestamps."""
    return (col("dropoff_ts") - col("pickup_ts")).cast("long")


def surcharged_cents(rate: Number = SURCHARGE_RATE, payment_type: int = CARD) -> Column:
    """Return the total amount in cents, adding a surcharge of ``rate`` for ``payment_type`` trips."""
    factor = 1 + exact(rate)
    base_cents = total_amount_cents()
    adjusted_cents = scale_and_round(base_cents, factor.numerator, factor.denominator)
    return when(col("payment_type") == payment_type, adjusted_cents).otherwise(
        base_cents
    )


def has_positive_distance() -> Column:
    """Check whether the trip distance is positive."""
    return col("trip_distance") > 0


def has_distance_and_amount() -> Column:
    """Check whether the distance is positive and the total amount is non-null."""
    return has_positive_distance() & isnotnull("total_amount")


def has_plausible_distance() -> Column:
    """Check whether the distance is positive and at most ``MAX_PLAUSIBLE_MILES``."""
    return has_positive_distance() & (col("trip_distance") <= MAX_PLAUSIBLE_MILES)


def has_plausible_amount() -> Column:
    """Check whether the total amount is positive and at most ``MAX_PLAUSIBLE_AMOUNT``."""
    amount = col("total_amount")
    return (amount > 0) & (amount <= MAX_PLAUSIBLE_AMOUNT)


def has_plausible_duration() -> Column:
    """Check whether the duration is between one second and ``MAX_PLAUSIBLE_MINUTES``, inclusive."""
    return trip_duration_seconds().between(1, MAX_PLAUSIBLE_MINUTES * 60)


def has_route() -> Column:
    """Check whether the pickup and drop-off zones are both non-null."""
    return isnotnull("pu_location_id") & isnotnull("do_location_id")


def has_zero_duration() -> Column:
    """Check whether the pickup and drop-off timestamps are equal."""
    return col("pickup_ts") == col("dropoff_ts")


def is_canceled() -> Column:
    """Check for a canceled trip: zero duration, zero distance and the same start and end zone."""
    same_zone = col("pu_location_id") == col("do_location_id")
    return has_zero_duration() & (col("trip_distance") == 0) & same_zone


def file_month_start(year: int) -> Column:
    """Return the first day of the trip's source file month in the given year."""
    return make_date(lit(year), "file_month", lit(1))
