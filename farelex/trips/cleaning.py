"""Cleaning rules for inconsistent trip records. No rule adds or removes a row."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    equal_null,
    greatest,
    isnull,
    when,
)

from farelex.functions.trips import (
    CASH,
    NO_CHARGE,
    NOT_RECORDED,
    has_route,
    has_zero_duration,
)


def recode_payment_type(trips: DataFrame) -> DataFrame:
    """Recode the ``NOT_RECORDED`` payment type as cash."""
    payment_type = col("payment_type")
    recoded = when(payment_type == NOT_RECORDED, CASH).otherwise(payment_type)
    return trips.withColumn("payment_type", recoded)


def zero_no_charge_amount(trips: DataFrame) -> DataFrame:
    """Set the total amount of no-charge trips to zero."""
    amount = when(col("payment_type") == NO_CHARGE, 0.0).otherwise(col("total_amount"))
    return trips.withColumn("total_amount", amount)


def abs_negative_amount(trips: DataFrame) -> DataFrame:
    """Replace negative total amounts with their absolute value."""
    return trips.withColumn("total_amount", F.abs("total_amount"))


def swap_reversed_timestamps(trips: DataFrame) -> DataFrame:
    """Swap the pickup and drop-off timestamps when they are out of order.

    Avoids ``least`` and ``greatest`` because they skip nulls, which would turn a trip with one
    missing timestamp into a zero-duration trip.
    """
    pickup = col("pickup_ts")
    dropoff = col("dropoff_ts")
    is_reversed = pickup > dropoff
    return trips.withColumns(
        {
            "pickup_ts": when(is_reversed, dropoff).otherwise(pickup),
            "dropoff_ts": when(is_reversed, pickup).otherwise(dropoff),
        }
    )


def reset_instant_trip_distance(trips: DataFrame) -> DataFrame:
    """Reset the stale distance of zero-duration trips to zero."""
    distance = when(has_zero_duration(), 0.0).otherwise(col("trip_distance"))
    return trips.withColumn("trip_distance", distance)


def reset_instant_trip_location(trips: DataFrame) -> DataFrame:
    """Set the drop-off zone of zero-duration trips to the pickup zone."""
    zone = when(has_zero_duration(), col("pu_location_id")).otherwise(
        col("do_location_id")
    )
    return trips.withColumn("do_location_id", zone)


class Rule(NamedTuple):
    """A cleaning transform, its audit metric name and the column checked for changes."""

    apply: Callable[[DataFrame], DataFrame]
    name: str
    column: str


RULES = (
    Rule(recode_payment_type, "recoded_payment", "payment_type"),
    Rule(zero_no_charge_amount, "zeroed_amount", "total_amount"),
    Rule(abs_negative_amount, "flipped_amount", "total_amount"),
    Rule(swap_reversed_timestamps, "swapped_times", "pickup_ts"),
    Rule(reset_instant_trip_distance, "reset_distance", "trip_distance"),
    Rule(reset_instant_trip_location, "reset_location", "do_location_id"),
)


def clean_trips(trips: DataFrame) -> DataFrame:
    """Apply all ``RULES`` in order to a batch or streaming DataFrame. Cleaning is idempotent."""
    for rule in RULES:
        trips = rule.apply(trips)
    return trips


def audit_cleaning(raw_trips: DataFrame) -> DataFrame:
    """Count the trips modified by each rule, per monthly file."""
    trips = raw_trips
    for rule in RULES:
        trips = rule.apply(trips.withColumn("before", col(rule.column)))
        trips = trips.withColumn(rule.name, ~equal_null("before", rule.column))
    rule_names = [rule.name for rule in RULES]
    return trips.groupBy("file_month").agg(
        count("*").alias("trips"),
        *(count_if(name).alias(name) for name in rule_names),
        count_if(greatest(*rule_names)).alias("changed_trips"),
    )


def add_failure_reasons(trips: DataFrame) -> DataFrame:
    """Add ``reasons``: comma-separated validation failures that cleaning cannot fix; empty if none."""
    checks = {
        "no_vendor": isnull("vendor_id"),
        "no_time": isnull("pickup_ts") | isnull("dropoff_ts"),
        "bad_distance": isnull("trip_distance") | (col("trip_distance") < 0),
        "no_location": ~has_route(),
        "no_payment": isnull("payment_type"),
        "no_amount": isnull("total_amount"),
    }
    failure_reasons = (when(condition, reason) for reason, condition in checks.items())
    return trips.withColumn("reasons", concat_ws(",", *failure_reasons))


def usable_trips(trips: DataFrame) -> DataFrame:
    """Return the cleaned trips that pass every validation check."""
    return add_failure_reasons(trips).filter(col("reasons") == "").drop("reasons")


def find_invalid_trips(trips: DataFrame) -> DataFrame:
    """Return the cleaned trips that fail validation, with their ``reasons``."""
    return add_failure_reasons(trips).filter(col("reasons") != "")
