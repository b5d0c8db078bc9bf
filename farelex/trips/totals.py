"""Vendor-month totals: the base aggregation over trips that all vendor reports derive from.

The totals are additive integers, so they can be rolled up across months or batches:

``trips``, ``canceled_trips``
    Trip counts.
``cents``, ``centimiles``
    Total amount and distance of all trips; null if every input value is null.
``moving_cents``, ``moving_centimiles``
    The same totals, restricted to trips with a positive distance.

Partial aggregation runs before the shuffle, so a very large vendor does not cause skew.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
)

from farelex.functions.amounts import from_hundredths, earnings_per_mile
from farelex.functions.trips import (
    distance_centimiles,
    total_amount_cents,
    is_canceled,
    has_positive_distance,
)

VENDOR_MONTH_KEYS = ("vendor_id", "file_month")


def with_measures(trips: DataFrame) -> DataFrame:
    """Add the per-trip measures ``cents``, ``centimiles``, ``moving`` and ``canceled``."""
    return trips.withColumns(
        {
            "cents": total_amount_cents(),
            "centimiles": distance_centimiles(),
            "moving": has_positive_distance(),
            "canceled": is_canceled(),
        }
    )


def compute_trip_totals(
    trips: DataFrame, keys: Sequence[str] = VENDOR_MONTH_KEYS
) -> DataFrame:
    """Aggregate trip totals by ``keys`` (vendor and month by default)."""
    return (
        with_measures(trips)
        .groupBy(*keys)
        .agg(*_build_base_aggregates(), *_build_price_aggregates("cents"))
    )


def compute_scenario_totals(
    trips: DataFrame, prices: Mapping[str | int, Column]
) -> DataFrame:
    """Compute vendor-month totals for each pricing ``scenario``.

    ``prices`` maps each scenario name to an expression for the trip price in cents, which may
    reference the columns added by ``with_measures``. All scenarios share one scan and one shuffle,
    and are exploded into separate rows only after aggregation.
    """
    price_columns = {
        scenario: f"price_{index}" for index, scenario in enumerate(prices)
    }
    priced_trips = with_measures(trips).withColumns(
        {price_columns[s]: price for s, price in prices.items()}
    )
    scenario_structs = (
        struct(lit(scenario).alias("scenario"), *_build_price_aggregates(column))
        for scenario, column in price_columns.items()
    )
    totals = priced_trips.groupBy(*VENDOR_MONTH_KEYS).agg(
        *_build_base_aggregates(), array(*scenario_structs).alias("scenarios")
    )
    return totals.select("*", inline("scenarios")).drop("scenarios")


def compute_yearly_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum each vendor's ``cents`` and ``centimiles`` across all months."""
    return totals.groupBy(*by, "vendor_id").agg(
        *build_sum_columns("cents", "centimiles")
    )


def select_moving_totals(totals: DataFrame) -> DataFrame:
    """Limit ``cents`` and ``centimiles`` to positive-distance trips, dropping groups with none."""
    moving_totals = totals.filter(isnotnull("moving_centimiles")).drop(
        "cents", "centimiles"
    )
    return moving_totals.withColumnsRenamed(
        {"moving_cents": "cents", "moving_centimiles": "centimiles"}
    )


def build_sum_columns(*names: str) -> list[Column]:
    """Build a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def build_earnings_columns() -> list[Column]:
    """Build the report columns ``gains``, ``distance`` and their ratio ``average_gains``."""
    return [
        from_hundredths("cents").alias("gains"),
        from_hundredths("centimiles").alias("distance"),
        earnings_per_mile().alias("average_gains"),
    ]


def _build_base_aggregates() -> list[Column]:
    return [
        count("*").alias("trips"),
        count_if("canceled").alias("canceled_trips"),
        F.sum("centimiles").alias("centimiles"),
        expr("sum(centimiles) FILTER (WHERE moving) AS moving_centimiles"),
    ]


def _build_price_aggregates(price_column: str) -> list[Column]:
    return [
        expr(f"sum({price_column}) AS cents"),
        expr(f"sum({price_column}) FILTER (WHERE moving) AS moving_cents"),
    ]
