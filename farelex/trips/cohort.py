"""The cohort of vendors with above-average earnings per mile, and its cancellation metrics.

A vendor's average is the unweighted mean of its monthly earnings per mile over trips with a
positive distance. The overall average is the mean over all vendor-months. The functions take
vendor-month totals; ``by`` adds grouping columns, such as a scenario, with one cohort per group.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
)

from farelex.operators.checkpoints import checkpoint
from farelex.operators.frames import with_global_aggregate
from farelex.operators.lookup import Lookup
from farelex.sources.trip_files import select_report_columns
from farelex.trips.totals import compute_trip_totals

# Ratios are summed as decimals with scale 20, so comparisons do not depend on row order. Means
# within this tolerance, which covers rounding error at that scale, are treated as equal.
TIE_TOLERANCE = Decimal("1e-18")


def compute_vendor_averages(
    totals: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return each vendor's ``vendor_avg``, the ``total_avg`` and whether it is strictly ``above``.

    ``extra_aggs`` are additional aggregates over the vendor's months, computed in the same shuffle.
    """
    ratio = try_divide(
        col("moving_cents").cast("decimal(18, 0)"),
        col("moving_centimiles").cast("decimal(19, 0)"),
    )
    vendors = checkpoint(
        totals.withColumn("ratio", ratio)
        .groupBy(*by, "vendor_id")
        .agg(
            F.sum("ratio").alias("ratio_sum"),
            count("ratio").alias("ratios"),
            *extra_aggs
        )
    )
    overall_mean = try_divide(F.sum("ratio_sum"), F.sum("ratios"))
    vendor_avg = try_divide("ratio_sum", "ratios")
    total_avg = col("total_avg")
    averages = with_global_aggregate(
        vendors, "total_avg", overall_mean, within=by
    ).withColumns(
        {
            "vendor_avg": vendor_avg.cast("double"),
            "total_avg": total_avg.cast("double"),
            "above": coalesce(vendor_avg - total_avg > lit(TIE_TOLERANCE), lit(False)),
        }
    )
    return averages.drop("ratio_sum", "ratios")


def is_in_cohort() -> Column:
    """Match non-null, above-average vendors. Null-vendor trips only affect the overall average."""
    return col("above") & isnotnull("vendor_id")


def mean_monthly_cancellations() -> Column:
    """Average a vendor's canceled trips over months with cancellations; null if there are none."""
    month_count = count_if(col("canceled_trips") > 0)
    return try_divide(F.sum("canceled_trips"), month_count).alias("avg_canceled_trips")


def get_above_average_vendors(totals: DataFrame) -> DataFrame:
    """Return vendors strictly above the overall average. Null vendor IDs count as one vendor."""
    return (
        compute_vendor_averages(totals)
        .filter("above")
        .select("vendor_id", "vendor_avg", "total_avg")
    )


def get_cohort_trips(trips: DataFrame) -> DataFrame:
    """Return all trips of cohort vendors, enriched with ``vendor_avg`` and ``total_avg``."""
    cohort_lookup = Lookup(
        get_above_average_vendors(compute_trip_totals(trips)), ["vendor_id"]
    )
    return cohort_lookup.attach(select_report_columns(trips))


def cancellation_rate(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each cohort vendor's cancellation rate for every month in which it had trips."""
    months = collect_list(struct("file_month", "trips", "canceled_trips")).alias(
        "months"
    )
    cohort = compute_vendor_averages(totals, months, by=by).filter(is_in_cohort())
    monthly_totals = cohort.select(*by, "vendor_id", inline("months"))
    return monthly_totals.withColumn("rate", try_divide("canceled_trips", "trips"))


def canceled_trips_per_month(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each cohort vendor's monthly cancellation count, omitting months with none."""
    return (
        cancellation_rate(totals, by)
        .filter(col("canceled_trips") > 0)
        .drop("trips", "rate")
    )


def average_canceled_trips(
    monthly_cancellations: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Average the monthly counts from ``canceled_trips_per_month`` for each vendor."""
    return monthly_cancellations.groupBy(*by, "vendor_id").agg(
        mean_monthly_cancellations()
    )
