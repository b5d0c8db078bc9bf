"""Approximate and outlier-resistant earnings and activity metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    log,
    percentile_approx,
    sqrt,
    when,
)

from farelex.functions.amounts import earnings_per_mile
from farelex.functions.trips import (
    MAX_PLAUSIBLE_AMOUNT,
    distance_centimiles,
    total_amount_cents,
    has_plausible_distance,
    has_distance_and_amount,
)
from farelex.operators.draws import row_position, hash_uniform
from farelex.trips.totals import build_sum_columns

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Sketches of 2**14 registers: at most 16 KB each, with a standard error of 0.8%.
SKETCH_BITS = 14

# Prevents floating-point error from trimming trips when a vendor's distances are nearly equal.
TRIM_TOLERANCE = 1e-6


def estimate_amount_per_mile_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the per-trip amount per mile for each vendor."""
    amount_per_mile = col("total_amount") / col("trip_distance")
    quantiles = percentile_approx(
        amount_per_mile, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        trips.filter(has_distance_and_amount())
        .groupBy("vendor_id")
        .agg(
            count("*").alias("trips"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def build_vendor_sketches(trips: DataFrame) -> DataFrame:
    """Count trips and build a HyperLogLog sketch of vendor IDs per pickup zone and month."""
    sketch = hll_sketch_agg("vendor_id", SKETCH_BITS)
    return (
        trips.dropna(subset=["vendor_id", "pu_location_id"])
        .groupBy("pu_location_id", "file_month")
        .agg(count("*").alias("trips"), sketch.alias("sketch"))
    )


def estimate_active_vendors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vendors per zone, by month and for the year (``file_month`` is null)."""
    zone = col("pu_location_id")
    month = col("file_month")
    return sketches.groupingSets([[zone, month], [zone]], zone, month).agg(
        *build_sum_columns("trips"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("active_vendors"),
    )


def compute_sampled_earnings_per_mile(
    trips: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Compute monthly earnings per mile from a random sample of plausible trips.

    Trips are sampled map-side by hashing the seed, column values and row position. Duplicate trips
    are therefore sampled independently, and each task emits one row per month.
    """
    hash_columns = ["file_month", "total_amount", "trip_distance"]
    is_sampled = col("drawn")

    def sum_sampled(value: Column) -> Column:
        return F.sum(when(is_sampled, value))

    return (
        trips.filter(
            has_plausible_distance()
            & col("total_amount").between(0, MAX_PLAUSIBLE_AMOUNT)
        )
        .withColumn(
            "drawn",
            hash_uniform(lit(seed), row_position(trips), *hash_columns) < fraction,
        )
        .groupBy("file_month")
        .agg(
            count("*").alias("trips"),
            count_if(is_sampled).alias("sampled_trips"),
            earnings_per_mile(
                sum_sampled(total_amount_cents()), sum_sampled(distance_centimiles())
            ).alias("average_gains"),
        )
    )


def compute_trimmed_earnings_per_mile(
    trips: DataFrame, max_stddevs: float = 3.0, passes: int = 10
) -> DataFrame:
    """Compute each vendor's earnings per mile after removing distance outliers by sigma clipping.

    Each pass removes trips whose log distance is more than ``max_stddevs`` standard deviations
    from the mean of the vendor's remaining trips. Trips of equal distance are kept or removed
    together, so after one extra shuffle all passes run on a histogram whose size per vendor is
    bounded by the meter's range. ``rounds`` counts the passes that removed at least one trip.
    """
    histogram = (
        trips.filter(has_distance_and_amount())
        .groupBy("vendor_id", "trip_distance")
        .agg(
            count("*").alias("trips"),
            F.sum(total_amount_cents()).alias("cents"),
            F.sum(distance_centimiles()).alias("centimiles"),
        )
    )
    trip_count = col("trips")
    offset = col("offset")
    is_inlier = col("kept")
    histogram = histogram.withColumns(
        {"offset": log("trip_distance"), "kept": lit(True), "passes_entered": lit(0)}
    )

    # Each pass recenters the offsets on its mean to keep the sum of squares numerically stable.
    vendor_window = Window.partitionBy("vendor_id")
    weight = when(is_inlier, trip_count)
    n = F.sum(weight).over(vendor_window)
    weighted_sum = F.sum(weight * offset).over(vendor_window)
    mean = weighted_sum / n
    sum_of_squares = greatest(
        F.sum(weight * offset * offset).over(vendor_window) - weighted_sum * mean,
        lit(0.0),
    )
    threshold = (
        max_stddevs * sqrt(sum_of_squares / greatest(n - 1, lit(1))) + TRIM_TOLERANCE
    )
    pass_updates = {
        "offset": offset - mean,
        "kept": is_inlier & (F.abs(offset - mean) <= threshold),
        "passes_entered": col("passes_entered") + is_inlier.cast("int"),
    }
    histogram = histogram.withColumn("offset", offset - mean)
    for _ in range(passes):
        histogram = histogram.withColumns(pass_updates)

    def sum_inliers(column_name: str) -> Column:
        return F.sum(when(is_inlier, col(column_name)))

    return histogram.groupBy("vendor_id").agg(
        *build_sum_columns("trips"),
        sum_inliers("trips").alias("kept_trips"),
        F.max(when(is_inlier, 0).otherwise(col("passes_entered"))).alias("rounds"),
        earnings_per_mile(sum_inliers("cents"), sum_inliers("centimiles")).alias(
            "average_gains"
        ),
    )
