"""Poisson bootstrap estimates of the probability that a vendor is above average."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    equal_null,
    explode,
    lit,
    sequence,
    xxhash64,
)

from farelex.functions.trips import (
    distance_centimiles,
    total_amount_cents,
    has_positive_distance,
)
from farelex.operators.checkpoints import checkpoint
from farelex.operators.draws import poisson_count, row_position, hash_uniform
from farelex.operators.lookup import Lookup
from farelex.operators.partitions import get_partition_count
from farelex.trips.cohort import compute_vendor_averages
from farelex.trips.totals import (
    VENDOR_MONTH_KEYS,
    build_sum_columns,
    compute_trip_totals,
)

# The standard error of an estimated probability is at most 0.5 / sqrt(RESAMPLES).
RESAMPLES = 200

# Vendor-months with more trips than this are treated as skewed and not shuffled to a single task.
BUSY_MONTH_TRIPS = 5_000


def bootstrap_cohort_confidence(
    trips: DataFrame, resamples: int = RESAMPLES, seed: int = 0
) -> DataFrame:
    """Estimate the probability (``chance``) of being above average for each vendor with an average.

    Each resample gives every trip a Poisson(1) weight. Small vendor-months have fewer trips than
    resampled totals, so their trips are repartitioned by vendor before resampling to avoid
    shuffling the totals. The few skewed vendor-months are resampled and pre-aggregated map-side.
    """
    if resamples < 1:
        raise ValueError(f"resamples must be at least 1, got {resamples}")
    row_hash = xxhash64(
        lit(seed),
        row_position(trips),
        *VENDOR_MONTH_KEYS,
        total_amount_cents(),
        distance_centimiles(),
    )
    moving_trips = trips.filter(has_positive_distance()).select(
        *VENDOR_MONTH_KEYS, total_amount_cents(), distance_centimiles(), row_hash
    )
    moving_trips = moving_trips.toDF(
        *VENDOR_MONTH_KEYS, "cents", "centimiles", "identity"
    )
    totals = checkpoint(compute_trip_totals(trips))
    skewed_keys = totals.filter(col("trips") > BUSY_MONTH_TRIPS).select(
        *VENDOR_MONTH_KEYS
    )
    skew_lookup = Lookup(skewed_keys, VENDOR_MONTH_KEYS, match_nulls=True)
    num_partitions = get_partition_count(trips.sparkSession, totals.count() * resamples)
    non_skewed_trips = skew_lookup.attach(moving_trips, "left_anti").repartition(
        num_partitions, "vendor_id"
    )
    resampled_totals = _compute_resampled_totals(
        non_skewed_trips.sortWithinPartitions(*VENDOR_MONTH_KEYS), resamples
    ).union(
        _compute_resampled_totals(
            skew_lookup.attach(moving_trips, "left_semi"), resamples
        )
    )
    probabilities = (
        compute_vendor_averages(resampled_totals, by=["resample"])
        .groupBy(col("vendor_id").alias("drawn_vendor"))
        .agg((count_if("above") / resamples).alias("chance"))
    )
    vendors = compute_vendor_averages(totals, *build_sum_columns("trips")).dropna(
        subset="vendor_avg"
    )
    vendor_confidence = vendors.join(
        probabilities, equal_null("vendor_id", "drawn_vendor"), "left"
    )
    return vendor_confidence.fillna({"chance": 0.0}).select(
        "vendor_id", "trips", col("above").alias("above_average"), "chance"
    )


def _compute_resampled_totals(moving_trips: DataFrame, resamples: int) -> DataFrame:
    """Compute vendor-month totals per ``resample``. A trip's ``identity`` hash seeds its weights."""
    weight = col("times")
    return (
        moving_trips.withColumn("resample", explode(sequence(lit(1), lit(resamples))))
        .withColumn("ticket", hash_uniform("identity", "resample"))
        .withColumn("times", poisson_count("ticket"))
        .filter(weight > 0)
        .groupBy("resample", *VENDOR_MONTH_KEYS)
        .agg(
            F.sum(weight * col("cents")).alias("moving_cents"),
            F.sum(weight * col("centimiles")).alias("moving_centimiles"),
        )
    )
