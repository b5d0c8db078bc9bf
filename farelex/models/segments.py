"""Vendor segmentation by k-means clustering on trip features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    isnotnull,
    lit,
)

from farelex.functions.trips import CARD
from farelex.operators.checkpoints import checkpoint

LONG_TRIP_MILES = 5
NIGHT_START_HOUR = 22
NIGHT_END_HOUR = 6

FEATURE_COLUMNS = ("card_share", "long_share", "night_share")


def compute_vendor_features(trips: DataFrame) -> DataFrame:
    """Compute each vendor's share of card payments, long trips and night pickups."""
    hour = F.hour("pickup_ts")
    conditions = (
        col("payment_type") == CARD,
        col("trip_distance") > LONG_TRIP_MILES,
        (hour >= NIGHT_START_HOUR) | (hour < NIGHT_END_HOUR),
    )
    shares = (
        (count_if(condition) / count("*")).alias(name)
        for name, condition in zip(FEATURE_COLUMNS, conditions)
    )
    return trips.filter(isnotnull("vendor_id")).groupBy("vendor_id").agg(*shares)


def cluster_vendors(
    trips: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return each vendor's features and ``segment``, a zero-based k-means cluster ID.

    With at most ``num_segments`` distinct feature vectors, skip k-means and give each a segment.
    """
    features_df = checkpoint(compute_vendor_features(trips))
    feature_array = array(*FEATURE_COLUMNS)
    distinct_vectors = sorted(
        row[0]
        for row in features_df.select(feature_array).distinct().head(num_segments + 1)
    )
    if len(distinct_vectors) <= num_segments:
        position = array_position(
            lit(distinct_vectors).cast("array<array<double>>"), feature_array
        )
        return features_df.withColumn("segment", (position - 1).cast("int"))
    assembled = VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform(features_df)
    # One initialization step per segment finds enough distinct centroids even if most vendors are
    # similar. If it still finds fewer than k, the row solver handles that, unlike the block solver.
    kmeans = KMeans(
        k=num_segments, initSteps=num_segments, solver="row", maxIter=40, tol=1e-3
    )
    model = kmeans.setSeed(seed).setPredictionCol("segment").fit(assembled)
    return model.transform(assembled).drop("features")
