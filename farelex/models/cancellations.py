"""Predict trip cancellation probability from features available at pickup."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, hour, least, lit

from farelex.functions.amounts import sum_or_zero
from farelex.functions.trips import is_canceled
from farelex.models.fitting import LAST_TRAINING_MONTH, Correction, in_training_months
from farelex.operators.checkpoints import checkpoint

# Ordered by increasing cardinality.
RISK_FACTORS = ("pickup_hour", "pu_location_id", "vendor_id")

PRIOR_CANCELLATIONS = 3.0


def aggregate_by_risk_factors(trips: DataFrame) -> DataFrame:
    """Count ``trips`` and ``canceled_trips`` per vendor, pickup zone and hour of day."""
    return (
        trips.dropna(subset=["pickup_ts", "pu_location_id"])
        .groupBy("vendor_id", "pu_location_id", hour("pickup_ts").alias("pickup_hour"))
        .agg(count("*").alias("trips"), count_if(is_canceled()).alias("canceled_trips"))
    )


@dataclass(frozen=True)
class CancellationModel:
    """Multiplicative model: the base rate times one factor each for hour, zone and vendor.

    Each factor is fitted to the residual of the previous ones. Factors are stored as tables rather
    than a single coefficient vector, so the model scales to any number of vendors.
    """

    usual_rate: float
    corrections: tuple[Correction, ...]

    @classmethod
    def fit(cls, trip_counts: DataFrame) -> "CancellationModel":
        """Fit the model to the output of ``aggregate_by_risk_factors``."""
        trip_counts = checkpoint(trip_counts)
        smoothed_rate = (sum_or_zero("canceled_trips") + 0.5) / (
            sum_or_zero("trips") + 1
        )
        base_rate = trip_counts.agg(smoothed_rate).first()[0]
        scored = trip_counts.withColumn("estimate", lit(base_rate))
        observed = col("canceled_trips")
        estimated = col("estimate") * col("trips")
        corrections = []
        for factor in RISK_FACTORS:
            corrections.append(
                Correction.fit(scored, factor, observed, estimated, PRIOR_CANCELLATIONS)
            )
            scored = corrections[-1].apply(scored)
        return cls(base_rate, tuple(corrections))

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``risk``, the cancellation probability from 0 to 1."""
        scored = features.withColumn("estimate", lit(self.usual_rate))
        for correction in self.corrections:
            scored = correction.apply(scored)
        return scored.withColumn("risk", least("estimate", lit(1.0))).drop("estimate")


def predict_cancellation_risk(
    trips: DataFrame, last_training_month: int = LAST_TRAINING_MONTH
) -> DataFrame:
    """Train on the earlier months and score each risk factor combination in the later months."""
    is_training = in_training_months(last_training_month)
    model = CancellationModel.fit(aggregate_by_risk_factors(trips.filter(is_training)))
    return model.predict(aggregate_by_risk_factors(trips.filter(~is_training)))
