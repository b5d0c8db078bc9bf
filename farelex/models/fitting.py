"""Shared training utilities for the trip models."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from farelex.operators.lookup import Lookup

LAST_TRAINING_MONTH = 10


def in_training_months(last_month: int = LAST_TRAINING_MONTH) -> Column:
    """Return a filter for file months through ``last_month``. Later months form the test set."""
    return col("file_month") <= last_month


@dataclass(frozen=True)
class Correction:
    """Per-key multiplicative correction for the ``estimate`` column.

    Each factor is the ratio of the observed total to the estimated total, smoothed towards 1 by
    adding ``prior`` to both. Rare keys therefore get small corrections, and unseen keys are left
    uncorrected.
    """

    factors: Lookup

    @classmethod
    def fit(
        cls, df: DataFrame, key: str, observed: Column, estimated: Column, prior: float
    ) -> "Correction":
        """Fit a factor per ``key`` value in one aggregation. Null keys form their own group."""
        factor = (F.sum(observed) + prior) / (F.sum(estimated) + prior)
        return cls(
            Lookup(
                df.groupBy(key).agg(factor.alias("_factor")), [key], match_nulls=True
            )
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Multiply each row's ``estimate`` by the correction factor for its key."""
        corrected = col("estimate") * coalesce("_factor", lit(1.0))
        return (
            self.factors.attach(df, "left")
            .withColumn("estimate", corrected)
            .drop("_factor")
        )
