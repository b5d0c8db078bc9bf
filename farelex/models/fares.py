"""Fare models: per-vendor tariffs and total amount prediction for individual trips."""

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    equal_null,
    expr,
    greatest,
    isnull,
    lit,
    regr_intercept,
    regr_slope,
    rint,
    when,
)

from farelex.functions.trips import (
    CARD,
    has_plausible_amount,
    has_plausible_distance,
    has_plausible_duration,
    trip_duration_seconds,
)
from farelex.models.fitting import LAST_TRAINING_MONTH, Correction, in_training_months
from farelex.operators.checkpoints import checkpoint
from farelex.sources.trip_files import select_report_columns

# Smoothing prior: at this total amount, a vendor's own price ratio gets 50% weight.
VENDOR_PRIOR_AMOUNT = 50.0

# Regression terms over the columns added by ``_with_features``. Capping distance by duration
# keeps faulty distance readings from biasing the per-mile coefficient towards zero.
_REGRESSION_TERMS = (
    "least(miles, minutes / 2)",
    "sqrt(miles)",
    "coalesce(minutes, 0)",
    "if(minutes IS NULL, 1, 0)",
    "if(minutes IS NULL, sqrt(miles), 0)",
    "if(by_card, 1, 0)",
    "if(by_card, least(miles, minutes / 2), 0)",
)
_FEATURE_COLUMNS = ("miles", "minutes", "by_card")


def fit_vendor_tariffs(trips: DataFrame) -> DataFrame:
    """Regress amount on distance per vendor to estimate ``base_charge`` and ``per_mile``.

    Both are null for a vendor whose plausible trips all have the same distance.
    """
    distance_varies = F.min("trip_distance") < F.max("trip_distance")
    return (
        trips.filter(has_plausible_distance() & has_plausible_amount())
        .groupBy("vendor_id")
        .agg(
            count("*").alias("trips"),
            when(
                distance_varies, regr_intercept("total_amount", "trip_distance")
            ).alias("base_charge"),
            when(distance_varies, regr_slope("total_amount", "trip_distance")).alias(
                "per_mile"
            ),
        )
    )


@dataclass(frozen=True)
class AmountModel:
    """Linear model of trip amount on distance, duration and payment type, scaled per vendor."""

    formula: Column
    vendor_level: Correction

    @classmethod
    def fit(cls, trips: DataFrame) -> "AmountModel | None":
        """Fit on trips with known amounts, or return ``None`` if there are none.

        Trips with identical features are aggregated into one weighted row, so the training set
        size is bounded by feature cardinality rather than by the number of trips.
        """
        features_df = _with_features(trips)
        training_df = checkpoint(
            features_df.groupBy(*_FEATURE_COLUMNS).agg(
                avg("total_amount").alias("label"), count("*").alias("weight")
            )
        )
        if training_df.isEmpty():
            return None
        formula = greatest(_fit_regression(training_df), lit(0.0))
        vendor_correction = Correction.fit(
            features_df, "vendor_id", col("total_amount"), formula, VENDOR_PRIOR_AMOUNT
        )
        return cls(formula, vendor_correction)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_amount`` without using the trip's own amount columns."""
        estimates = (
            _with_features(trips)
            .withColumn("estimate", self.formula)
            .drop(*_FEATURE_COLUMNS)
        )
        return self.vendor_level.apply(estimates).withColumnRenamed(
            "estimate", "predicted_amount"
        )


def predict_trip_amounts(
    trips: DataFrame, last_training_month: int = LAST_TRAINING_MONTH
) -> DataFrame:
    """Predict missing amounts in all months, plus known amounts in test months for evaluation."""
    valid_trips = select_report_columns(trips).filter(has_plausible_distance())
    is_training = in_training_months(last_training_month)
    has_valid_amount = has_plausible_amount()
    scoring_df = valid_trips.filter(
        (~is_training & has_valid_amount) | isnull("total_amount")
    )
    model = AmountModel.fit(valid_trips.filter(is_training & has_valid_amount))
    if model is None:
        return scoring_df.withColumn("predicted_amount", lit(None).cast("double"))
    return model.predict(scoring_df)


def _with_features(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            "miles": rint(col("trip_distance") * 10) / 10,
            "minutes": when(
                has_plausible_duration(), ceil(trip_duration_seconds() / 60)
            ),
            "by_card": equal_null("payment_type", lit(CARD)),
        }
    )


def _fit_regression(training_df: DataFrame) -> Column:
    """Fit the regression and return it as a column expression, so scoring needs no ML vectors."""
    terms = {
        f"term_{index}": expr(f"double({term})")
        for index, term in enumerate(_REGRESSION_TERMS)
    }
    assembler = VectorAssembler(inputCols=list(terms), outputCol="features")
    regression = LinearRegression(weightCol="weight", regParam=1e-3, solver="normal")
    model = regression.fit(assembler.transform(training_df.withColumns(terms)))
    products = (
        term * float(coef) for term, coef in zip(terms.values(), model.coefficients)
    )
    return sum(products, lit(model.intercept))
