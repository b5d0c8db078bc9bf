"""Estimate the probability of card payment for trips with no recorded payment type."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    pmod,
    when,
)

from farelex.functions.amounts import sum_or_zero
from farelex.functions.trips import CARD, CASH, NOT_RECORDED, total_amount_cents
from farelex.models.fitting import LAST_TRAINING_MONTH, in_training_months
from farelex.operators.checkpoints import checkpoint
from farelex.operators.frames import global_aggregate

# Smoothing prior: at this many trips, a group's card share weighs as much as the global share.
PRIOR_TRIPS = 2

MAX_EXTRAS = 10

_RECEIPT_FEATURES = ("tipped", "odd_cents", "extras")
_UNKNOWN = -1


@dataclass(frozen=True)
class PaymentModel:
    """Frequency table of card payments for each combination of receipt features.

    Meters record tips only for card payments. A missing tip can still be inferred from the amount
    paid above the fare, and from totals that are not a multiple of five cents. These three features
    have about a hundred combinations, so the table stays small regardless of the number of trips.
    """

    receipts: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> "PaymentModel":
        """Fit on trips that were paid by card or in cash."""
        card_count = count_if(col("payment_type") == CARD).alias("by_card")
        grouped = _with_receipt_features(trips).groupBy(*_RECEIPT_FEATURES)
        return cls(checkpoint(grouped.agg(card_count, count("*").alias("seen"))))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add the ``card_chance`` probability without using the trip's own payment type."""
        prior = global_aggregate(
            self.receipts, (sum_or_zero("by_card") + 1) / (sum_or_zero("seen") + 2)
        )
        joined = _with_receipt_features(trips).join(
            broadcast(self.receipts), list(_RECEIPT_FEATURES), "left"
        )
        probability = (col("by_card") + PRIOR_TRIPS * prior) / (
            col("seen") + PRIOR_TRIPS
        )
        with_counts = joined.fillna(0, ["by_card", "seen"])
        return with_counts.select(*trips.columns, probability.alias("card_chance"))


def infer_payment_type(
    raw_trips: DataFrame, last_training_month: int = LAST_TRAINING_MONTH
) -> DataFrame:
    """Score trips with no payment type, plus card and cash trips in test months for evaluation.

    The input must be raw, because cleaning imputes unrecorded payments as cash.
    """
    payment = col("payment_type")
    is_training = in_training_months(last_training_month)
    is_labelled = payment.isin(CARD, CASH)
    should_score = (
        payment.isNull() | (payment == NOT_RECORDED) | (is_labelled & ~is_training)
    )
    model = PaymentModel.fit(raw_trips.filter(is_labelled & is_training))
    return model.predict(raw_trips.filter(should_score))


def _with_receipt_features(trips: DataFrame) -> DataFrame:
    extras = F.abs(col("total_amount") - col("fare_amount"))
    features = {
        "tipped": col("tip_amount") != 0,
        "odd_cents": pmod(total_amount_cents(), lit(5)) != 0,
        "extras": when(
            isnull("tip_amount"),
            when(extras > MAX_EXTRAS, MAX_EXTRAS).otherwise(extras),
        ),
    }
    return trips.withColumns(
        {
            name: coalesce(expr.cast("int"), lit(_UNKNOWN))
            for name, expr in features.items()
        }
    )
