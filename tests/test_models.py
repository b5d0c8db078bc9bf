"""Tests for model accuracy on held-out data and for data leakage into training."""

import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from farelex.functions.trips import has_plausible_amount, has_plausible_distance
from farelex.models import cancellations, fares, payments, segments, spelling, topics
from farelex.models.demand import forecast_zone_demand
from farelex.models.fitting import in_training_months
from farelex.plans import inputs, words
from farelex.text.frequency import tag_tokens
from farelex.text.lexicon import Lemmatizer
from tests.builders import (
    make_timestamp,
    collect_multiset,
    make_english_lists,
    make_df,
    rows,
    text_lines,
    make_trip,
)


def compute_auc(scores, positives, negatives) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative, ties counting half."""
    counts = pd.DataFrame({"yes": positives, "no": negatives}).groupby(scores).sum()
    concordant_pairs = counts.yes * (counts.no.cumsum() - counts.no / 2)
    return concordant_pairs.sum() / (counts.yes.sum() * counts.no.sum())


def override_in_late_months(column: str, value):
    return when(col("file_month") > 10, value).otherwise(col(column))


@pytest.fixture(scope="module")
def three_subjects(spark):
    """Return works that each sample from one synthetic topic (a, b or c), and a lemmatizer."""
    rng = random.Random(5)

    def make_line(topic):
        return " ".join(
            [f"{topic}{rng.randrange(120)}" for _ in range(8)] + ["the", "King's"]
        )

    works = [
        [make_line("abc"[n % 3]) for _ in range(6)] + [None] for n in range(90)
    ] + [["the"]]
    return text_lines(spark, *works), Lemmatizer.of(make_english_lists(spark))


def test_fare_model_outperforms_flat_rate_baseline(spark, medium_dir):
    trips = inputs.load_cleaned_trips(spark, medium_dir)
    training = trips.where(
        in_training_months() & has_plausible_distance() & has_plausible_amount()
    )
    flat_rate = training.selectExpr("sum(total_amount) / sum(trip_distance)").first()[0]
    holdout = fares.predict_trip_amounts(trips).toPandas().dropna(subset="total_amount")
    assert set(holdout.file_month) == {11, 12}
    mae = (holdout.predicted_amount - holdout.total_amount).abs().mean()
    assert (
        mae
        < 0.4 * (holdout.trip_distance * flat_rate - holdout.total_amount).abs().mean()
    )


def test_fare_predictions_are_finite_on_edge_cases_and_ignore_holdout_labels(
    spark, awkward_dir
):
    trips = inputs.load_cleaned_trips(spark, awkward_dir)
    predicted = collect_multiset(fares.predict_trip_amounts(trips), "predicted_amount")
    assert all(0 <= amount < np.inf for (amount,) in predicted)
    altered_amount = expr("if(total_amount BETWEEN 0.01 AND 1000, 77, total_amount)")
    relabeled_trips = trips.withColumn(
        "total_amount", override_in_late_months("total_amount", altered_amount)
    )
    assert (
        collect_multiset(
            fares.predict_trip_amounts(relabeled_trips), "predicted_amount"
        )
        == predicted
    )


@pytest.mark.parametrize(
    "training, expected", [([], None), ([make_trip(amount=8.0)], 8.0)]
)
def test_fare_model_handles_empty_or_single_row_training_set(spark, training, expected):
    trips = make_df(spark, "taxi_trips", [*training, make_trip(amount=None)])
    assert rows(fares.predict_trip_amounts(trips), "predicted_amount") == [(expected,)]


def test_card_probabilities_ignore_holdout_labels(spark, awkward_dir):
    trips = inputs.load_raw_trips(spark, awkward_dir)
    probabilities = collect_multiset(payments.infer_payment_type(trips), "card_chance")
    assert all(0 <= probability <= 1 for (probability,) in probabilities)
    card_as_cash = override_in_late_months(
        "payment_type", expr("if(payment_type = 1, 2, payment_type)")
    )
    relabeled_trips = trips.withColumn("payment_type", card_as_cash)
    assert (
        collect_multiset(payments.infer_payment_type(relabeled_trips), "card_chance")
        == probabilities
    )


def test_card_probability_defaults_to_half_without_training_data(spark):
    predictions = payments.infer_payment_type(
        make_df(spark, "taxi_trips", [make_trip(paid=None)])
    )
    assert rows(predictions, "card_chance") == [(0.5,)]


def test_cancellation_risk_ignores_holdout_labels(spark, awkward_dir):
    trips = inputs.load_cleaned_trips(spark, awkward_dir)
    risks = collect_multiset(
        cancellations.predict_cancellation_risk(trips), "vendor_id", "risk"
    )
    assert all(0 <= risk <= 1 for _, risk in risks)
    relabeled_trips = trips.withColumn(
        "trip_distance", override_in_late_months("trip_distance", 1.0)
    )
    assert (
        collect_multiset(
            cancellations.predict_cancellation_risk(relabeled_trips),
            "vendor_id",
            "risk",
        )
        == risks
    )


def test_demand_forecast_outperforms_mean_baseline_without_december_leakage(
    spark, medium_dir
):
    trips = inputs.load_cleaned_trips(spark, medium_dir).dropna(subset="pu_location_id")
    training = trips.where(
        "file_month < 12 AND year(pickup_ts) = 2022 AND month(pickup_ts) < 12"
    )
    hourly_means = {
        zone: count / 8016
        for zone, count in rows(training.groupBy("pu_location_id").count())
    }
    december = trips.where(
        "year(pickup_ts) = 2022 AND month(pickup_ts) = 12"
    ).toPandas()
    december = december[december.pu_location_id.isin(hourly_means)]
    actual = december.groupby(
        ["pu_location_id", december.pickup_ts.dt.floor("h")]
    ).size()

    def collect_forecast(input_trips):
        hourly = forecast_zone_demand(input_trips, 2022).toArrow().to_pandas()
        return hourly.set_index(["pu_location_id", "hour_start"]).sort_index()

    hourly = collect_forecast(trips)
    assert len(hourly) == 744 * len(hourly_means) and hourly.index[0][
        1
    ] == make_timestamp(0, month=12)
    assert hourly.pickups[hourly.pickups > 0].to_dict() == actual.to_dict()
    baseline = hourly.index.get_level_values(0).map(hourly_means)
    assert ((hourly.pickups - hourly.forecast) ** 2).sum() < (
        (hourly.pickups - baseline) ** 2
    ).sum()
    np.testing.assert_allclose(collect_forecast(training).forecast, hourly.forecast)


def test_identical_vendors_share_segment_with_fewer_profiles_than_clusters(spark):
    trips = make_df(
        spark,
        "taxi_trips",
        [make_trip(1), make_trip(2), make_trip(3, paid=1, start=None), make_trip(None)],
    )
    labels = dict(rows(segments.cluster_vendors(trips), "vendor_id", "segment"))
    assert labels[1] == labels[2] != labels[3] and len(labels) == 3


def test_single_vendor_is_assigned_to_first_segment(spark):
    assert rows(
        segments.cluster_vendors(make_df(spark, "taxi_trips", [make_trip()])), "segment"
    ) == [(0,)]


def test_all_segments_are_used_when_three_vendor_profiles_dominate(spark):
    profiles = [{"paid": 1}, {"miles": 9.0}, {"start": 720}]
    data = [make_trip(vendor, **profiles[vendor % 3]) for vendor in range(900)]
    data += [
        make_trip(1000 + n, paid=payment_type)
        for n in range(10, 30)
        for payment_type in [1] * n + [2]
    ]
    labels = rows(
        segments.cluster_vendors(make_df(spark, "taxi_trips", data)), "segment"
    )
    assert set(labels) == {(0,), (1,), (2,), (3,)}


def test_every_fifth_lemma_is_held_out_from_training(spark):
    entries = [
        (f"w{n:02d}x", "v", "v") if n % 5 else (f"w{n:02d}ly", "r", "r")
        for n in range(1, 21)
    ]
    lexicon = make_df(
        spark, "lexicon", entries + [("both", "n", "n"), ("both", "v", "v")]
    )
    word_lists = replace(make_english_lists(spark), lexicon=lexicon)
    predictions = spelling.predict_word_pos(text_lines(spark, ["42 both"]), word_lists)
    holdout = [("test", f"w{n:02d}ly", "r", "v") for n in (5, 10, 15, 20)]
    assert sorted(rows(predictions)) == [("corpus", "42", None, "v"), *holdout]


def test_topic_model_recovers_synthetic_topics(three_subjects):
    work_topics = topics.infer_work_topics(*three_subjects, topics=3).toPandas()
    np.testing.assert_allclose(work_topics.groupby("work_id").share.sum(), np.ones(90))
    for work in work_topics.loc[
        work_topics.groupby("work_id").share.idxmax()
    ].itertuples():
        assert {word[0] for word in work.leading_words.split()} == {
            "abc"[(work.work_id - 1) % 3]
        }


def test_topic_model_separates_two_topics_in_small_corpus_and_keeps_all_words(spark):
    topic_words = ["ship sail mast wave", "crown throne duke court"]
    lines = text_lines(
        spark, *([f"{topic_words[n % 2]} king once{n}"] for n in range(20)), ["alone"]
    )
    work_topics, weights = topics.fit_topics(
        lines, Lemmatizer.of(make_english_lists(spark)), 2, iterations=3
    )
    shares = work_topics.toPandas().pivot(
        index="work_id", columns="topic", values="share"
    )
    np.testing.assert_allclose(shares.sum(axis=1), np.ones(21))
    assert list(shares.idxmax(axis=1))[:20] in ([0, 1] * 10, [1, 0] * 10)
    assert shares[:20].max(axis=1).min() > 0.9
    assert (
        weights.where("weight > 0.01").select("word").distinct().count()
        == 8 + 1 + 20 + 1
    )
