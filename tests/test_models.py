"""Models beat simple baselines on held-out data, without leaking that data into training."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from tallyworks.plans.rentals import queries
from tallyworks.plans.rentals.models import (
    categories,
    demand,
    late_returns,
    segments,
)
from tallyworks.plans.rides.models import score_anomalies
from tallyworks.plans.rides.queries import ride_anomaly_scores
from tallyworks.sources.catalog import read_table, read_tables
from tallyworks.sources.table import Table
from tests.support import assert_same_rows, collect_rows, collect_sorted_rows, run_sql


def compute_roc_auc(labels, scores):
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def load_rental_histories(data_dir):
    """Return each customer's rented films, split into training (before July) and holdout sets."""
    training_films = defaultdict(set)
    holdout_films = defaultdict(set)
    rentals_sql = """SELECT customer_id, film_id, rental_date < '2022-07-01' FROM rental
                 JOIN inventory USING (inventory_id) JOIN film USING (film_id) WHERE customer_id IS NOT NULL"""
    for customer_id, film_id, is_training in collect_rows(
        run_sql(rentals_sql, data_dir)
    ):
        (training_films if is_training else holdout_films)[customer_id].add(film_id)
    return training_films, holdout_films


def test_saved_late_return_model_meets_auc_threshold_without_target_leakage(
    spark, sample_dir, tmp_path
):
    predictions = collect_sorted_rows(
        queries.late_return_prediction(spark, sample_dir, output_dir=str(tmp_path))
    )
    _, labels, probabilities = zip(*predictions)
    assert compute_roc_auc(labels, probabilities) >= 0.7

    rental, inventory, film = read_tables(
        spark, sample_dir, "rental", "inventory", "film"
    )
    checkouts = (
        rental.where("rental_date >= '2022-06-01'")
        .drop("return_date")
        .join(inventory, "inventory_id")
    )
    checkouts = checkouts.join(film.where("rental_duration IS NOT NULL"), "film_id")
    rescored_df = late_returns.predict(checkouts, Table(spark, str(tmp_path))).select(
        "rental_id", "late_probability"
    )
    assert_same_rows(
        collect_sorted_rows(rescored_df), [(row[0], row[2]) for row in predictions]
    )


def test_every_held_out_rental_has_label_and_probability(spark, data_dir):
    labels_sql = """SELECT rental_id, return_date IS NULL OR return_date > rental_date + to_days(rental_duration) FROM rental
                JOIN inventory USING (inventory_id) JOIN film USING (film_id)
                WHERE rental_duration IS NOT NULL AND rental_date >= '2022-06-01'"""
    predictions = collect_sorted_rows(queries.late_return_prediction(spark, data_dir))
    assert [row[:2] for row in predictions] == collect_sorted_rows(
        run_sql(labels_sql, data_dir)
    )
    assert all(0 <= row[2] <= 1 for row in predictions)


@pytest.mark.parametrize(
    ("examples", "expected"), [([], 0.5), ([(1, 3, True)] * 2, 0.75)]
)
def test_model_falls_back_to_smoothed_late_rate_without_both_classes(
    spark, frame, tmp_path, examples, expected
):
    schema = "customer_id bigint, rental_duration int, is_late boolean"
    model_table = Table(spark, str(tmp_path))
    late_returns.train(frame(schema, examples), model_table)
    assert late_returns.predict(
        frame(schema, [(None, 0, None)]), model_table
    ).first().late_probability == pytest.approx(expected)


def test_categories_are_predicted_for_held_out_and_unlabelled_films(
    spark, data_dir, sample_dir
):
    labels_by_film = {
        film_id: next((name for name in names or [] if name is not None), None)
        for film_id, names in collect_sorted_rows(
            read_table(spark, data_dir, "film").select("film_id", "categories")
        )
    }
    predictions = collect_sorted_rows(queries.film_category_prediction(spark, data_dir))
    assert [row[:2] for row in predictions] == [
        (film_id, label)
        for film_id, label in labels_by_film.items()
        if label is None or film_id % 5 == 0
    ]
    assert {row[2] for row in predictions} <= {
        label for film_id, label in labels_by_film.items() if film_id % 5
    } - {None}
    if data_dir == sample_dir:
        assert (
            np.mean([row[1] == row[2] for row in predictions if row[1] is not None])
            >= 0.55
        )


@pytest.mark.parametrize("labels", [[], ["Noir"], ["Noir", "Space"]])
def test_category_prediction_with_few_labels_and_no_training_text(frame, labels):
    schema = "film_id bigint, title string, description string, known_category string"
    training_df = frame(
        schema, [(film_id, None, "", label) for film_id, label in enumerate(labels)]
    )
    predictions_df = categories.predict_categories(
        training_df, frame(schema, [(9, "new words", None, "Held out")])
    )
    assert predictions_df.first().predicted_category in (labels or [None])


def test_segments_are_stable_and_compact(spark, data_dir, sample_dir):
    rfm_sql = """SELECT customer_id, max(max(payment_date)::DATE) OVER () - max(payment_date)::DATE, count(*), sum(amount)
                  FROM payment WHERE customer_id IS NOT NULL AND amount > 0 GROUP BY 1"""
    actual = collect_sorted_rows(queries.customer_segments(spark, data_dir))
    assert [row[:4] for row in actual] == collect_sorted_rows(
        run_sql(rfm_sql, data_dir)
    )
    if not actual:
        return
    points, labels = (
        np.log1p(np.array([row[1:4] for row in actual], float)),
        np.array([row[4] for row in actual]),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.97
    if data_dir == sample_dir:
        assert ((points - centroids[labels]) ** 2).sum() <= 0.3 * (points**2).sum()


@pytest.mark.parametrize("points", [1, 2, 5])
def test_few_distinct_points_get_one_segment_each_despite_skew(frame, points):
    amounts = [1] * 300 + list(range(2, points + 1))
    payment = frame(
        "payment",
        [
            (key, key, 1, Decimal(amount), datetime(2022, 1, 1))
            for key, amount in enumerate(amounts)
        ],
    )
    actual = collect_sorted_rows(
        segments.segment_customers(payment).select("segment", "total_amount").distinct()
    )
    assert [row[0] for row in actual] == list(range(points))


def test_forecast_beats_trailing_mean_baseline_without_lookahead(spark, sample_dir):
    daily_df = demand.daily_rentals(
        *read_tables(spark, sample_dir, "rental", "inventory")
    )
    counts = {(store, day): rentals for store, day, rentals in collect_rows(daily_df)}
    forecast_start = date(2022, 7, 18)
    actual = collect_sorted_rows(queries.rental_demand_forecast(spark, sample_dir))
    stores = sorted({store for store, day in counts if day < forecast_start})
    expected_keys = [
        (store, forecast_start + timedelta(days=horizon))
        for store in stores
        for horizon in range(14)
    ]
    assert [row[:3] for row in actual] == [
        (*key, counts.get(key, 0)) for key in expected_keys
    ]

    trailing_means = {
        store: np.mean(
            [
                counts.get((store, forecast_start - timedelta(lag)), 0)
                for lag in range(1, 29)
            ]
        )
        for store in stores
    }
    assert sum(abs(row[2] - row[3]) for row in actual) < 0.95 * sum(
        abs(row[2] - trailing_means[row[0]]) for row in actual
    )
    history_only_forecast_df = demand.forecast(
        daily_df.where(col("day") < forecast_start), forecast_start
    )
    assert_same_rows(
        collect_sorted_rows(history_only_forecast_df),
        [(*row[:2], row[3]) for row in actual],
    )


def test_forecasts_and_anomaly_scores_are_always_finite(spark, data_dir):
    assert all(
        0 <= row[3] < math.inf
        for row in collect_sorted_rows(queries.rental_demand_forecast(spark, data_dir))
    )
    scores = collect_sorted_rows(
        ride_anomaly_scores(spark, data_dir).select("ride_uuid", "anomaly_score")
    )
    assert [row[:1] for row in scores] == collect_sorted_rows(
        run_sql("SELECT DISTINCT ride_uuid FROM rides", data_dir)
    )
    assert all(0 <= score < math.inf for _, score in scores)


def test_outliers_relative_to_rider_and_driver_history_score_highest(frame):
    rng = random.Random(0)
    profiles = {"short cheap mornings": (2, 1, 9), "long dear nights": (16, 3, 22)}

    def make_ride(ride_id, person_id, distance, rate, hour):
        distance *= rng.uniform(0.9, 1.1)
        return (
            ride_id,
            person_id,
            person_id,
            distance,
            distance * rate * rng.uniform(0.9, 1.1),
            datetime(2024, 1, 1, hour),
        )

    normal_rides = [
        make_ride(f"{person_id} {i}", person_id, *profile)
        for person_id, profile in profiles.items()
        for i in range(200)
    ]
    anomalies = {"distance": (16, 1, 9), "price": (2, 3, 9), "time": (2, 1, 22)}
    rides = normal_rides + [
        make_ride(factor, "short cheap mornings", *values)
        for factor, values in anomalies.items()
    ]
    top_anomalies_df = (
        score_anomalies(frame("rides", rides)).orderBy(desc("anomaly_score")).limit(3)
    )
    assert collect_sorted_rows(top_anomalies_df.select("ride_uuid", "main_factor")) == [
        (factor, factor) for factor in anomalies
    ]


def test_single_occurrence_token_determines_category(frame):
    schema = "film_id bigint, title string, description string, known_category string"
    films = [
        (1, "rain", None, "Noir"),
        (2, "fog", None, "Noir"),
        (3, "orbit", None, "Space"),
    ]
    training_df = frame(schema, films)
    predictions_df = categories.predict_categories(
        training_df, frame(schema, [(9, "Orbit", None, None)])
    )
    assert predictions_df.first().predicted_category == "Space"


def test_year_old_observation_still_contributes_to_forecast(frame):
    forecast_start = date(2022, 7, 18)
    history = [
        (1, forecast_start - timedelta(7), 10),
        (2, forecast_start - timedelta(364), 10),
    ]
    daily_df = frame("store_id bigint, day date, rentals bigint", history)
    forecast_from_recent, forecast_from_old = (
        row[2]
        for row in collect_sorted_rows(
            demand.forecast(daily_df, forecast_start, days=1)
        )
    )
    assert forecast_from_recent > forecast_from_old > 0
