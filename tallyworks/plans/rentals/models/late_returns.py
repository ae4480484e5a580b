"""Predict at checkout the probability that a rental is returned late or never returned.

The model is a logistic regression on the customer's historical late rate and the rental duration.
It is saved as one table with a history row per customer and the weights as table properties.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnull,
    lit,
    log,
    zeroifnull,
)

from tallyworks.functions.sums import sum_or_zero
from tallyworks.functions.times import add_days
from tallyworks.sources.scratch import Scratch
from tallyworks.sources.table import Table

# Pseudo-count, in rentals, for smoothing each customer's late rate towards the overall rate.
PRIOR_RENTALS = 4
WEIGHT_DIGITS = 5


def label_rentals(
    rental: DataFrame, inventory: DataFrame, film: DataFrame
) -> DataFrame:
    """Return the rentals whose film has a rental duration, labelled with ``is_late``."""
    durations = inventory.join(film.filter("rental_duration IS NOT NULL"), "film_id")
    due_at = add_days(col("rental_date"), col("rental_duration"))
    # The due time is null on timestamp overflow; then only a negative duration counts as late.
    returned_late = coalesce(col("return_date") > due_at, col("rental_duration") < 0)
    is_late = isnull("return_date") | returned_late
    return rental.join(durations, "inventory_id").select(
        "rental_id",
        "rental_date",
        "customer_id",
        "rental_duration",
        is_late.alias("is_late"),
    )


def train(labelled: DataFrame, model_table: Table) -> None:
    """Fit a model to labelled rentals and overwrite ``model_table`` with it."""
    with Scratch(labelled.sparkSession, "late-returns") as scratch:
        examples = labelled.selectExpr(
            "customer_id", "rental_duration", "int(is_late) AS label"
        )
        examples = scratch.save(examples)
        count_exprs = [count("*").alias("rentals"), sum_or_zero("label").alias("late")]
        history = scratch.save(
            examples.dropna().groupBy("customer_id").agg(*count_exprs)
        )

        rental_count, late_count = examples.agg(*count_exprs).first()
        late_rate = (late_count + 1) / (rental_count + 2)
        if 0 < late_count < rental_count:
            params = _fit(examples.join(history, "customer_id", "left"), late_rate)
        else:
            params = {"intercept": math.log(late_rate / (1 - late_rate)), "weights": []}
        model_table.replace(history, properties={"late_rate": late_rate, **params})


def predict(rentals: DataFrame, model_table: Table) -> DataFrame:
    """Add ``late_probability``, using only ``customer_id`` and ``rental_duration``."""
    params = model_table.properties()
    features = _features(col("rentals"), col("late"), params["late_rate"])
    log_odds = sum(
        (weight * feature for weight, feature in zip(params["weights"], features)),
        lit(params["intercept"]),
    )
    probability = 1 / (1 + exp(-log_odds))
    return rentals.join(model_table.read(), "customer_id", "left").select(
        *rentals.columns, probability.alias("late_probability")
    )


def _fit(examples: DataFrame, late_rate: float) -> dict:
    """Fit the regression on leave-one-out customer history to match what is known at prediction.

    Identical examples are collapsed into one weighted row, so the optimizer sees far fewer rows.
    """
    weighted_examples = examples.groupBy(
        "label", "rental_duration", "rentals", "late"
    ).count()
    features = _features(col("rentals") - 1, col("late") - col("label"), late_rate)
    regression = LogisticRegression(
        weightCol="count", regParam=0.001, maxIter=25, tol=1e-4
    )
    model = regression.fit(
        weighted_examples.withColumn("features", array_to_vector(array(*features)))
    )
    # Round for reproducibility: the last digits depend on task completion order.
    return {
        "intercept": round(model.intercept, WEIGHT_DIGITS),
        "weights": model.coefficients.toArray().round(WEIGHT_DIGITS).tolist(),
    }


def _features(
    rental_count: Column, late_count: Column, late_rate: float
) -> list[Column]:
    """Return the log odds of the customer's smoothed late rate, and the inverse rental duration."""
    smoothed_late_count = zeroifnull(late_count) + PRIOR_RENTALS * late_rate
    smoothed_rate = smoothed_late_count / (zeroifnull(rental_count) + PRIOR_RENTALS)
    duration_days = greatest(col("rental_duration"), lit(1))
    return [log(smoothed_rate / (1 - smoothed_rate)), 1 / duration_days]
