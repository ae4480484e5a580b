"""Helpers for sampling labelled documents and fitting small regression models on the driver."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tallyworks.llm.columns import select_id_and_text

MAX_EXAMPLES = 20_000
NEWTON_STEPS = 100


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``(text, label)`` for at most ``max_examples`` ids, sampled by a hash of the id.

    ``labels`` has columns ``(doc_id, label)``. Null ids and labels other than 0 and 1 are ignored,
    and conflicting labels for an id resolve to 1. Only the sampled labels are broadcast.
    """
    valid_labels = labels.select(
        "doc_id", col("label").try_cast("int").alias("label")
    ).filter("doc_id IS NOT NULL AND label IN (0, 1)")
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        select_id_and_text(docs, "doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )


def collect_examples(
    examples: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect at most ``max_examples`` rows as feature and label arrays, in deterministic order."""
    feature_columns = examples.drop("label").columns
    sample = examples.orderBy(xxhash64(*examples.columns)).limit(max_examples).toArrow()
    features = np.column_stack([sample[name].to_numpy() for name in feature_columns])
    return features.astype(float), sample["label"].to_numpy().astype(float)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def weighted_sum(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``features @ weights`` with a summation order independent of the row count."""
    return sum(
        column * weight for column, weight in zip(features.T, weights, strict=True)
    )


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, prior_strength: float
) -> np.ndarray:
    """Fit MAP logistic regression weights under a Gaussian prior, using damped Newton steps.

    Weights that the training data does not constrain keep their ``prior`` values.
    """

    def compute_loss(weights: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).sum()
        return log_loss + prior_strength / 2 * np.square(weights - prior).sum()

    weights = prior.astype(float)
    for _ in range(NEWTON_STEPS):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - labels) + prior_strength * (
            weights - prior
        )
        hessian = (features.T * probabilities * (1 - probabilities)) @ features
        step = np.linalg.solve(hessian + prior_strength * np.eye(len(prior)), gradient)
        if gradient @ step < 1e-9:
            break
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
    return weights
