"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each text. Its probabilities are summed per path and per host, and each rate is
shrunk toward its parent level: path to host, host to corpus. The shrinkage strength is estimated
from the overdispersion between groups in the corpus. A document's path rate then replaces the
corpus rate as the prior for the classifier's evidence.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    try_divide,
)

from tallyworks.llm import training
from tallyworks.llm.columns import as_column, with_text_results
from tallyworks.llm.ragged import RaggedArray, character_mask, code_points
from tallyworks.operators.joins import lookup
from tallyworks.sources.scratch import materialize

FEATURE_NAMES = (
    "log_words",
    "log_word_length",
    "log_line_words",
    "letter_share",
    "capital_share",
    "digit_share",
    "symbol_share",
    "short_word_share",
    "distinct_word_share",
    "doubled_word_share",
    "distinct_line_share",
)
SHORT_WORD_LETTERS = 3
# Points where each feature's slope may change, in standard deviations from its mean.
SPLINE_KNOTS = (-2.0, 0.0, 2.0)
PRIOR_STRENGTH = 1.0
# Minimum and maximum weight of the parent-level prior, as a pseudo-count of documents.
SHRINKAGE_RANGE = (2.0, 1e9)
RATE_FLOOR = 1e-6


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression that is piecewise linear in each feature in ``FEATURE_NAMES``."""

    means: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray

    def design(self, features: np.ndarray) -> np.ndarray:
        z_scores = (features - self.means) / self.spreads
        hinge_terms = [np.maximum(z_scores - knot, 0) for knot in SPLINE_KNOTS]
        return training.with_intercept(np.hstack([z_scores, *hinge_terms]))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return training.weighted_sum(self.design(features), self.weights)


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = training.MAX_EXAMPLES
) -> QualityModel:
    """Fit the document classifier on at most ``max_examples`` of the ``(doc_id, label)`` rows.

    Label 1 means good quality. With no labels, the classifier predicts 0.5 for every text.
    """
    schema = ", ".join(f"{name} double" for name in FEATURE_NAMES)
    sample = training.sample_labelled_examples(docs, labels, max_examples)
    examples = with_text_results(
        sample, "text", lambda texts: _extract_features(texts).T, schema
    )
    features, targets = training.collect_examples(examples.drop("text"), max_examples)
    scaling_data = features if len(features) else np.zeros((1, len(FEATURE_NAMES)))
    prior = np.zeros(1 + len(FEATURE_NAMES) * (1 + len(SPLINE_KNOTS)))
    model = QualityModel(
        scaling_data.mean(axis=0), np.maximum(scaling_data.std(axis=0), 0.01), prior
    )
    weights = training.fit_logistic(
        model.design(features), targets, prior, PRIOR_STRENGTH
    )
    return replace(model, weights=weights)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host: str | Column = "host",
    path: str | Column = "path",
    doc_id: str | Column = "doc_id",
    text: str | Column = "text",
) -> DataFrame:
    """Return ``(doc_id, host, path, text_score, host_rate, path_rate, score)`` for each row.

    ``path`` identifies a section of a site, such as the first path segment of a URL. ``text_score``
    is the classifier's probability for the untruncated text, or 0 if the text is null or has no
    words. A null host or path is treated as an empty string. Duplicate rows are counted and
    returned separately, null ids pass through, and empty input gives an empty result. Other
    columns are not read.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        features = _extract_features(texts)
        has_words = features[:, FEATURE_NAMES.index("log_words")] > 0
        return [training.sigmoid(model.log_odds(features)) * has_words]

    inputs = docs.select(
        as_column(doc_id).alias("doc_id"),
        coalesce(as_column(host).cast("string"), lit("")).alias("host"),
        coalesce(as_column(path).cast("string"), lit("")).alias("path"),
        as_column(text).alias("text"),
    )
    scored = with_text_results(inputs, "text", score_batch, "text_score double").drop(
        "text"
    )
    return shrink_by_site(materialize(scored, "text-scores"))


def shrink_by_site(scored: DataFrame) -> DataFrame:
    """Add ``host_rate``, ``path_rate`` and ``score`` to ``(doc_id, host, path, text_score)``.

    To avoid double counting, both rates exclude the document itself, and the host rate excludes
    its entire path. A document that is the only one on its host keeps its own score.
    """
    per_path = scored.groupBy("host", "path").agg(
        count("*").alias("path_docs"),
        F.sum(_to_decimal("text_score")).alias("path_good"),
    )
    paths = materialize(per_path, "path-totals")
    hosts = paths.groupBy("host").agg(
        F.sum("path_docs").alias("host_docs"), F.sum("path_good").alias("host_good")
    )
    corpus_mean = paths.agg(F.sum("path_good").cast("double") / F.sum("path_docs"))
    corpus_rate = _clip_probability(lit(corpus_mean.first()[0] or 0.0))
    sites = lookup(paths, hosts, "host")

    host_weight = _estimate_shrinkage(
        hosts, col("host_good"), col("host_docs"), corpus_rate
    )
    other_paths = expr("host_good - path_good"), expr("host_docs - path_docs")
    sites = sites.withColumn(
        "host_rate", _posterior_mean(*other_paths, corpus_rate, host_weight)
    )
    sites = materialize(sites, "site-rates")
    host_rate = col("host_rate")
    path_weight = _estimate_shrinkage(
        sites, col("path_good"), col("path_docs"), host_rate
    )
    other_docs = col("path_good") - _to_decimal("text_score"), col("path_docs") - 1
    path_rate = _posterior_mean(*other_docs, host_rate, path_weight)

    good_mass = col("text_score") * path_rate / corpus_rate
    bad_mass = (1 - col("text_score")) * (1 - path_rate) / (1 - corpus_rate)
    return lookup(scored, sites, ["host", "path"]).select(
        "doc_id",
        "host",
        "path",
        "text_score",
        "host_rate",
        path_rate.alias("path_rate"),
        (good_mass / (good_mass + bad_mass)).alias("score"),
    )


def _to_decimal(column: str) -> Column:
    """Cast a probability to decimal so that sums do not depend on task completion order."""
    return col(column).cast("decimal(8,7)")


def _clip_probability(rate: Column) -> Column:
    return least(greatest(rate, lit(RATE_FLOOR)), lit(1 - RATE_FLOOR))


def _posterior_mean(
    n_good: Column, n_docs: Column, prior: Column, weight: float
) -> Column:
    return _clip_probability(
        (n_good.cast("double") + weight * prior) / (n_docs + weight)
    )


def _estimate_shrinkage(
    groups: DataFrame, n_good: Column, n_docs: Column, prior: Column
) -> float:
    """Estimate the weight of a beta prior by the method of moments.

    Given an intraclass correlation rho, the squared standardised residual of a group's ``n_good``
    has expectation 1 + (n_docs - 1) * rho, and the weight is 1 / rho - 1.
    """
    chi_square = (n_good.cast("double") - n_docs * prior) ** 2 / (
        n_docs * prior * (1 - prior)
    )
    estimate = try_divide(F.sum(chi_square - 1), F.sum(n_docs - 1))
    correlation = groups.filter(n_docs > 1).agg(estimate).first()[0] or 0.0
    min_weight, max_weight = SHRINKAGE_RANGE
    return (
        min(max(1 / correlation - 1, min_weight), max_weight)
        if correlation > 0
        else max_weight
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURE_NAMES`` order."""
    chars = code_points(texts)
    words, word_starts = chars.runs(~character_mask(np.char.isspace, chars.values))
    lines, line_starts = chars.runs(chars.values != ord("\n"))
    word_ids = word_starts.holding(words.distinct()[1])
    line_ids = line_starts.holding(lines.distinct()[1])
    n_letters, n_uppercase, n_digits = (
        chars.holding(character_mask(predicate, chars.values)).sums()
        for predicate in (np.char.isalpha, np.char.isupper, np.char.isdigit)
    )
    n_non_space = word_ids.holding(words.lengths).sums()
    repeats_previous = (word_ids.values == np.roll(word_ids.values, 1)) & (
        word_ids.places() > 0
    )
    features = {
        "log_words": np.log1p(word_ids.lengths),
        "log_word_length": np.log1p(_safe_ratio(n_non_space, word_ids.lengths)),
        "log_line_words": np.log1p(_safe_ratio(word_ids.lengths, line_ids.lengths)),
        "letter_share": _safe_ratio(n_letters, n_non_space),
        "capital_share": _safe_ratio(n_uppercase, n_letters),
        "digit_share": _safe_ratio(n_digits, n_non_space),
        "symbol_share": _safe_ratio(n_non_space - n_letters - n_digits, n_non_space),
        "short_word_share": _safe_ratio(
            word_ids.holding(words.lengths <= SHORT_WORD_LETTERS).sums(),
            word_ids.lengths,
        ),
        "distinct_word_share": _distinct_ratio(word_ids),
        "doubled_word_share": _safe_ratio(
            word_ids.holding(repeats_previous).sums(), word_ids.lengths
        ),
        "distinct_line_share": _distinct_ratio(line_ids),
    }
    return np.column_stack([features[name] for name in FEATURE_NAMES])


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _distinct_ratio(ids: RaggedArray) -> np.ndarray:
    keys = np.sort(ids.row_numbers() << 32 | ids.values)
    return _safe_ratio(ids.holding(np.diff(keys, prepend=-1) != 0).sums(), ids.lengths)
