"""URL filtering by explicit rules and a logistic regression on hashed character n-grams.

Parsing, features and scores are SQL expressions, so filtering is one scan without a shuffle.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    from_json,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tallyworks.llm.columns import sanitize_text, with_struct_fields

NGRAM_LENGTHS = (3, 4, 5)
# Magnitude of the intercept when the training data has only one class or is empty.
SINGLE_CLASS_LOG_ODDS = 10.0


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Models the log odds of blocking as the intercept plus the weights of active n-gram buckets."""

    intercept: float
    weights: tuple[float, ...] = (0.0,)


def fit_url_model(
    labelled_urls: DataFrame,
    num_buckets: int = 1 << 15,
    regularization: float = 0.005,
    max_examples: int = 100_000,
) -> UrlModel:
    """Fit on at most ``max_examples`` rows of ``(url, blocked)``; rows with a null are ignored.

    If the examples have only one class, the model always predicts that class. With no examples,
    it allows every URL.
    """
    url_labels = labelled_urls.select(
        "url", col("blocked").cast("boolean").cast("int").alias("label")
    )
    examples = url_labels.dropna().orderBy(xxhash64("url"), "label").limit(max_examples)
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return UrlModel(SINGLE_CLASS_LOG_ODDS if max_label else -SINGLE_CLASS_LOG_ODDS)
    ngrams = _with_host_and_path(examples, "url").select(
        "label", _ngram_hashes().alias("grams")
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=num_buckets, binary=True
    )
    estimator = LogisticRegression(
        regParam=regularization, standardization=False, tol=1e-4
    )
    model = estimator.fit(hashing_tf.transform(ngrams))
    return UrlModel(model.intercept, tuple(model.coefficients.toArray().tolist()))


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
    url: str | Column = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` (0 to 1) and ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``.
    Neither is truncated, and both are empty if the URL is null or has no ``://``. The longest
    matching rule takes precedence, with ties going to block rules. If no rule matches, the URL is
    blocked when its score is at least ``threshold``. Rows are evaluated independently, so
    duplicates are preserved and empty input gives empty output. Other columns pass through unless
    their names collide with an output column.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is allow or block")
    matched_rule = _first_matching_rule(rules)
    scored = _with_host_and_path(pages, url).withColumns(
        {"rule": matched_rule["name"], "block_score": _block_score(model)}
    )
    model_verdict = when(col("block_score") >= threshold, "block").otherwise("allow")
    return scored.withColumn(
        "verdict", coalesce(matched_rule["verdict"], model_verdict)
    )


def _with_host_and_path(df: DataFrame, url: str | Column) -> DataFrame:
    host, path = (
        regexp_extract(sanitize_text(url), "://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    lower_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return with_struct_fields(
        df, struct(lower_host.alias("host"), path.alias("path")), ["host", "path"]
    )


def _ngram_hashes() -> Column:
    """Hash the n-grams of ``host`` and ``path``, with boundary markers and namespaced by column."""

    def hash_ngrams(column: str, length: int) -> Column:
        padded = concat(lit("^"), column, lit("$"))
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))."), 1)
        return transform(ngrams, lambda ngram: F.hash(lit(column), ngram))

    return concat(
        *(
            hash_ngrams(column, length)
            for column in ("host", "path")
            for length in NGRAM_LENGTHS
        )
    )


def _block_score(model: UrlModel) -> Column:
    weights = from_json(lit(json.dumps(model.weights)), "array<double>")
    # This matches HashingTF's bucket assignment for integer inputs.
    buckets = transform(
        _ngram_hashes(), lambda ngram: pmod(F.hash(ngram), len(model.weights))
    )
    log_odds = aggregate(
        array_distinct(buckets),
        lit(model.intercept),
        lambda acc, bucket: acc + weights[bucket],
    )
    return 1 / (1 + exp(-log_odds))


def _first_matching_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host.lower()}")
        result = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), result)

    by_precedence = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule)
    )
    no_match = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(match_rule, by_precedence), no_match)
