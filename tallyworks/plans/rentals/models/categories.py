"""Film category classification from title and description text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    desc,
    element_at,
    explode,
    get,
    lit,
    log,
)

from tallyworks.functions.text import words
from tallyworks.operators.joins import lookup
from tallyworks.sources.scratch import materialize

# Capped because the model has one column per category.
MAX_CATEGORIES = 1000


def known_category() -> Column:
    """Return the first non-null name in a film's categories."""
    return get(array_compact("categories"), 0)


def predict_categories(training: DataFrame, films: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to ``films``, using the ``known_category`` labels in ``training``.

    The model is complement naive Bayes (Rennie et al., 2003) on binary term features. Standard
    naive Bayes is so biased towards majority classes that it rarely predicts a minority class.
    Term counts stay in a DataFrame, with no minimum frequency. Ties go to the larger category,
    and films with only out-of-vocabulary terms get the largest.
    """
    label_counts = (
        training.groupBy("known_category")
        .count()
        .orderBy(desc("count"), "known_category")
    )
    labels = [row.known_category for row in label_counts.take(MAX_CATEGORIES + 1)]
    if len(labels) > MAX_CATEGORIES:
        raise ValueError(f"there are more than {MAX_CATEGORIES} categories")
    if not labels:
        return films.withColumn("predicted_category", lit(None).cast("string"))

    complements = {
        f"outside_{i}": col("known_category") != label for i, label in enumerate(labels)
    }
    term_counts = (
        _with_terms(training)
        .groupBy("term")
        .agg(
            *(
                count_if(in_complement).alias(column)
                for column, in_complement in complements.items()
            )
        )
    )
    term_counts = materialize(term_counts, "term-counts")
    totals = term_counts.agg(
        *(F.sum(col(column) + 1) for column in complements)
    ).first()
    score_exprs = (
        F.sum(log(lit(total) / (col(column) + 1)))
        for column, total in zip(complements, totals)
    )
    scores = (
        lookup(_with_terms(films), term_counts, "term")
        .groupBy("film_id")
        .agg(array(*score_exprs).alias("scores"))
    )
    best_position = coalesce(
        array_position("scores", array_max("scores")), lit(1)
    ).cast("int")
    return films.join(scores, "film_id", "left").select(
        *films.columns,
        element_at(lit(labels), best_position).alias("predicted_category"),
    )


def _with_terms(films: DataFrame) -> DataFrame:
    return films.withColumn(
        "term", explode(array_distinct(words("title", "description")))
    )
