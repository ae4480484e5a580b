"""Keyword search over film titles and descriptions, matching all ``&``-separated terms."""

import re
from functools import cache

import pandas as pd
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    concat_ws,
    count,
    count_distinct,
    create_map,
    lit,
    lower,
    pandas_udf,
    posexplode,
    size,
)

from tallyworks.functions.stemming import common_prefix, stem
from tallyworks.functions.text import words
from tallyworks.sources.scratch import Scratch
from tallyworks.sources.table import Table

TEXT_COLUMNS = ("title", "description")

# Spark's English stop words are those of database full-text search, plus contractions and these.
SEARCHABLE_STOP_WORDS = {"cannot", "could", "ought", "would"}


def parse_search_terms(query: str) -> list[str]:
    """Return the distinct lowercase terms of a search query."""
    terms = re.findall(r"[^\W_]+", query.lower())
    if not terms or re.search("[|!<*]", query):
        raise ValueError(f"a search is one or more words joined by &, not {query!r}")
    return sorted(set(terms))


def search_films(film: DataFrame, query: str) -> DataFrame:
    """Return the films that contain every term as a whole word."""
    terms = parse_search_terms(query)
    return _prefilter_by_substrings(film, terms).where(
        _contains_all(words(*TEXT_COLUMNS), terms)
    )


def search_films_stemmed(film: DataFrame, query: str) -> DataFrame:
    """Return the films that match every term after English stemming.

    For example, ``fate`` matches "fates" and "ill-fated". Stop words are ignored in both the query
    and the text, so a query of only stop words matches nothing. Tokens are filtered by prefix in
    Spark first, so only a few candidates are stemmed in Python.
    """
    stop_words = _stop_words()
    stems = _parse_search_stems(query)
    if not stems:
        return film.limit(0)

    @pandas_udf("array<string>")
    def stem_tokens(token_lists: pd.Series) -> pd.Series:
        cached_stem = cache(stem)
        return token_lists.map(
            lambda tokens: [
                cached_stem(token) for token in tokens if token not in stop_words
            ]
        )

    prefixes = [common_prefix(word_stem) for word_stem in stems]
    candidates = array_distinct(
        F.filter(
            words(*TEXT_COLUMNS), lambda token: token.rlike(f"^({'|'.join(prefixes)})")
        )
    )
    return _prefilter_by_substrings(film, prefixes).where(
        _contains_all(stem_tokens(candidates), stems)
    )


def build_index(film: DataFrame, path: str) -> Table:
    """Overwrite the table at ``path`` with an inverted index of one row per term and film.

    The index is sorted by term across files, so a lookup skips most files using their Parquet
    statistics, while a very common term is still spread over many tasks.
    """
    tokens_df = film.select(
        "film_id", posexplode(words(*TEXT_COLUMNS)).alias("place", "term")
    )
    postings_df = tokens_df.groupBy("term", "film_id").agg(
        count("*").alias("occurrences"), (F.min("place") + 1).alias("first_position")
    )
    index_table = Table(film.sparkSession, path)
    index_table.replace(
        postings_df.repartitionByRange("term", "film_id").sortWithinPartitions(
            "term", "film_id"
        )
    )
    return index_table


def search_index(index: DataFrame, query: str) -> DataFrame:
    """Return ``(film_id, occurrences)`` for films containing every term, using only the index."""
    terms = parse_search_terms(query)
    matches_df = (
        index.where(col("term").isin(terms))
        .groupBy("film_id")
        .agg(count("*").alias("terms"), F.sum("occurrences").alias("occurrences"))
    )
    return matches_df.where(col("terms") == len(terms)).drop("terms")


def build_stem_index(index: DataFrame, path: str) -> Table:
    """Overwrite the table at ``path`` with the ``stem`` of each indexed ``term``, sorted by stem.

    Each distinct term is stemmed once. Stop words are excluded.
    """

    @pandas_udf("string")
    def stem_terms(terms: pd.Series) -> pd.Series:
        return terms.map(stem)

    terms_df = index.select("term").distinct().where(~col("term").isin(_stop_words()))
    stem_table = Table(index.sparkSession, path)
    with Scratch(index.sparkSession, "stems") as scratch:
        stem_table.replace(
            scratch.save(terms_df.withColumn("stem", stem_terms("term"))).orderBy(
                "stem"
            )
        )
    return stem_table


def search_stem_index(index: DataFrame, stem_index: DataFrame, query: str) -> DataFrame:
    """Return ``(film_id, occurrences)`` for films matching every stem, using only the indexes."""
    stems = _parse_search_stems(query)
    # Safe to collect: the number of terms per stem is bounded by the number of English suffixes.
    term_to_stem = dict(
        stem_index.where(col("stem").isin(stems)).select("term", "stem").collect()
    )
    stem_map = create_map(
        *(lit(value) for pair in term_to_stem.items() for value in pair)
    )
    matches_df = (
        index.where(col("term").isin(list(term_to_stem)))
        .groupBy("film_id")
        .agg(
            count_distinct(stem_map.cast("map<string,string>")[col("term")]).alias(
                "stems"
            ),
            F.sum("occurrences").alias("occurrences"),
        )
    )
    return matches_df.where(col("stems") == len(stems)).drop("stems")


def _stop_words() -> set[str]:
    return set(StopWordsRemover.loadDefaultStopWords("english")) - SEARCHABLE_STOP_WORDS


def _parse_search_stems(query: str) -> list[str]:
    return sorted(set(map(stem, set(parse_search_terms(query)) - _stop_words())))


def _prefilter_by_substrings(film: DataFrame, substrings: list[str]) -> DataFrame:
    """Filter to films containing every substring, which avoids tokenizing most rows."""
    text = lower(concat_ws(" ", *TEXT_COLUMNS))
    for substring in substrings:
        film = film.where(text.contains(substring))
    return film


def _contains_all(tokens: Column, required_terms: list[str]) -> Column:
    return size(array_except(lit(required_terms), tokens)) == 0
