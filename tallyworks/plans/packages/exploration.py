"""Search and profiling for JSON documents with an unknown schema."""

import json
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    lit,
    posexplode_outer,
    when,
    zeroifnull,
)

from tallyworks.functions import json_values as J
from tallyworks.operators.joins import lookup
from tallyworks.sources.scratch import Scratch


def filter_by_json_pattern(entries_df: DataFrame, pattern: str) -> DataFrame:
    """Return the entries whose body contains the JSON ``pattern``, ignoring any extra content."""
    parsed_pattern = json.loads(pattern, parse_float=Decimal)
    matches_df = J.with_document(entries_df).filter(
        J.contains(col("document"), parsed_pattern)
    )
    return matches_df.select(
        "entry_id", "repo", J.as_string(J.get_field("document", "name")).alias("name")
    )


def key_profile(entries_df: DataFrame) -> DataFrame:
    """Count each repository's JSON objects by key path (JSON Pointer) and value type.

    Nested objects are flattened to any depth, one level per pass; arrays are not traversed.
    """
    scratch = Scratch(entries_df.sparkSession, "key-profile")
    objects_df = J.with_document(entries_df).filter(J.is_object(col("document")))
    roots_df = objects_df.select(
        "repo", lit("").alias("key_path"), col("document").alias("nested")
    )
    level_df, nested_count = scratch.save_counting(
        _explode_members(roots_df), isnotnull("nested")
    )
    repo_totals_df = (
        level_df.filter("is_first").groupBy("repo").agg(count("*").alias("used"))
    )
    while nested_count:
        level_df, nested_count = scratch.save_counting(
            _explode_members(level_df.filter("nested IS NOT NULL")), isnotnull("nested")
        )

    paths_df = scratch.read_all().filter("key_path IS NOT NULL")
    path_counts_df = paths_df.groupBy("repo", "key_path", "json_type").agg(
        count("*").alias("document_count")
    )
    return (
        lookup(path_counts_df, repo_totals_df, "repo")
        .withColumn("document_share", expr("document_count / used"))
        .drop("used")
    )


def _explode_members(parents_df: DataFrame) -> DataFrame:
    """Explode ``nested`` into one row per member; an empty object yields one row with a null path."""
    members_df = parents_df.select(
        "repo", "key_path", posexplode_outer(J.as_object(col("nested")))
    )
    value = col("value")
    return members_df.select(
        "repo",
        expr(
            "concat(key_path, '/', replace(replace(key, '~', '~0'), '/', '~1')) AS key_path"
        ),
        J.json_type(value).alias("json_type"),
        when(J.is_object(value), value).alias("nested"),
        (zeroifnull("pos") == 0).alias("is_first"),
    )
