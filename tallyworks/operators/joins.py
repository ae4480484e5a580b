"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a skewed key of ``df``.

    Spark splits a skewed join only if both sides come directly from the join's own shuffles and
    no downstream step relies on the join's partitioning. This fails when ``lookup_df`` is an
    aggregate on the join keys, or when the result is grouped by them, and the skewed key then runs
    in one task. Adding a hash of the keys as an extra join key forces dedicated shuffles. A
    plain ``join`` is enough between stored tables.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    # An int hashes differently from the equal bigint, so cast both sides to their common type.
    key_schema = df.select(*keys).union(lookup_df.select(*keys)).schema
    key_hash = F.hash(
        *(col(key).cast(field.dataType) for key, field in zip(keys, key_schema))
    )
    joined_df = df.withColumn("_route", key_hash).join(
        lookup_df.withColumn("_route", key_hash), [*keys, "_route"], how
    )
    return joined_df.drop("_route")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
