"""Parallel import of a relational table over JDBC."""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tallyworks.sources.table import Table

BUCKETS_PER_TASK = 8

# Without a fetch size, some databases return a task's entire result set at once.
STREAMED_RESULTS = {"fetchsize": "10000"}


class IncompleteImportError(RuntimeError):
    """The imported row count does not match the source table's row count."""


class _KeyRange(NamedTuple):
    low: int
    high: int
    rows: int


@dataclass(frozen=True)
class SourceTable:
    """A table with an integer ``key``, in a database that quotes identifiers with double quotes.

    ``name`` is interpolated into SQL unescaped. ``properties`` (user, password) are passed to the
    JDBC connection.
    """

    url: str
    name: str
    key: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def query(
        self, spark: SparkSession, sql: str, predicates: list[str] | None = None
    ) -> DataFrame:
        properties = {**STREAMED_RESULTS, **self.properties}
        return spark.read.jdbc(
            self.url, f"({sql}) source", predicates=predicates, properties=properties
        )


def import_table(
    spark: SparkSession,
    source: SourceTable,
    schema: str,
    path: str,
    connections: int = 8,
) -> Table:
    """Overwrite the table at ``path`` with the source rows, but only if the row counts match.

    The rows are read in about ``connections`` key ranges of similar size.
    """
    columns = StructType.fromDDL(schema)
    (full_range,) = _query_range_stats(spark, source, source.name)
    predicates = range_predicates(
        _quote_identifier(source.key),
        compute_key_boundaries(spark, source, full_range, connections),
    )
    select_list = ", ".join(_select_expression(column) for column in columns)
    source_df = source.query(
        spark, f"SELECT {select_list} FROM {source.name}", predicates
    )

    def validate_row_count(imported_df: DataFrame) -> None:
        if (count := imported_df.count()) != full_range.rows:
            raise IncompleteImportError(
                f"{source.name} has {full_range.rows} rows, but {count} were copied"
            )

    table = Table(spark, path, schema)
    table.replace(
        source_df.select(
            *(col(column.name).cast(column.dataType) for column in columns)
        ),
        check=validate_row_count,
    )
    return table


def compute_key_boundaries(
    spark: SparkSession, source: SourceTable, whole: _KeyRange, tasks: int
) -> list[int]:
    """Return boundary keys that split the table into ranges with similar row counts.

    A fixed stride between the minimum and maximum key would skew partitions when ids are sparse.
    """
    rows_per_task = math.ceil(whole.rows / tasks)
    boundaries, partition_rows = [], 0
    for key_range in _split_key_range(spark, source, whole, rows_per_task):
        if partition_rows >= rows_per_task:
            boundaries.append(key_range.low)
            partition_rows = 0
        partition_rows += key_range.rows
    return boundaries


def range_predicates(key: str, boundaries: list[int]) -> list[str] | None:
    """Build JDBC partition predicates such that every row matches exactly one."""
    if not boundaries:
        return None
    inner_ranges = [
        f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(boundaries)
    ]
    return [
        f"{key} < {boundaries[0]} OR {key} IS NULL",
        *inner_ranges,
        f"{key} >= {boundaries[-1]}",
    ]


def _split_key_range(
    spark: SparkSession, source: SourceTable, keys: _KeyRange, most_rows: int
) -> Iterator[_KeyRange]:
    """Recursively split a key range using histograms computed by the database.

    Splitting stops when a subrange has at most ``most_rows`` rows or covers a single key.
    """
    if keys.rows <= most_rows or keys.low == keys.high:
        if keys.rows:
            yield keys
        return
    key = _quote_identifier(source.key)
    midpoint = (keys.low + keys.high + 1) // 2
    width = max(
        1,
        (keys.high - keys.low) // (BUCKETS_PER_TASK * math.ceil(keys.rows / most_rows)),
    )
    bucketed = (
        f"(SELECT {key}, FLOOR(({key} - ({midpoint})) / {width}) AS key_bucket FROM {source.name} "
        f"WHERE {key} BETWEEN {keys.low} AND {keys.high}) bucketed GROUP BY key_bucket"
    )
    for bucket in sorted(_query_range_stats(spark, source, bucketed)):
        yield from _split_key_range(spark, source, bucket, most_rows)


def _query_range_stats(
    spark: SparkSession, source: SourceTable, relation: str
) -> list[_KeyRange]:
    key = _quote_identifier(source.key)
    stats = source.query(
        spark,
        f"SELECT MIN({key}) AS low, MAX({key}) AS high, COUNT(*) AS total FROM {relation}",
    )
    return [_KeyRange(*(int(value or 0) for value in row)) for row in stats.collect()]


def _select_expression(column: StructField) -> str:
    """Return the SQL expression that selects ``column``.

    ``timestamp_ntz`` values are cast to text because JDBC would shift them by the reading
    machine's time zone.
    """
    name = _quote_identifier(column.name)
    return (
        f"CAST({name} AS VARCHAR(32)) AS {name}"
        if isinstance(column.dataType, TimestampNTZType)
        else name
    )


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
