"""Load the rental tables while enforcing foreign key constraints."""

from collections.abc import Mapping
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tallyworks.operators.joins import lookup, union_all
from tallyworks.plans.rentals.restore import FOREIGN_KEYS, TABLES
from tallyworks.session import run_concurrently
from tallyworks.sources.catalog import SCHEMAS
from tallyworks.sources.scratch import Scratch
from tallyworks.sources.table import Table

VIOLATIONS_TYPE = (
    "array<struct<column_name: string, parent_id: bigint, reason: string>>"
)


def load_with_foreign_key_checks(
    spark: SparkSession, sources: Mapping[str, DataFrame], root: str
) -> None:
    """Overwrite the tables ``<root>/<name>`` and ``<root>/quarantine/<name>`` from ``sources``.

    A row that references an ``absent`` or ``rejected`` parent row is quarantined in full, with
    its violations listed in the ``broken`` column. Null foreign keys are valid.
    """
    parents = {name: _get_foreign_keys(name).values() for name in TABLES}
    with Scratch(spark, "foreign-keys") as scratch:
        checked: dict[str, DataFrame] = {}
        for name in TopologicalSorter(parents).static_order():
            flagged = _with_foreign_key_violations(
                sources[name], _get_foreign_keys(name), checked
            )
            checked[name] = scratch.save(flagged) if parents[name] else flagged

        writes = []
        for name, df in checked.items():
            table = Table(spark, f"{root}/{name}", SCHEMAS[name])
            writes.append(partial(table.replace, df.filter("size(broken) = 0")))
            if parents[name]:
                rejected = df.filter("size(broken) > 0")
                writes.append(partial(quarantine(spark, root, name).replace, rejected))
        run_concurrently(spark, writes)


def quarantine(spark: SparkSession, root: str, name: str) -> Table:
    return Table(
        spark, f"{root}/quarantine/{name}", f"{SCHEMAS[name]}, broken {VIOLATIONS_TYPE}"
    )


def read_foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Return ``(table_name, row_id, column_name, parent_id, reason)`` per quarantined violation."""
    tables = {
        name: quarantine(spark, root, name).read()
        for name in TABLES
        if _get_foreign_keys(name)
    }
    return union_all(
        df.select(
            lit(name).alias("table_name"), df[0].alias("row_id"), inline("broken")
        )
        for name, df in tables.items()
    )


def _get_foreign_keys(table_name: str) -> dict[str, str]:
    """Map each foreign key column of a table to its parent table."""
    keys = ((*key.split("."), parent) for key, parent in FOREIGN_KEYS.items())
    return {column: parent for child, column, parent in keys if child == table_name}


def _with_foreign_key_violations(
    df: DataFrame, foreign_keys: Mapping[str, str], checked: Mapping[str, DataFrame]
) -> DataFrame:
    df = df.withColumn("broken", array().cast(VIOLATIONS_TYPE))
    for column, parent in foreign_keys.items():
        parent_keys = (
            checked[parent]
            .groupBy(column)
            .agg(expr("bool_or(size(broken) = 0) AS loaded"))
        )
        violation = struct(
            lit(column).alias("column_name"),
            col(column).cast("bigint").alias("parent_id"),
            when(isnull("loaded"), "absent").otherwise("rejected").alias("reason"),
        )
        is_valid = isnull(column) | col("loaded").eqNullSafe(True)
        violations = when(is_valid, col("broken")).otherwise(
            array_append("broken", violation)
        )
        flagged = lookup(df, parent_keys, column, "left").withColumn(
            "broken", violations
        )
        df = flagged.select(df.columns)
    return df
