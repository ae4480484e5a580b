"""Restore the rental database from text exports and validate the result."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    to_json,
    when,
)

from tallyworks.functions.times import timestamp_literal
from tallyworks.operators.joins import union_all
from tallyworks.session import run_concurrently
from tallyworks.sources.catalog import SCHEMAS
from tallyworks.sources.literals import literal_table
from tallyworks.sources.table import Table
from tallyworks.sources.text_export import read_export, write_export

TABLES = ("film", "actor", "film_actor", "inventory", "renter", "rental", "payment")

# Maps each foreign key column to its parent table, whose key column has the same name.
FOREIGN_KEYS = {
    "film_actor.actor_id": "actor",
    "film_actor.film_id": "film",
    "inventory.film_id": "film",
    "rental.inventory_id": "inventory",
    "rental.customer_id": "renter",
    "payment.rental_id": "rental",
    "payment.customer_id": "renter",
}


def export_database(
    spark: SparkSession, tables: Mapping[str, DataFrame], export_dir: str
) -> None:
    """Write each table as tab-separated text to the new directory ``<export_dir>/<name>``."""
    run_concurrently(
        spark,
        (
            partial(write_export, df, f"{export_dir}/{name}")
            for name, df in tables.items()
        ),
    )


def restore_database(
    spark: SparkSession, export_dir: str, root: str
) -> dict[str, DataFrame]:
    """Overwrite each table ``<root>/<name>`` from ``<export_dir>/<name>`` and return the tables.

    A table whose export has a malformed line keeps its existing rows; the error is raised after
    the other tables are loaded.
    """

    def restore_table(name: str) -> DataFrame:
        table = Table(spark, f"{root}/{name}", SCHEMAS[name])
        table.replace(read_export(spark, f"{export_dir}/{name}", SCHEMAS[name]))
        return table.read()

    return dict(
        zip(
            TABLES,
            run_concurrently(spark, (partial(restore_table, name) for name in TABLES)),
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls, distinct values and characters per column, to compare database copies."""
    column_metadata, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        unpivoted_dfs.append(_unpivot_columns(df, len(column_metadata)))
        column_metadata += [(table_name, *name_and_type) for name_and_type in df.dtypes]
    values_df = union_all(unpivoted_dfs)
    is_null = isnull("number") | isnull("time") | isnull("text")
    stats_df = (
        values_df.groupBy(*values_df.columns)
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.sum(col("count") * length("text")).alias("total_chars"),
        )
    )
    metadata_df = literal_table(
        values_df.sparkSession,
        (
            (column_index, *metadata)
            for column_index, metadata in enumerate(column_metadata)
        ),
        "column_no int, table_name string, column_name string, kind string",
    )
    return (
        metadata_df.join(stats_df, "column_no", "left")
        .fillna(0)
        .withColumn("total_chars", when(col("kind") == "string", col("total_chars")))
        .drop("column_no", "kind")
    )


def audit_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the total, null and orphaned child rows for each foreign key."""
    return union_all(
        _audit_foreign_key(key, tables[key.partition(".")[0]], tables[parent])
        for key, parent in FOREIGN_KEYS.items()
    )


def _audit_foreign_key(
    foreign_key: str, child: DataFrame, parent: DataFrame
) -> DataFrame:
    """Audit one foreign key, pre-aggregating to one row per key so hot keys don't skew the join."""
    join_key = foreign_key.partition(".")[2]
    key_counts_df = (
        child.groupBy(join_key)
        .count()
        .join(parent.select(join_key, lit(True).alias("found")), join_key, "left")
    )
    orphan_condition = f"{join_key} IS NOT NULL AND found IS NULL"
    return key_counts_df.selectExpr(
        f"'{foreign_key}' AS foreign_key",
        "zeroifnull(sum(count)) AS child_rows",
        f"zeroifnull(sum(count) FILTER (WHERE {join_key} IS NULL)) AS null_rows",
        f"zeroifnull(sum(count) FILTER (WHERE {orphan_condition})) AS orphan_rows",
        f"count_if({orphan_condition}) AS orphan_keys",
    )


def _unpivot_columns(df: DataFrame, start_index: int) -> DataFrame:
    """Unpivot to one row per field, with its value in ``number``, ``time`` or ``text``.

    Integers and timestamps are not cast to strings, which is slow and makes grouping keys longer.
    """

    def build_field_struct(column_index: int, column: str, dtype: str) -> Column:
        # Fill the two unused values with constants: keys with nulls bypass Spark's fast hash map.
        values = {
            "number": lit(0).cast("bigint"),
            "time": timestamp_literal("1970-01-01"),
            "text": lit(""),
        }
        if dtype in ("int", "bigint"):
            values["number"] = col(column).cast("bigint")
        elif dtype == "timestamp_ntz":
            values["time"] = col(column)
        elif dtype.startswith("array"):
            values["text"] = to_json(column)
        else:
            values["text"] = col(column).cast("string")
        value_columns = (value.alias(name) for name, value in values.items())
        return struct(lit(column_index).alias("column_no"), *value_columns)

    fields = (
        build_field_struct(i, *name_and_type)
        for i, name_and_type in enumerate(df.dtypes, start_index)
    )
    return df.select(inline(array(*fields)))
