"""Upserts and other key-based writes to stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull

from tallyworks.operators.ordered import with_row_number
from tallyworks.sources.scratch import Scratch
from tallyworks.sources.table import NULL_PARTITION, BatchId, PartitionFilter, Table


class InvalidBatch(ValueError):
    """Raised when a batch would violate a table's primary key or a not-null constraint."""


def upsert(
    table: Table, rows: DataFrame, keys: Sequence[str], required: Sequence[str] = ()
) -> int:
    """Upsert ``rows`` into the table by key, leaving all other rows unchanged.

    A batch with a null key, a duplicate key or a null in a ``required`` column is rejected before
    the table is modified. Returns the number of rows in the batch; an empty batch is a no-op.
    """
    with Scratch(table.spark, "upsert") as scratch:
        # Materialize first so that validation and the merge see exactly the same rows.
        rows, row_count = scratch.save_counting(rows)
        if row_count:
            check_keys(rows, keys, required)
            replace_keys(table, rows.select(*keys), rows)
    return row_count


def replace_keys(
    table: Table, keys: DataFrame, rows: DataFrame, batch: BatchId | None = None
) -> None:
    """Delete the existing rows that match ``keys`` and insert ``rows`` in a single write.

    This is an upsert without validation, for rows already deduplicated by an aggregation.
    If ``keys`` includes the table's partition column, only the affected partitions are rewritten.
    """
    existing_df = table.read()
    delete_keys_df = keys.toDF(*(f"_{name}" for name in keys.columns))
    join_condition = [col(name).eqNullSafe(col(f"_{name}")) for name in keys.columns]
    if table.partition_by not in keys.columns:
        table.replace(
            existing_df.join(delete_keys_df, join_condition, "left_anti").unionByName(
                rows
            ),
            batch=batch,
        )
        return
    partition_col = col(table.partition_by)
    affected_values = partition_values(keys, table.partition_by)
    existing_df = existing_df.filter(
        partition_col.isin(affected_values)
        | (partition_col.isNull() & (None in affected_values))
    )
    table.append(
        existing_df.join(delete_keys_df, join_condition, "left_anti").unionByName(rows),
        replacing=affected_values,
        batch=batch,
    )


def insert_missing(table: Table, rows: DataFrame, key: str) -> None:
    """Append one row for each non-null key that is not already in the table.

    Deduplicates with a window, so each task emits only its first row per key. ``dropDuplicates``
    does too, but it copies every string column through an aggregation buffer and shuffles wider
    rows.
    """
    existing_df = table.read()
    non_null_df = rows.select(*existing_df.columns).filter(isnotnull(key))
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    deduped_df = (
        non_null_df.withColumn("_copy_no", row_number)
        .filter("_copy_no = 1")
        .drop("_copy_no")
    )
    table.append(deduped_df.join(existing_df, key, "left_anti"))


def append_with_ids(
    table: Table,
    rows: DataFrame,
    order: Sequence[str],
    id_column: str = "id",
    batch: BatchId | None = None,
) -> None:
    """Append ``rows`` with consecutive ids after the table's maximum id, or from 1 if empty."""
    max_id = table.read().agg(F.max(id_column)).first()[0] if table.exists() else None
    numbered_df = with_row_number(rows, order, id_column)
    table.append(
        numbered_df.withColumn(id_column, col(id_column) + (max_id or 0)), batch=batch
    )


def partition_values(rows: DataFrame, column: str) -> list:
    """Collect the distinct values of a partition column (one per partition directory)."""
    return [row[0] for row in rows.select(column).distinct().collect()]


def partition_filter(rows: DataFrame, column: str) -> PartitionFilter:
    """Build a filter for the partitions in ``rows``, given a numeric, date or string column."""
    values = partition_values(rows, column)
    return {
        NULL_PARTITION if value is None else str(value) for value in values
    }.__contains__


def check_keys(
    rows: DataFrame, keys: Sequence[str], required: Sequence[str] = ()
) -> None:
    """Raise ``InvalidBatch`` on null keys, duplicate keys or nulls in a ``required`` column."""
    null_counts = [
        count_if(isnull(name)).alias(f"null {name}") for name in (*keys, *required)
    ]
    per_key_df = (
        rows.groupBy(*keys)
        .agg((F.count("*") - 1).alias("repeated key"), *null_counts)
        .drop(*keys)
    )
    totals = per_key_df.agg(
        *(F.sum(check).alias(check) for check in per_key_df.columns)
    ).first()
    violations = [
        f"{count} with a {check}" for check, count in totals.asDict().items() if count
    ]
    if violations:
        raise InvalidBatch("batch refused; rows: " + ", ".join(violations))
