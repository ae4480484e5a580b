"""Document tables: one per repository, storing complete JSON bodies without a fixed schema."""

from collections.abc import Callable
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    localtimestamp,
    map_keys,
    when,
)

from tallyworks.functions import json_values as J
from tallyworks.functions.times import TimestampLike, timestamp_literal
from tallyworks.operators.joins import union_all
from tallyworks.operators.merge import append_with_ids, partition_values
from tallyworks.session import run_concurrently
from tallyworks.sources.catalog import SCHEMAS
from tallyworks.sources.location import Location
from tallyworks.sources.scratch import Scratch
from tallyworks.sources.table import BatchId, Table

DOCUMENT_SCHEMA = "id bigint, last_updated timestamp_ntz, document variant"
NUMBERED_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, entry_id bigint"
REJECTED_SCHEMA = f"{SCHEMAS['package_docs']}, reason string"
ARCHIVE_SCHEMA = (
    "id bigint, entry_id bigint, append_no int, last_updated timestamp_ntz, body string"
)


class RepositoryTables:
    """The per-repository tables at ``<root>/packages_<repo>``, which share a schema."""

    PREFIX = "packages_"

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = Location(spark, root)
        self._schema = schema

    def table(self, repo: str) -> Table:
        return Table(
            self.spark, f"{self.root}/{self.PREFIX}{quote(repo, safe='')}", self._schema
        )

    def rejected(self) -> Table:
        """Return the quarantine table of rejected entries, each with its ``reason``."""
        return Table(self.spark, f"{self.root}/rejected", REJECTED_SCHEMA)

    def read(self) -> DataFrame:
        """Read and union all repository tables, adding a ``repo`` column."""
        table_names = [
            name for name in self.root.names() if name.startswith(self.PREFIX)
        ]
        repos = [unquote(name.removeprefix(self.PREFIX)) for name in table_names] or [
            ""
        ]
        return union_all(
            self.table(repo).read().select(lit(repo).alias("repo"), "*")
            for repo in repos
        )


def restore_documents(
    entries_df: DataFrame, root: str, load_time: TimestampLike | None = None
) -> RepositoryTables:
    """Overwrite the table of each repository in ``entries_df``, using ``entry_id`` as the id.

    A null ``last_updated`` is filled with ``load_time``, which defaults to now. Entries whose
    body is non-null but not valid JSON are quarantined in the table ``<root>/rejected``.
    """
    tables = RepositoryTables(entries_df.sparkSession, root, DOCUMENT_SCHEMA)

    def overwrite_table(repo: str, documents_df: DataFrame) -> None:
        tables.table(repo).replace(documents_df.withColumn("id", col("entry_id")))

    _validate_and_store(
        entries_df, load_time, overwrite_table, tables.rejected().replace
    )
    return tables


def append_documents(
    entries_df: DataFrame,
    root: str,
    load_time: TimestampLike | None = None,
    append_no: int | None = None,
) -> RepositoryTables:
    """Validate entries as in ``restore_documents`` and append them with consecutive ids.

    Each table assigns ids to its valid entries in ``entry_id`` order, continuing from its maximum
    id. Pass an increasing ``append_no`` to make retries idempotent after a partial failure.
    """
    tables = RepositoryTables(entries_df.sparkSession, root, NUMBERED_DOCUMENT_SCHEMA)
    batch_id = None if append_no is None else BatchId("appends", append_no)

    def append_to_table(repo: str, documents_df: DataFrame) -> None:
        append_with_ids(tables.table(repo), documents_df, ["entry_id"], batch=batch_id)

    _validate_and_store(
        entries_df,
        load_time,
        append_to_table,
        partial(tables.rejected().append, batch=batch_id),
    )
    return tables


def describe_documents(documents_df: DataFrame) -> DataFrame:
    """Return each stored document's JSON type, top-level key count, name and architecture."""
    document = col("document")
    return documents_df.select(
        "repo",
        "id",
        "last_updated",
        J.json_type(document).alias("json_type"),
        array_size(map_keys(J.as_object(document))).alias("key_count"),
        *(
            J.as_string(J.get_field(document, key)).alias(key)
            for key in ("name", "arch")
        ),
    )


def archive_entries(
    entries_df: DataFrame, root: str, append_no: int
) -> RepositoryTables:
    """Append entries to each repository's table with consecutive ids, without validation."""
    tables = RepositoryTables(entries_df.sparkSession, root, ARCHIVE_SCHEMA)
    batch_df = entries_df.withColumn("append_no", lit(append_no))
    append_jobs = (
        partial(
            append_with_ids,
            tables.table(repo),
            batch_df.filter(col("repo") == repo),
            ["entry_id"],
        )
        for repo in partition_values(entries_df, "repo")
    )
    run_concurrently(entries_df.sparkSession, append_jobs)
    return tables


def _validate_and_store(
    entries_df: DataFrame,
    load_time: TimestampLike | None,
    write_valid: Callable[[str, DataFrame], None],
    write_rejected: Callable[[DataFrame], None],
) -> None:
    """Parse each body once, then write each repository's documents and all rejected entries."""
    spark = entries_df.sparkSession
    is_rejected = isnotnull("body") & isnull("document")
    load_timestamp = (
        localtimestamp() if load_time is None else timestamp_literal(load_time)
    )
    parsed_df = J.with_document(entries_df, fail_beyond_limits=False).withColumns(
        {
            "reason": when(is_rejected, J.parse_failure_reason()),
            "body": when(is_rejected, col("body")),
            "last_updated": coalesce(
                "last_updated", when(~is_rejected, load_timestamp)
            ),
        }
    )
    with Scratch(spark, "documents") as scratch:
        parsed_df = scratch.save(parsed_df)
        valid_df = parsed_df.filter("reason IS NULL").drop("reason", "body")
        write_jobs = [
            partial(write_valid, repo, valid_df.filter(col("repo") == repo))
            for repo in partition_values(parsed_df, "repo")
        ]
        run_concurrently(
            spark,
            [
                *write_jobs,
                partial(write_rejected, parsed_df.filter("reason IS NOT NULL")),
            ],
        )
