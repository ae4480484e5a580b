"""Entry points for the package jobs, which read ``package_docs`` from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tallyworks.functions import json_values as J
from tallyworks.functions.times import TimestampLike, timestamp_literal
from tallyworks.operators.joins import union_all
from tallyworks.plans.packages import catalog, documents, exploration
from tallyworks.sources.catalog import read_table
from tallyworks.sources.scratch import scratch_dir


def json_document_table(
    spark: SparkSession,
    data_dir: str,
    load_time: TimestampLike | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Restore the documents into one table per repository and summarize each stored document."""
    root = output_dir or scratch_dir(spark, "documents")
    return documents.describe_documents(
        documents.restore_documents(
            _read_entries(spark, data_dir), root, load_time
        ).read()
    )


def identity_append(
    spark: SparkSession,
    data_dir: str,
    cutover: TimestampLike = "2022-05-01",
    output_dir: str | None = None,
) -> DataFrame:
    """Archive the backlog before ``cutover``, then the rest, and return the assigned ids."""
    entries_df = _read_entries(spark, data_dir)
    root = output_dir or scratch_dir(spark, "archive")
    in_backlog = coalesce(col("last_updated") < timestamp_literal(cutover), lit(False))
    documents.archive_entries(entries_df.filter(in_backlog), root, append_no=1)
    archive_tables = documents.archive_entries(
        entries_df.filter(~in_backlog), root, append_no=2
    )
    return archive_tables.read().select("entry_id", "repo", "id", "append_no")


def checked_document_append(
    spark: SparkSession,
    data_dir: str,
    load_time: TimestampLike | None = None,
    cutover: TimestampLike = "2022-05-01",
    output_dir: str | None = None,
) -> DataFrame:
    """Validate and append the backlog before ``cutover``, then the rest; return each outcome."""
    entries_df = _read_entries(spark, data_dir)
    root = output_dir or scratch_dir(spark, "documents")
    in_backlog = coalesce(col("last_updated") < timestamp_literal(cutover), lit(False))
    documents.append_documents(entries_df.filter(in_backlog), root, load_time)
    tables = documents.append_documents(entries_df.filter(~in_backlog), root, load_time)
    stored_df = tables.read().select(
        "entry_id",
        "repo",
        lit("stored").alias("outcome"),
        "id",
        "last_updated",
        J.json_type(col("document")).alias("json_type"),
        J.as_string(J.get_field("document", "name")).alias("name"),
    )
    rejected_df = (
        tables.rejected().read().selectExpr("entry_id", "repo", "'rejected' AS outcome")
    )
    return union_all([stored_df, rejected_df])


def package_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typed catalog from the latest document of each package."""
    return catalog.latest_versions(_read_entries(spark, data_dir))


def package_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each package's version history as validity periods (SCD Type 2)."""
    return catalog.version_history(_read_entries(spark, data_dir))


def package_dependency_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each package's direct and transitive dependencies."""
    return catalog.dependency_closure(_read_entries(spark, data_dir))


def package_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the key paths in the documents by type and frequency."""
    return exploration.key_profile(_read_entries(spark, data_dir))


def package_containment_search(
    spark: SparkSession,
    data_dir: str,
    pattern: str = '{"arch": "amd64", "tags": ["database", "library"]}',
) -> DataFrame:
    """Find the documents that contain a JSON pattern."""
    return exploration.filter_by_json_pattern(_read_entries(spark, data_dir), pattern)


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "package_docs")
