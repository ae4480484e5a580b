"""Typed views of the package documents: latest versions, version history and dependencies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from tallyworks.functions import json_values as J
from tallyworks.operators.graph import reachable
from tallyworks.operators.ordered import OrderedGroups, max_before, sum_before
from tallyworks.sources.scratch import materialize

PACKAGE_KEYS = ["repo", "name"]


def latest_versions(entries_df: DataFrame) -> DataFrame:
    """Return each package's latest document as typed columns, along with its document count."""
    download_size = J.as_integer(J.get_field("document", "size.download"))
    return _latest_per_package(
        _select_named_packages(
            entries_df,
            version=_string_field("version"),
            arch=_string_field("arch"),
            download_size=download_size,
        )
    )


def version_history(entries_df: DataFrame) -> DataFrame:
    """Collapse each package's consecutive same-version documents into numbered validity periods."""
    timestamped_df = _select_named_packages(
        entries_df.filter("last_updated IS NOT NULL"), version=_string_field("version")
    )
    versions_df = materialize(timestamped_df, "package-versions").filter(
        "version IS NOT NULL"
    )

    sort_cols = ["last_updated", "entry_id"]
    version_changed = (~col("previous.version").eqNullSafe(col("version"))).cast("int")
    numbered_df = (
        OrderedGroups.of(versions_df, PACKAGE_KEYS, sort_cols)
        .with_preceding(previous=max_before(struct(*sort_cols, "version")))
        .with_preceding(periods_before=sum_before(version_changed))
        .rows.withColumn("own_period", col("periods_before") + version_changed)
    )

    # A period's first document is also assigned to the previous period to provide its valid_to.
    period_no = explode(array_distinct(array("periods_before", "own_period")))
    in_period = col("period_no") == col("own_period")
    return (
        numbered_df.withColumn("period_no", period_no)
        .filter("period_no > 0")
        .groupBy(*PACKAGE_KEYS, "period_no")
        .agg(
            F.min(when(in_period, col("version"))).alias("version"),
            F.min("last_updated").alias("valid_from"),
            F.min(when(~in_period, col("last_updated"))).alias("valid_to"),
            count_if(in_period).alias("document_count"),
        )
    )


def dependency_closure(entries_df: DataFrame) -> DataFrame:
    """Resolve each package's transitive dependencies in its repository from the latest documents."""
    depends = array_compact(
        transform(J.as_array(J.get_field("document", "depends")), J.as_string)
    )
    packages_df = materialize(
        _latest_per_package(_select_named_packages(entries_df, depends=depends)).select(
            *PACKAGE_KEYS, "depends"
        ),
        "packages",
    )
    edges_df = packages_df.select(
        *PACKAGE_KEYS, explode("depends").alias("needed")
    ).select(
        struct(*PACKAGE_KEYS).alias("source"),
        struct("repo", col("needed").alias("name")).alias("target"),
    )
    closure_df = reachable(edges_df).select(
        "source.*", col("target.name").alias("dependency"), "depth"
    )
    known_packages_df = packages_df.select(
        "repo", col("name").alias("dependency"), lit(True).alias("has_document")
    )
    flagged_df = closure_df.join(
        known_packages_df, ["repo", "dependency"], "left"
    ).fillna({"has_document": False})
    return flagged_df.select(*closure_df.columns, "has_document")


def _string_field(key: str) -> Column:
    return J.as_string(J.get_field("document", key))


def _select_named_packages(entries_df: DataFrame, **fields: Column) -> DataFrame:
    """Extract ``fields`` from objects that have a name, dropping the body to avoid shuffling it."""
    extracted_df = J.with_document(entries_df).withColumns(
        {"name": _string_field("name"), **fields}
    )
    return extracted_df.filter("name IS NOT NULL").select(
        *PACKAGE_KEYS, "entry_id", "last_updated", *fields
    )


def _latest_per_package(packages_df: DataFrame) -> DataFrame:
    """Keep each package's latest row by ``last_updated`` (nulls are oldest), then ``entry_id``."""
    payload = struct(
        *(column for column in packages_df.columns if column not in PACKAGE_KEYS)
    )
    latest = max_by(payload, struct("last_updated", "entry_id")).alias("newest")
    latest_df = packages_df.groupBy(*PACKAGE_KEYS).agg(
        latest, count("*").alias("document_count")
    )
    return latest_df.select(*PACKAGE_KEYS, "newest.*", "document_count")
