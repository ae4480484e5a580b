"""Keyed merge-on-read tables that support upserts and deletes without a rewrite."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from tallyworks.operators.joins import lookup, union_all
from tallyworks.sources.table import BatchId, PartitionFilter, Table


class ChangeLog:
    """An append-only log of upserts and tombstones; reads resolve each key to its latest change.

    A write appends only the changed rows, regardless of table size. ``partition_by`` must be one
    of the ``keys``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: str | None = None,
    ):
        self.changes = Table(
            spark, path, f"{schema}, change_no bigint, is_present boolean", partition_by
        )
        self._columns = StructType.fromDDL(schema).names
        self._keys = list(keys)

    def read(
        self, partitions: PartitionFilter = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined on the key columns in ``among``."""
        changes = self.changes.read(partitions)
        if among is not None:
            changes = lookup(changes, among, among.columns, "left_semi")
        return self._latest(changes).filter("is_present").select(*self._columns)

    def upsert(
        self,
        updates: DataFrame,
        removing: DataFrame | None = None,
        batch: BatchId | None = None,
    ) -> None:
        """Atomically delete the keys in ``removing``, then upsert ``updates`` (one row per key)."""
        change_dfs = [updates.withColumn("is_present", lit(True))]
        if removing is not None:
            change_dfs.append(
                removing.select(*self._keys, lit(False).alias("is_present"))
            )
        change_no = lit(self.changes.version() + 1)
        self.changes.append(
            union_all(change_dfs).withColumn("change_no", change_no), batch=batch
        )

    def tidy(self, retention_seconds: float) -> None:
        """Run ``Table.tidy``, keeping only the latest change per key when compacting."""
        self.changes.tidy(retention_seconds, self._latest)

    def _latest(self, changes: DataFrame) -> DataFrame:
        values = struct(*changes.drop(*self._keys).columns)
        latest = max_by(values, struct("change_no", "is_present")).alias("latest")
        return changes.groupBy(*self._keys).agg(latest).select(*self._keys, "latest.*")
