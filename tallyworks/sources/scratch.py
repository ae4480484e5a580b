"""Materialize intermediate results in the cluster's shared checkpoint directory.

Writing a table truncates lineage, survives executor loss and, unlike caching a DataFrame, gives the
planner accurate size statistics. Those later determine whether the table can be broadcast.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, when
from pyspark.sql.types import StructType

from tallyworks.session import session_settings
from tallyworks.sources.location import Location, TempFolder

# Stack of active ``removing_scratch`` blocks, each tracking the folders it has yet to clean up.
_OPEN_BLOCKS: list[set[TempFolder]] = []
# A task sorts rows by partition column unless the concurrent writer limit exceeds the number of
# output partitions.
_TWO_FOLDERS_UNSORTED = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(_local_scratch_root().name)
    return context.getCheckpointDir()


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the shared checkpoint directory."""
    return _new_scratch_folder(spark, label).uri


@contextmanager
def removing_scratch() -> Iterator[None]:
    """On exit, delete all scratch folders that this process created within the block.

    Results may depend on those tables, so write or show them before the block ends.
    """
    _OPEN_BLOCKS.append(set())
    try:
        yield
    finally:
        for folder in _OPEN_BLOCKS.pop():
            folder.remove()


class Scratch:
    """A private folder of intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._root = _new_scratch_folder(spark, label)
        self._saved: list[TempFolder] = []
        self._latest_schema: StructType | None = None

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error: object) -> None:
        self._root.remove()
        for tracked_folders in _OPEN_BLOCKS:
            tracked_folders.discard(self._root)

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads the saved files."""
        folder = TempFolder(self._root, "table")
        df.write.parquet(folder.uri)
        self._saved.append(folder)
        self._latest_schema = df.schema
        return self._read([folder])

    def save_counting(
        self, df: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Save ``df`` and, in the same pass, count all rows or those matching ``condition``."""
        observation = Observation()
        count_expr = count("*") if condition is None else count_if(condition)
        saved_df = self.save(df.observe(observation, count_expr.alias("rows")))
        return saved_df, observation.get["rows"]

    def save_split(
        self, df: DataFrame, condition: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Save the rows matching ``condition`` and the remaining rows as two tables in one pass."""
        folder = TempFolder(self._root, "split")
        labeled_df = df.withColumn(
            "split_side", when(condition, "met").otherwise("other")
        )
        with session_settings(self._spark, _TWO_FOLDERS_UNSORTED):
            labeled_df.write.partitionBy("split_side").parquet(folder.uri)

        def read_partition(partition_dir: Location) -> DataFrame:
            if not partition_dir.exists():
                return df.limit(0)
            return self._spark.read.schema(df.schema).parquet(partition_dir.uri)

        return read_partition(folder / "split_side=met"), read_partition(
            folder / "split_side=other"
        )

    def read_all(self) -> DataFrame:
        """Read all saved tables in one scan, for loops that append rows with the same schema."""
        return self._read(self._saved)

    def release_earlier(self) -> None:
        """Delete all but the latest table, for loops where each iteration supersedes the last."""
        while len(self._saved) > 1:
            self._saved.pop(0).remove()

    def _read(self, folders: list[TempFolder]) -> DataFrame:
        return self._spark.read.schema(self._latest_schema).parquet(
            *(folder.uri for folder in folders)
        )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Save ``df`` to scratch storage so a plan can reuse it without recomputation."""
    return Scratch(df.sparkSession, label).save(df)


def _new_scratch_folder(spark: SparkSession, label: str) -> TempFolder:
    folder = TempFolder(Location(spark, shared_dir(spark)), label)
    if _OPEN_BLOCKS:
        _OPEN_BLOCKS[-1].add(folder)
    return folder


@cache
def _local_scratch_root() -> tempfile.TemporaryDirectory:
    """Return the fallback checkpoint directory for local sessions, deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="tallyworks-", ignore_cleanup_errors=True)
