"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, and its append mode exposes partial writes.
Here each write goes to a new folder, and a small version file (the manifest) then lists the
folders that make up the table::

    <table>/load=<tier>-<id>/[<partition column>=<value>/]part-*.parquet
    <table>/_versions/<number>.json

Writes never move or delete data files, so a failed write leaves the table unchanged and concurrent
readers are unaffected. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
import time
from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, inline, lit
from pyspark.sql.types import ArrayType, StructType

from tallyworks.sources.location import Location, TempFolder

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Appends start at tier 0. This many loads in one tier are compacted into one load in the next.
LOADS_PER_MERGE = 8
WHOLE_TABLE_TIER = 99
RETENTION_SECONDS = 3600.0

# Predicate on the partition value parsed from the folder name; None selects all partitions.
PartitionFilter = Callable[[str], bool] | None


class BatchId(NamedTuple):
    """Identifies a stream's micro-batch, so table writes are idempotent when it is replayed."""

    stream: str
    number: int


@dataclass
class _Version:
    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    properties: dict = field(default_factory=dict)

    def includes(self, batch: BatchId | None) -> bool:
        return batch is not None and self.batches.get(batch.stream, -1) >= batch.number


class Table:
    """A versioned Parquet table.

    If ``schema`` is omitted, it is inferred from the data written. If ``partition_by`` is omitted,
    the table keeps its existing partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.partition_by = partition_by or self._latest().partition_by
        self._declared = StructType.fromDDL(schema) if schema else None
        self._own: dict[str, TempFolder] = {}
        self._unused_since: dict[str, float] = {}

    def exists(self) -> bool:
        return self._version_file(1).exists()

    def create_if_absent(self) -> None:
        """Create an empty table with the declared schema, unless the table already exists."""
        if self._declared is None:
            raise ValueError(f"creating {self.location} needs a declared schema")
        if not self.exists():
            self._advance(_Version(), self._declared, None)

    def read(self, partition_filter: PartitionFilter = None) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame.

        Partitions excluded by ``partition_filter`` are pruned before file listing.
        """
        version = self._latest()
        schema = self._schema_of(version)
        if schema is None:
            raise FileNotFoundError(f"no table at {self.location}")
        selected_folders = [
            folder
            for folder in version.folders
            if partition_filter is None
            or partition_filter(unquote(folder.rpartition("=")[2]))
        ]
        return self._read_folders(selected_folders, schema)

    def version(self) -> int:
        """Return the current version number, which is the number of commits so far."""
        return self._latest().number

    def properties(self) -> dict:
        """Return the table properties: small JSON values committed with the current data."""
        return self._latest().properties

    def replace(
        self,
        df: DataFrame,
        *,
        batch: BatchId | None = None,
        check: Callable[[DataFrame], None] | None = None,
        properties: dict | None = None,
    ) -> None:
        """Atomically overwrite the table with ``df``.

        ``check`` validates the written data before the commit and may raise to abort it.
        """
        version = self._latest()
        if version.includes(batch):
            return
        schema = self._declared or df.schema
        version.folders = self._write(df, schema, WHOLE_TABLE_TIER)
        version.properties = properties or {}
        if check:
            check(self._read_folders(version.folders, schema))
        self._advance(version, schema, batch)

    def append(
        self, df: DataFrame, *, replacing: Collection = (), batch: BatchId | None = None
    ) -> None:
        """Append ``df`` and drop the existing partitions listed in ``replacing`` in one commit."""
        version = self._latest()
        if version.includes(batch):
            return
        if version.folders and version.partition_by != self.partition_by:
            raise ValueError(
                f"{self.location} is partitioned by {version.partition_by}, not {self.partition_by}"
            )
        schema = self._schema_of(version) or df.schema
        dropped_partitions = {
            f"{self.partition_by}={NULL_PARTITION if value is None else value}"
            for value in replacing
        }
        retained_folders = [
            folder
            for folder in version.folders
            if unquote(folder.rpartition("/")[2]) not in dropped_partitions
        ]
        version.folders = retained_folders + self._write(df, schema, tier=0)
        self._advance(version, schema, batch)

    def compact(self) -> None:
        """Rewrite the table to compact small appended files into fewer, larger ones."""
        self.replace(self.read().hint("rebalance"), properties=self.properties())

    def tidy(
        self,
        retention_seconds: float,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Run tiered compaction, applying ``combine`` to the merged rows, then call ``expire``.

        When called after each of n appends, this keeps O(log n) folders per partition and rewrites
        each row O(log n) times.
        """
        while folders_to_compact := _select_folders_to_compact(
            (version := self._latest()).folders
        ):
            schema = self._schema_of(version)
            df = combine(self._read_folders(folders_to_compact, schema)).hint(
                "rebalance"
            )
            compacted_folders = self._write(
                df, schema, _tier(folders_to_compact[0]) + 1
            )
            version.folders = (
                sorted(set(version.folders) - set(folders_to_compact))
                + compacted_folders
            )
            self._advance(version, schema, None)
        self.expire(retention_seconds)

    def expire(self, retention_seconds: float) -> None:
        """Delete unreferenced folders and version files written by this instance.

        Each is retained for ``retention_seconds`` after it is first found to be unreferenced.
        """
        version, now = self._latest(), time.monotonic()
        referenced = {
            *version.folders,
            *map(_version_name, _search_path(version.number)),
        }
        for name in self._own.keys() - referenced:
            if now - self._unused_since.setdefault(name, now) >= retention_seconds:
                del self._unused_since[name]
                root = self._own.pop(name)
                root.remove(
                    name.partition("/")[2] if root in self._own.values() else ""
                )

    def superseded_loads(self) -> list[str]:
        """List load folders not referenced by the current version. Do not call during a write."""
        active_loads = {folder.partition("/")[0] for folder in self._latest().folders}
        loads = (name for name in self.location.names() if name.startswith("load="))
        return [f"{self.location}/{name}" for name in loads if name not in active_loads]

    def _schema_of(self, version: _Version) -> StructType | None:
        return self._declared or (
            version.schema and StructType.fromJson(version.schema)
        )

    def _read_folders(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            empty_generator = inline(lit(None).cast(ArrayType(schema)))
            return self.spark.range(0).select(empty_generator).limit(0)
        paths = [f"{self.location}/{folder}" for folder in folders]
        reader = self.spark.read.schema(schema).option("basePath", self.location.uri)
        return reader.parquet(*paths).select(*schema.names)

    def _write(self, df: DataFrame, schema: StructType, tier: int) -> list[str]:
        """Write ``df`` as a new load and return its non-empty folders."""
        load = TempFolder(self.location, f"load={tier}")
        df = df.to(schema.toNullable())
        if self.partition_by is None:
            observation = Observation()
            df.observe(observation, count("*").alias("rows")).write.parquet(load.uri)
            self._own[load.name] = load
            return [load.name] if observation.get["rows"] else []
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        rebalanced_df = df.hint("rebalance", self.partition_by)
        rebalanced_df.write.partitionBy(self.partition_by).parquet(load.uri)
        prefix = f"{self.partition_by}="
        folders = [
            f"{load.name}/{name}" for name in load.names() if name.startswith(prefix)
        ]
        self._own.update(dict.fromkeys(folders or [load.name], load))
        return folders

    def _version_file(self, number: int) -> Location:
        return self.location / _version_name(number)

    def _latest(self) -> _Version:
        """Load the latest version, using exponential search to avoid listing version files."""
        bit_length = 0
        while self._version_file(1 << bit_length).exists():
            bit_length += 1
        if not bit_length:
            return _Version()
        number = 1 << bit_length - 1
        for bit in reversed(range(bit_length - 1)):
            if self._version_file(number | 1 << bit).exists():
                number |= 1 << bit
        return _Version(**json.loads(self._version_file(number).read_bytes()))

    def _advance(
        self, version: _Version, schema: StructType, batch: BatchId | None
    ) -> None:
        version.number += 1
        version.schema, version.partition_by = schema.jsonValue(), self.partition_by
        if batch:
            version.batches[batch.stream] = batch.number
        self._publish(version)

    def _publish(self, version: _Version) -> None:
        temp_file = TempFolder(self.location / "_versions", "_draft")
        temp_file.write_bytes(json.dumps(asdict(version)).encode())
        temp_file.rename(self._version_file(version.number))
        self._own[_version_name(version.number)] = temp_file


def _version_name(number: int) -> str:
    return f"_versions/{number:010d}.json"


def _search_path(number: int) -> set[int]:
    """Return the versions needed to locate ``number``: powers of two and its binary prefixes."""
    bits = range(number.bit_length())
    return {1 << bit for bit in bits} | {number >> bit << bit for bit in bits}


def _tier(folder: str) -> int:
    tier_match = re.match(r"load=([0-9]{1,2})-", folder)
    return int(tier_match[1]) if tier_match else 0


def _select_folders_to_compact(folders: list[str]) -> list[str]:
    """Return the folders of partitions due for compaction, from the lowest eligible tier only."""
    groups = defaultdict(list)
    for folder in folders:
        groups[_tier(folder), folder.partition("/")[2]].append(folder)
    eligible_keys = sorted(
        key for key, group in groups.items() if len(group) >= LOADS_PER_MERGE
    )
    return [
        folder
        for key in eligible_keys
        if key[0] == eligible_keys[0][0]
        for folder in groups[key]
    ]
