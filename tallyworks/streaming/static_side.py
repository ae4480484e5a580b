"""The static side of a stream-static join, bucketed so a batch reads only the buckets it needs."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, isnotnull, pmod, xxhash64
from pyspark.sql.types import IntegralType

from tallyworks.operators.merge import partition_values
from tallyworks.sources.location import Location
from tallyworks.sources.scratch import scratch_dir

ROWS_PER_BUCKET = 50_000
MAX_BUCKETS = 20_000


class BucketedLookupTable:
    """A snapshot of ``df``, taken when the stream starts and bucketed by the join key ``key``.

    Integer keys are bucketed by range, as a batch mostly references recent ids; other keys are
    hashed. ``size`` is the approximate row count.
    """

    def __init__(self, df: DataFrame, key: str, size: int):
        self._key = key
        self._key_type = df.schema[key].dataType
        self._buckets = min(max(math.ceil(size / ROWS_PER_BUCKET), 1), MAX_BUCKETS)
        self._rows = df
        self._folder = Location(
            df.sparkSession, scratch_dir(df.sparkSession, "static-side")
        )
        bucketed_df = df.filter(isnotnull(key)).withColumn("bucket", self._bucket())
        bucketed_df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
            self._folder.uri
        )
        self._filled = set(self._folder.names())

    def around(self, batch_df: DataFrame) -> DataFrame:
        """Read the buckets that the join keys in ``batch_df`` map to."""
        batch_buckets = batch_df.filter(isnotnull(self._key)).select(
            self._bucket().alias("bucket")
        )
        partition_dirs = {
            f"bucket={bucket}" for bucket in partition_values(batch_buckets, "bucket")
        } & self._filled
        if not partition_dirs:
            return self._rows.limit(0)
        reader = batch_df.sparkSession.read.schema(self._rows.schema)
        return reader.parquet(
            *(f"{self._folder}/{name}" for name in sorted(partition_dirs))
        )

    def _bucket(self) -> Column:
        key = col(self._key).try_cast(self._key_type)
        is_integral = isinstance(self._key_type, IntegralType)
        raw_bucket = floor(key / ROWS_PER_BUCKET) if is_integral else xxhash64(key)
        return pmod(raw_bucket, self._buckets)
