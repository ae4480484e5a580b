"""Helpers for streaming queries that apply each micro-batch to stored tables exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from tallyworks.session import session_settings
from tallyworks.sources.location import Location
from tallyworks.sources.scratch import Scratch
from tallyworks.sources.table import RETENTION_SECONDS, BatchId

# These jobs accept arbitrarily late events, so state never expires. RocksDB keeps it on disk
# instead of the heap, and changelog checkpointing uploads only the changes.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A plain rename is atomic on a mounted disk; the default manager spawns several processes per rename.
CHECKPOINT_FILE_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint, trigger, state and retention settings for a streaming query.

    Restarting with the same ``checkpoint_dir`` resumes the query. With ``interval=None`` it
    processes the available data and stops. ``state_partitions`` is fixed on the first run and
    defaults to the session's shuffle partitions. Set ``unique_source`` to skip stateful
    deduplication if the source never delivers an event twice.
    Files that a running query has written and compacted are deleted after ``retention_seconds``,
    so reads of its tables must finish within that time.
    """

    checkpoint_dir: str
    interval: str | None = "60 seconds"
    state_partitions: int | None = None
    unique_source: bool = False
    retention_seconds: float = RETENTION_SECONDS


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in ``source_dir`` and its subdirectories as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def deduplicate_stream(
    stream: DataFrame, keys: list[str], options: StreamOptions
) -> DataFrame:
    """Keep the first event for each key, however late its duplicates arrive.

    On a stream, ``dropDuplicates`` shuffles all duplicates of an event to one task. A first pass is
    therefore salted with the input partition id, to limit skew from heavily duplicated events.
    """
    if options.unique_source:
        return stream
    partially_deduplicated = stream.withColumn(
        "_salt", spark_partition_id()
    ).dropDuplicates([*keys, "_salt"])
    return partially_deduplicated.drop("_salt").dropDuplicates(keys)


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, BatchId], None],
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start ``stream`` and call ``process_batch`` with each non-empty micro-batch and its id.

    The batch is materialized first and passed as a static DataFrame. ``process_batch`` can then
    read it repeatedly without re-running the stateful plan, and its joins get the accurate size
    statistics and skew handling that a streaming plan lacks. It must pass the batch id to every
    table it writes, which makes replays idempotent.
    """
    spark = stream.sparkSession

    def run_batch(batch_df: DataFrame, batch_number: int) -> None:
        # The query id is stored in the checkpoint, so a new checkpoint's batches are not replays.
        batch_id = BatchId(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_number
        )
        with Scratch(spark, "micro-batch") as scratch:
            materialized_df, row_count = scratch.save_counting(batch_df)
            if row_count:
                process_batch(materialized_df, batch_id)

    checkpoint = Location(spark, options.checkpoint_dir)
    settings = {
        **ROCKSDB_STATE_STORE_CONF,
        **(CHECKPOINT_FILE_MANAGER_CONF if checkpoint.is_mounted else {}),
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(run_batch)
        .trigger(**trigger)
    )
    with session_settings(spark, settings):
        return writer.option("checkpointLocation", checkpoint.uri).start()
