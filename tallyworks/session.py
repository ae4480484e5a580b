"""SparkSession defaults and helpers that depend on the session configuration."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CONCURRENT_JOBS = 8
BYTES_PER_BATCH = 4 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyworks").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def task_count(spark: SparkSession) -> int:
    """Return the tasks per stage: the shuffle partition count, but at least one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override runtime settings for the duration of a ``with`` block."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to a few MB for actions that run within the ``with`` block.

    Spark's default suits small rows. With large rows, such as whole files, a batch can reach tens
    of MB.
    """
    settings = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BYTES_PER_BATCH)}
    return session_settings(spark, settings)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently, waiting for all before raising any failure."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
