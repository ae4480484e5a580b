"""Python tasks receive pages in small Arrow batches, regardless of the total page count."""

import pyarrow as pa
import pytest
from pyspark.accumulators import AddingAccumulatorParam

from tallyworks.plans.sales.extraction import extract
from tallyworks.plans.sales.metered import extract_metered
from tallyworks.session import session_settings
from tallyworks.sources import named_files
from tallyworks.sources.sales_service import RecordedSalesService

DAY = "2022-08-09"
PAGES = 200
PAGE_BYTES = 100_000
SMALL_BATCH_BYTES = 50 * PAGE_BYTES
SINGLE_TASK_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.leafNodeDefaultParallelism": "1",
}


@pytest.fixture
def feed(spark):
    return spark.range(1, PAGES + 1, numPartitions=1).selectExpr(
        "id AS response_id",
        f"date'{DAY}' AS sale_date",
        "int(id) AS page",
        "200 AS status",
        f"concat('[', id, repeat(' ', {PAGE_BYTES}), ']') AS body",
    )


@pytest.fixture
def largest_batch(feed, monkeypatch):
    """Return a callable that reports the byte size of the largest batch a Python task received."""
    batch_sizes = feed.sparkSession.sparkContext.accumulator(
        [], AddingAccumulatorParam([])
    )
    original_map_in_arrow = type(feed).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        def record_batch_size(batch: pa.RecordBatch) -> pa.RecordBatch:
            batch_sizes.add([batch.nbytes])
            return batch

        return original_map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(feed), "mapInArrow", spy_map_in_arrow)
    return lambda: max(batch_sizes.value)


def test_extract_metered_processes_many_pages_in_small_batches(
    spark, feed, largest_batch, tmp_path
):
    # Dummy token for testing.
    extract_metered(
        spark, RecordedSalesService(feed), {DAY: f"{tmp_path}/day"}, token="made-up"
    )
    assert len(list(tmp_path.glob("day/*.json"))) == PAGES
    assert largest_batch() < SMALL_BATCH_BYTES


def test_extract_processes_many_pages_in_small_batches(
    spark, feed, largest_batch, tmp_path
):
    # Dummy token for testing.
    with session_settings(spark, SINGLE_TASK_CONF):
        extract(spark, RecordedSalesService(feed), DAY, str(tmp_path), token="made-up")
    assert len(list(tmp_path.glob(f"sales/{DAY}/*.json"))) == PAGES
    assert largest_batch() < SMALL_BATCH_BYTES


def test_named_files_are_written_in_small_batches(feed, largest_batch, tmp_path):
    files = feed.selectExpr(
        "concat(page, '.json') AS name", "if(page > 1, body, NULL) AS content"
    )
    named_files.write_files(files, f"file:{tmp_path}")
    assert len(list(tmp_path.glob("*.json"))) == PAGES - 1
    assert (tmp_path / "2.json").read_text() == f"[2{' ' * PAGE_BYTES}]"
    assert largest_batch() < SMALL_BATCH_BYTES
