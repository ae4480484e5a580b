"""Check that micro-batch cost scales with the new input, not with the accumulated history."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyworks.sources import table as tables
from tallyworks.sources.catalog import SCHEMAS
from tallyworks.sources.change_log import ChangeLog
from tallyworks.sources.table import Table
from tallyworks.streaming import rentals, rides, sales, static_side
from tallyworks.streaming.runner import StreamOptions, read_parquet_stream
from tests.fake_service import make_sale
from tests.support import make_arrow_table, collect_sorted_rows

NOON = datetime(2024, 1, 31, 12)
DAY = date(2022, 8, 9)
ONE = Decimal("1.00")


class StreamCostMeter:
    """Runs a stream once per batch and records the last run's rows written, folders listed and plan."""

    def __init__(self, spark, folder, monkeypatch):
        self.spark = spark
        self.folder = folder
        self.deliveries = 0
        read_folders = Table._read_folders

        def spy_read_folders(table, folders, schema):
            self.listed.update(folders)
            return read_folders(table, folders, schema)

        monkeypatch.setattr(Table, "_read_folders", spy_read_folders)

    def deliver(self, start, **sources):
        self.deliveries, self.listed, files_before = (
            self.deliveries + 1,
            set(),
            self._files(),
        )
        for name, rows in sources.items():
            (self.folder / name).mkdir(exist_ok=True)
            file = self.folder / name / f"{self.deliveries}.parquet"
            pq.write_table(make_arrow_table(SCHEMAS[name], rows), file)
        streams = [
            read_parquet_stream(self.spark, f"{self.folder}/{name}", SCHEMAS[name])
            for name in sources
        ]
        options = StreamOptions(
            f"{self.folder}/checkpoint", interval=None, state_partitions=2
        )
        query = start(*streams, f"{self.folder}/output", options)
        assert query.awaitTermination(120)
        self.plan = query._jsq.explainInternal(False)
        self.written = sum(
            pq.read_metadata(file).num_rows for file in self._files() - files_before
        )

    def _files(self):
        return set(self.folder.rglob("part-*.parquet"))


@pytest.fixture
def meter(spark, tmp_path, monkeypatch):
    return StreamCostMeter(spark, tmp_path, monkeypatch)


@pytest.mark.parametrize(
    ("start", "written", "listed"),
    [
        (rides.track_distances, 1, 0),
        (rides.track_hours, 1, 0),
        (rides.track_shifts, 2, 1),
    ],
)
def test_new_ride_is_processed_incrementally(meter, start, written, listed):
    history = [
        (str(n), "u", str(n // 10), 1.0, 2.0, NOON - timedelta(n % 10))
        for n in range(5000)
    ]
    meter.deliver(start, rides=history)
    meter.deliver(start, rides=[("new", "u", "7", 1.0, 2.0, NOON), history[0]])
    assert (meter.written, len(meter.listed)) == (written, listed)
    assert "StreamingDeduplicate" in meter.plan
    assert not any(name in meter.plan for name in ("Python", "Arrow", "Pandas"))


def test_corrected_page_writes_only_its_rows_and_lists_only_its_partition(meter):
    body = json.dumps([make_sale()] * 20)
    history = [(n, DAY - timedelta(n % 3), n // 3, 200, body) for n in range(300)]
    meter.deliver(sales.stage_responses, sale_feed=history)
    meter.deliver(
        sales.stage_responses, sale_feed=[(999, DAY, 5, 200, json.dumps([make_sale()]))]
    )
    assert meter.written == 2
    assert {folder.partition("/")[2] for folder in meter.listed} == {f"sale_date={DAY}"}


def test_new_payment_lists_only_partitions_in_join_window(meter):
    history = [(month, datetime(2022, month, 15), 1, 1, None) for month in range(1, 9)]
    meter.deliver(rentals.match_payments, rental=history, payment=[])
    meter.deliver(
        rentals.match_payments,
        rental=[],
        payment=[(1, 1, 3, ONE, datetime(2022, 3, 16))],
    )
    assert (meter.written, [folder[-7:] for folder in meter.listed]) == (2, ["2022-03"])


def test_appended_payments_are_compacted_while_streaming(spark, meter, monkeypatch):
    monkeypatch.setattr(tables, "LOADS_PER_MERGE", 2)
    for payment_id in range(4):
        meter.deliver(rentals.append_payments, payment=[(payment_id, 1, 1, ONE, NOON)])
    stored_df = Table(spark, f"{meter.folder}/output").read()
    assert (stored_df.count(), len(stored_df.inputFiles())) == (4, 1)


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_batch_reads_only_matching_lookup_table_buckets(spark, monkeypatch, kind):
    monkeypatch.setattr(static_side, "ROWS_PER_BUCKET", 100)
    lookup_table = static_side.BucketedLookupTable(
        spark.range(2000).selectExpr(f"{kind}(id) AS key"), "key", 2000
    )
    pruned_df = lookup_table.around(
        spark.range(1).selectExpr("explode(array(1234, NULL)) AS key")
    )
    assert pruned_df.where("key = 1234").count() == len(pruned_df.inputFiles()) == 1
    assert pruned_df.count() < 150


def test_change_log_compacts_and_expires_only_current_run_files(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "LOADS_PER_MERGE", 2)
    schema = "key int, value int"
    ChangeLog(spark, str(tmp_path), schema, ["key"]).upsert(
        frame(schema, [(0, 0), (7, 0), (8, 0)])
    )
    (previous_run_load,) = tmp_path.glob("load=*")

    log = ChangeLog(spark, str(tmp_path), schema, ["key"])
    for value in range(1, 4):
        log.upsert(frame(schema, [(0, value)]), removing=frame("key int", [(0,), (7,)]))
        snapshot_df = log.read()
        log.tidy(retention_seconds=3600)
    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(log.read())
        == [(0, 3), (8, 0)]
    )

    log.tidy(retention_seconds=0)
    assert len(list(tmp_path.glob("load=*"))) == 2 and previous_run_load.exists()
    assert sorted(int(file.stem) for file in tmp_path.glob("_versions/*.json")) == [
        1,
        2,
        4,
        6,
        7,
    ]
    assert collect_sorted_rows(log.read()) == [(0, 3), (8, 0)]
