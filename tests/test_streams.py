"""Streaming tests with out-of-order input, a restart before each batch and a replay of each batch."""

import json
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyworks.plans.rentals.payments import count_late_arrivals
from tallyworks.sources.catalog import SCHEMAS
from tallyworks.sources.table import Table
from tallyworks.streaming import rentals, rides, sales
from tallyworks.streaming.runner import StreamOptions, read_parquet_stream
from tests.fake_service import make_sale
from tests.support import make_arrow_table, collect_sorted_rows

NOON = datetime(2024, 1, 31, 12)
MICROSECOND = timedelta(microseconds=1)
ONE = Decimal("1.00")


class CrashRecoveryHarness:
    """Feeds input files to a streaming job and injects a crash after each table commit."""

    def __init__(self, spark, folder, monkeypatch, start, *schemas):
        self.spark = spark
        self.folder = folder
        self.monkeypatch = monkeypatch
        self.start = start
        self.schemas = [SCHEMAS.get(schema, schema) for schema in schemas]
        self.output = str(folder / "output")
        self.deliveries = 0

    def deliver(self, *sources):
        self.deliveries += 1
        for source_index, (schema, rows) in enumerate(
            zip(self.schemas, sources, strict=True)
        ):
            (self.folder / f"in{source_index}").mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(schema, rows),
                self.folder / f"in{source_index}" / f"{self.deliveries}.parquet",
            )
        publish = Table._publish

        def publish_and_crash(table, version):
            publish(table, version)
            raise OSError("crashed after writing")

        with self.monkeypatch.context() as patch:
            patch.setattr(Table, "_publish", publish_and_crash)
            assert any(self._finishes() for _ in range(5))

    def rows(self, table_factory=Table):
        return collect_sorted_rows(table_factory(self.spark, self.output).read())

    def _finishes(self):
        streams = [
            read_parquet_stream(self.spark, f"{self.folder}/in{source_index}", schema)
            for source_index, schema in enumerate(self.schemas)
        ]
        options = StreamOptions(
            f"{self.folder}/checkpoint", interval=None, state_partitions=2
        )
        try:
            return self.start(*streams, self.output, options).awaitTermination(120)
        except StreamingQueryException as error:
            assert "crashed after writing" in str(error)
            return False


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    return lambda start, *schemas: CrashRecoveryHarness(
        spark, tmp_path, monkeypatch, start, *schemas
    )


def ride(ride_uuid, driver="a", distance=1.0, time=NOON, user="u"):
    return (ride_uuid, user, driver, distance, 2.0, time)


def test_distance_totals_are_updated_after_each_batch(feed):
    harness = feed(rides.track_distances, "rides")
    harness.deliver(
        [ride("1"), ride("1"), ride("2", "b"), ride("3", None), ride("4", "c", None)]
    )
    assert harness.rows(rides.distance_table) == [("a", 1.0), ("b", 1.0)]
    harness.deliver(
        [
            ride("1"),
            ride("5", "a", -3.0, NOON - timedelta(days=900)),
            ride("6", "c", 0.0),
        ]
    )
    assert harness.rows(rides.distance_table) == [("a", -2.0), ("b", 1.0), ("c", 0.0)]


def test_late_ride_updates_its_hourly_window(feed):
    dst_gap_time = datetime(2024, 3, 10, 2)
    harness = feed(rides.track_hours, "rides")
    harness.deliver([ride("1", time=dst_gap_time, distance=None), ride("2")])
    harness.deliver(
        [ride("2"), ride("3", time=NOON + timedelta(hours=1) - MICROSECOND)]
    )
    assert harness.rows(rides.hour_table) == [
        (NOON, 2, 2.0, 4.0),
        (dst_gap_time, 1, 0.0, 2.0),
    ]


def test_late_ride_merges_shifts_across_month_boundary(feed):
    half_hour = timedelta(minutes=30)
    first_ts = datetime(2024, 1, 31, 23, 20)
    last_ts = first_ts + 2 * half_hour
    next_shift_ts = first_ts + 3 * half_hour + MICROSECOND
    harness = feed(rides.track_shifts, "rides")
    harness.deliver(
        [
            ride("1", time=first_ts),
            ride("2", time=last_ts),
            ride("3", time=next_shift_ts),
            ride("4", None),
        ]
    )
    assert [row[1] for row in harness.rows(rides.shift_table)] == [
        first_ts,
        last_ts,
        next_shift_ts,
    ]
    harness.deliver(
        [ride("2", time=last_ts), ride("5", distance=None, time=first_ts + half_hour)]
    )
    assert harness.rows(rides.shift_table) == [
        ("a", first_ts, last_ts, 3, 2.0, date(2024, 2, 1)),
        ("a", next_shift_ts, next_shift_ts, 1, 1.0, date(2024, 2, 1)),
    ]


def test_each_ride_is_enriched_exactly_once(feed, frame):
    drivers = frame("drivers", [("a", None, None, "car", None, None)])
    riders = frame("riders", [("u", None, "Lee", False)])
    harness = feed(
        lambda stream_df, *sink_args: rides.enrich_rides(
            stream_df, drivers, riders, *sink_args
        ),
        "rides",
    )
    harness.deliver([ride("1"), ride("2", "unknown")])
    harness.deliver([ride("1"), ride("3", user=None), ride("4", None, user="a")])
    assert [(row[0], *row[3:]) for row in harness.rows()] == [
        ("1", "car", "Lee", "both"),
        ("2", None, "Lee", "rider_only"),
        ("3", "car", None, "driver_only"),
        ("4", None, None, "neither"),
    ]


def test_payments_join_rentals_regardless_of_arrival_order(feed):
    week_later = NOON + timedelta(days=7)
    harness = feed(rentals.match_payments, "rental", "payment")
    harness.deliver(
        [(1, NOON, 1, 7, None)], [(1, 9, 2, ONE, week_later), (2, 9, 1, None, NOON)]
    )
    harness.deliver(
        [(2, NOON, 1, None, None)],
        [
            (3, 9, 1, ONE, week_later),
            (4, 9, 1, ONE, week_later + MICROSECOND),
            (5, 9, 2, ONE, NOON - MICROSECOND),
        ],
    )
    assert harness.rows() == [
        (1, 2, None, NOON, week_later, ONE),
        (2, 1, 7, NOON, NOON, None),
        (3, 1, 7, NOON, week_later, ONE),
    ]


@pytest.mark.parametrize("may_repeat", [False, True])
def test_open_rentals_removes_customers_with_all_rentals_returned(feed, may_repeat):
    harness = feed(
        lambda events, path, options: rentals.track_open_rentals(
            events, path, replace(options, unique_source=not may_repeat)
        ),
        rentals.RENTAL_EVENTS_SCHEMA,
    )
    checkouts = [
        (1, 7, "checkout", NOON),
        (2, 8, "checkout", NOON),
        (3, 8, "checkout", NOON),
    ]
    harness.deliver([*checkouts, (4, 8, "return", NOON), (5, None, "checkout", NOON)])
    assert harness.rows() == [(7, 1, 1, NOON), (8, 2, 2, NOON)]
    harness.deliver(
        [
            (1, 7, "return", NOON - timedelta(days=1)),
            (2, 8, "return", NOON),
            (4, 8, "checkout", NOON),
        ]
    )
    harness.deliver(checkouts if may_repeat else [])
    assert harness.rows() == [(8, 1, 3, NOON)]


def test_leaderboard_is_published_after_each_batch(feed, frame):
    static_dfs = [
        frame("rental", [(1, NOON, 1, 1, None), (2, NOON, 2, 1, None)]),
        frame("inventory", [(1, 1, 1), (2, 2, 1)]),
        frame(
            "film",
            [
                (1, "", "", ["Noir", "Space", "Noir"], 1, ONE),
                (2, "", "", ["Heist"], 1, ONE),
            ],
        ),
    ]
    harness = feed(
        lambda stream_df, *sink_args: rentals.track_category_revenue(
            stream_df, *static_dfs, *sink_args
        ),
        "payment",
    )
    harness.deliver([(1, 1, 1, ONE, NOON), (2, 1, 2, None, NOON)])
    assert harness.rows() == [("Noir", 1, ONE, 1), ("Space", 1, ONE, 1)]
    harness.deliver([(3, 1, 1, -ONE, NOON), (4, 1, 2, ONE, NOON)])
    assert harness.rows() == [
        ("Heist", 1, ONE, 1),
        ("Noir", 2, 0, 2),
        ("Space", 2, 0, 2),
    ]


def test_late_payments_append_to_their_month_without_rewriting_files(spark, feed):
    harness = feed(rentals.append_payments, "payment")
    harness.deliver([(1, 1, 1, ONE, NOON), (3, 1, 1, ONE, NOON)])
    files_before = set(Table(spark, harness.output).read().inputFiles())
    harness.deliver([(2, 1, 1, None, NOON + timedelta(days=1))])
    stored_df = Table(spark, harness.output).read()
    assert files_before < set(stored_df.inputFiles())
    assert collect_sorted_rows(count_late_arrivals(stored_df)) == [
        ("2024-01", 2, 1, 2 * ONE, ONE),
        ("2024-02", 1, 0, 0, 0),
    ]


def test_only_newer_array_response_replaces_staged_page(spark, feed):
    sale_date = date(2022, 8, 9)

    def make_response(response_id, page, *elements):
        return (response_id, sale_date, page, 200, json.dumps(elements))

    harness = feed(sales.stage_responses, "sale_feed")
    harness.deliver(
        [
            make_response(5, 1, make_sale("old"), 7),
            make_response(6, 2, make_sale("stays"), None),
            make_response(7, 3, make_sale("withdrawn")),
        ]
    )
    harness.deliver(
        [
            make_response(8, 1, make_sale("new", 9)),
            make_response(1, 2, make_sale("older")),
            make_response(9, 3),
            (10, sale_date, 1, 200, "{}"),
            (11, sale_date, 2, 500, "[]"),
        ]
    )
    staged = sales.StagedSales(spark, harness.output)
    assert [row[1:] for row in collect_sorted_rows(staged.pages())] == [
        (1, 8, 1, 0, 9),
        (2, 6, 1, 1, 5),
        (3, 9, 0, 0, 0),
    ]
    assert [row[1:5] for row in collect_sorted_rows(staged.records())] == [
        (1, 8, 1, "new"),
        (2, 6, 1, "stays"),
    ]
    assert [row[1:] for row in collect_sorted_rows(staged.rejected())] == [
        (2, 6, 2, "not_object", None, "null")
    ]
