from datetime import datetime
from decimal import Decimal

import pytest

from tallyworks.plans.rides import audits, envelopes, queries, statistics
from tallyworks.plans.rides.store import RideStore
from tallyworks.sources.catalog import read_tables
from tests.support import collect_rows, collect_sorted_rows


def ride(ride_uuid, driver_uuid, distance, price=1.0):
    return (ride_uuid, "u", driver_uuid, distance, price, datetime(2024, 1, 1))


def test_refresh_statistics_reports_rejected_rows_and_recovers_from_failure(
    spark, frame, tmp_path, monkeypatch
):
    store = RideStore(spark, str(tmp_path))
    assert [
        table.exists()
        for table in (store.rides, store.drivers, store.users, store.statistics)
    ] == [True] * 4
    first_batch = [
        ride("1", "a", 1.0),
        ride("1", "a", 1.0),
        ride("2", None, 2.0),
        ride("3", "b", None),
    ]
    assert collect_sorted_rows(
        statistics.refresh_statistics(store, frame("rides", first_batch))
    ) == [
        (None, 2.0),
        ("b", None),
    ]

    def raise_storage_error(*args, **kwargs):
        raise OSError("storage is away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store.statistics, "replace", raise_storage_error)
        statistics.refresh_statistics(
            store,
            frame("rides", [*first_batch, ride("4", "a", 4.0), ride("5", "b", -1.0)]),
        )
    assert collect_sorted_rows(store.statistics.read()) == [("a", 1.0)]

    for _ in range(2):
        reopened_store = RideStore(spark, str(tmp_path))
        assert collect_sorted_rows(
            statistics.refresh_statistics(reopened_store, frame("rides", first_batch))
        ) == [(None, 2.0)]
        assert collect_sorted_rows(reopened_store.statistics.read()) == [
            ("a", 5.0),
            ("b", -1.0),
        ]
        assert reopened_store.rides.read().count() == 5


def test_envelopes_round_trip_through_json_and_ingest_is_idempotent(
    spark, awkward_dir, tmp_path
):
    rides_df, drivers_df, riders_df = read_tables(
        spark, awkward_dir, "rides", "drivers", "riders"
    )
    envelopes.write_json(
        envelopes.to_envelopes(rides_df, drivers_df, riders_df, "left"),
        f"{tmp_path}/json",
    )
    json_text = "".join(path.read_text() for path in tmp_path.glob("json/part-*"))
    assert '"driver":null' in json_text and '"distance":null' in json_text

    store = RideStore(spark, f"{tmp_path}/store")
    for _ in range(2):
        envelopes.ingest(store, envelopes.read_json(spark, f"{tmp_path}/json"))
    assert collect_sorted_rows(store.rides.read()) == collect_sorted_rows(
        rides_df.drop("ride_ts").distinct()
    )
    assert collect_sorted_rows(store.drivers.read()) == collect_sorted_rows(
        drivers_df.join(rides_df, "driver_uuid", "left_semi")
    )
    assert collect_sorted_rows(store.users.read()) == collect_sorted_rows(
        riders_df.join(rides_df, "user_uuid", "left_semi")
    )


def test_malformed_envelope_fails_ingest_before_any_table_changes(spark, tmp_path):
    (tmp_path / "in.json").write_text(
        '{"ride": {"ride_uuid": "1"}}\n{"ride": {"distance": "far"}}\n'
    )
    store = RideStore(spark, f"{tmp_path}/store")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        envelopes.ingest(store, envelopes.read_json(spark, f"{tmp_path}/in.json"))
    assert store.rides.read().count() == 0


def test_all_users_sorts_riders_before_drivers(spark, sample_dir):
    driver_flags = [
        row[3] is True for row in collect_rows(queries.all_users(spark, sample_dir))
    ]
    assert driver_flags == sorted(driver_flags) and len(set(driver_flags)) == 2


@pytest.mark.parametrize(
    ("rate", "fares"),
    [("1.5", ["1.52", "-1.52", "4.01"]), (1, ["1.01", "-1.01", "2.68"])],
)
def test_fares_round_half_away_from_zero_at_any_rate(frame, rate, fares):
    rides_df = frame(
        "rides", [ride("1", "a", 1.01), ride("2", "a", -1.01), ride("3", "a", 2.675)]
    )
    assert [
        row[1] for row in collect_sorted_rows(audits.reprice(rides_df, rate))
    ] == list(map(Decimal, fares))
