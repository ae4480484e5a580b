"""Column profiling compares values exactly, without casting integers or timestamps to strings."""

from datetime import datetime, timedelta
from decimal import Decimal

from tallyworks.plans.rentals import restore
from tallyworks.sources.catalog import read_table
from tests.support import get_physical_plan, recorded_stages, collect_sorted_rows

ROW_SCHEMA = "id bigint, days int, text string, list array<string>, paid decimal(12,2), time timestamp_ntz"


def test_ids_and_timestamps_are_grouped_without_string_casts(spark, awkward_dir):
    profile = restore.profile_columns(
        {"rental": read_table(spark, awkward_dir, "rental")}
    )
    assert "as string" not in get_physical_plan(profile)


def test_each_export_and_each_restored_table_is_read_once(spark, awkward_dir, tmp_path):
    sources = {name: read_table(spark, awkward_dir, name) for name in restore.TABLES}
    restore.export_database(spark, sources, f"{tmp_path}/export")
    with recorded_stages(spark) as stages:
        tables = restore.restore_database(
            spark, f"{tmp_path}/export", f"{tmp_path}/tables"
        )
        profile = restore.profile_columns(tables).collect()
    total_rows = sum({row.table_name: row.row_count for row in profile}.values())
    # Allow one extra input row, which is used to generate the column list.
    assert (
        2 * total_rows
        <= sum(stage.inputRecords() for stage in stages)
        <= 2 * total_rows + 1
    )


def test_profile_handles_nulls_duplicates_near_equal_values_and_empty_tables(frame):
    dst_gap_ts = datetime(2022, 3, 13, 2, 30)
    duplicate_row = (2**63 - 1, 0, "é😀 ", ["a", "b"], Decimal("0.01"), dst_gap_ts)
    rows = [
        duplicate_row,
        duplicate_row,
        (
            2**63 - 2,
            -1,
            "",
            ["b", "a"],
            Decimal("0.02"),
            dst_gap_ts + timedelta(hours=1),
        ),
        (
            0,
            None,
            "null",
            [None],
            Decimal("0.00"),
            dst_gap_ts + timedelta(microseconds=1),
        ),
        (0, None, None, [], None, datetime(1970, 1, 1)),
        (None,) * 6,
    ]
    tables = {
        "full": frame(ROW_SCHEMA, rows),
        "empty": frame("id bigint, text string", []),
    }
    assert collect_sorted_rows(restore.profile_columns(tables)) == [
        ("empty", "id", 0, 0, 0, None),
        ("empty", "text", 0, 0, 0, 0),
        ("full", "days", 6, 3, 2, None),
        ("full", "id", 6, 1, 3, None),
        ("full", "list", 6, 1, 4, None),
        ("full", "paid", 6, 2, 3, None),
        ("full", "text", 6, 2, 3, 10),
        ("full", "time", 6, 1, 4, None),
    ]
