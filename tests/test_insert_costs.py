"""insert_missing deduplicates rows before the shuffle, without aggregating their columns."""

import pytest

from tallyworks.operators.merge import insert_missing
from tallyworks.session import session_settings
from tallyworks.sources.table import Table
from tests.support import get_physical_plan, recorded_stages, collect_sorted_rows

ROW_SCHEMA = "key string, driver string, distance double"


@pytest.fixture
def table(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path), ROW_SCHEMA)
    table.append(frame(ROW_SCHEMA, [("stored", "a", 1.0)]))
    return table


def test_deduplication_plan_has_no_aggregate(table, frame, monkeypatch):
    appended_dfs = []
    monkeypatch.setattr(table, "append", appended_dfs.append)
    insert_missing(table, frame(ROW_SCHEMA, 2 * [("new", "b", 2.0)]), "key")
    assert "Aggregate" not in get_physical_plan(appended_dfs[0])
    assert collect_sorted_rows(appended_dfs[0]) == [("new", "b", 2.0)]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_each_task_shuffles_one_row_per_hot_key(spark, table, broadcast_limit):
    num_tasks = 4
    duplicates_df = spark.range(20_000, numPartitions=num_tasks).selectExpr(
        "if(id % 2 = 0, 'stored', 'new') AS key", "'b' AS driver", "2D AS distance"
    )
    settings = {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    with session_settings(spark, settings), recorded_stages(spark) as stages:
        insert_missing(table, duplicates_df, "key")
    assert collect_sorted_rows(table.read()) == [
        ("new", "b", 2.0),
        ("stored", "a", 1.0),
    ]
    assert max(stage.shuffleWriteRecords() for stage in stages) <= 2 * num_tasks


def test_keeps_first_row_per_key_intact(table, frame):
    rows = [
        ("x", None, 2.0),
        ("x", "b", None),
        ("X", None, None),
        ("", "c", -1.0),
        (None, "d", 3.0),
        (None, "d", 3.0),
        ("stored", "e", 9.0),
    ]
    for batch in ([], rows, rows[::-1]):
        insert_missing(table, frame(ROW_SCHEMA, batch).coalesce(1), "key")
    assert collect_sorted_rows(table.read()) == [
        ("", "c", -1.0),
        ("X", None, None),
        ("stored", "a", 1.0),
        ("x", None, 2.0),
    ]
