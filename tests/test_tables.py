from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, localtimestamp, variant_get

from tallyworks.operators.merge import (
    InvalidBatch,
    append_with_ids,
    insert_missing,
    replace_keys,
    upsert,
)
from tallyworks.plans.packages.documents import restore_documents
from tallyworks.plans.rentals import payments, queries
from tallyworks.sources.scratch import (
    Scratch,
    materialize,
    removing_scratch,
    shared_dir,
)
from tallyworks.sources.table import BatchId, Table
from tests.support import get_physical_plan, collect_sorted_rows

TOTALS_SCHEMA = "key string, total double"


@pytest.fixture
def table(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path / "a table"), TOTALS_SCHEMA)
    table.replace(frame(TOTALS_SCHEMA, [("a", 1.0), ("b", 2.0)]))
    return table


def test_create_if_absent_preserves_existing_rows(spark, table, tmp_path):
    table.create_if_absent()
    assert table.read().count() == 2
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "new")).read()
    Table(spark, str(tmp_path / "new"), TOTALS_SCHEMA).create_if_absent()
    assert Table(spark, str(tmp_path / "new")).read().dtypes == [
        ("key", "string"),
        ("total", "double"),
    ]


def test_upsert_merges_rows_and_is_idempotent(table, frame):
    snapshot_df = table.read()
    for _ in range(2):
        assert (
            upsert(table, frame(TOTALS_SCHEMA, [("b", 5.0), ("c", 3.0)]), ["key"]) == 2
        )
        assert collect_sorted_rows(table.read()) == [("a", 1.0), ("b", 5.0), ("c", 3.0)]
    assert collect_sorted_rows(snapshot_df) == [("a", 1.0), ("b", 2.0)]
    assert len(table.superseded_loads()) == 2


def test_upsert_of_empty_batch_is_noop(table, frame):
    listing_before = table.location.names()
    assert upsert(table, frame(TOTALS_SCHEMA, []), ["key"]) == 0
    assert table.location.names() == listing_before


@pytest.mark.parametrize(
    ("batch", "fault"),
    [
        ([(None, 1.0)], "null key"),
        ([("c", 1.0), ("c", 1.0)], "repeated key"),
        ([("c", None)], "null total"),
    ],
)
def test_upsert_rejects_invalid_batch_before_writing(table, frame, batch, fault):
    listing_before = table.location.names()
    with pytest.raises(InvalidBatch, match=fault):
        upsert(
            table,
            frame(TOTALS_SCHEMA, [("a", 9.0), *batch]),
            ["key"],
            required=["total"],
        )
    assert table.location.names() == listing_before


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(1000).selectExpr(
        "string(id) AS key", "if(id < 999, 1D, raise_error('lost')) AS total"
    )
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
    assert collect_sorted_rows(table.read()) == [("a", 1.0), ("b", 2.0)]


def test_batch_replay_is_idempotent_even_after_compaction(spark, table, frame):
    df = frame(TOTALS_SCHEMA, [("c", 3.0)])
    for batch_number in (0, 0, 1, 2, 1, 3, 4, 5):
        table.append(df, batch=BatchId("stream", batch_number))
    table.compact()
    reopened = Table(spark, table.location.uri)
    reopened.append(df, batch=BatchId("stream", 5))
    assert (reopened.read().count(), len(reopened.read().inputFiles())) == (8, 1)
    reopened.append(df, batch=BatchId("another stream", 0))
    assert reopened.read().count() == 9


def test_replace_keys_rewrites_only_affected_partitions(spark, frame, tmp_path):
    schema = "part string, key int, value int"
    table = Table(spark, str(tmp_path), schema, partition_by="part")
    table.replace(
        frame(
            schema,
            [
                ("a:1", 1, 0),
                ("a:1", 2, 0),
                ("b", 3, 0),
                ("c", 4, 0),
                (None, 5, 0),
                (None, 6, 0),
            ],
        )
    )
    unaffected_files = [path for path in table.read().inputFiles() if "part=c" in path]
    keys_df = frame("part string, key int", [("a:1", 1), ("b", 3), (None, 6)])
    replace_keys(table, keys_df, frame(schema, [("a:1", 1, 7)]))
    assert collect_sorted_rows(table.read()) == [
        (None, 5, 0),
        ("a:1", 1, 7),
        ("a:1", 2, 0),
        ("c", 4, 0),
    ]
    assert set(unaffected_files) < set(table.read().inputFiles())


def test_table_opened_by_path_preserves_partitioning(spark, frame, tmp_path):
    df = frame("part string, key int", [("a", 1), ("b", 2)])
    Table(spark, str(tmp_path), partition_by="part").replace(df)
    Table(spark, str(tmp_path)).append(df)
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [
        ("a", 1),
        ("a", 1),
        ("b", 2),
        ("b", 2),
    ]


def test_insert_missing_preserves_existing_rows_and_deduplicates_new_keys(table, frame):
    insert_missing(
        table,
        frame(TOTALS_SCHEMA, [("a", 9.0), ("c", 3.0), ("c", 3.0), (None, 4.0)]),
        "key",
    )
    assert collect_sorted_rows(table.read()) == [("a", 1.0), ("b", 2.0), ("c", 3.0)]
    files_before = sorted(table.read().inputFiles())
    insert_missing(table, frame(TOTALS_SCHEMA, [("c", 3.0)]), "key")
    assert sorted(table.read().inputFiles()) == files_before


def test_ids_are_contiguous_across_appends_and_restarts(spark, tmp_path):
    for start, end in ((500, 800), (0, 0), (0, 200)):
        df = spark.range(start, end).selectExpr("id * 7 AS entry")
        append_with_ids(Table(spark, str(tmp_path)), df, ["entry"])
    expected_entries = [n * 7 for n in (*range(500, 800), *range(200))]
    assert collect_sorted_rows(
        Table(spark, str(tmp_path)).read().select("id", "entry")
    ) == list(enumerate(expected_entries, 1))


def test_payment_load_is_idempotent_and_range_read_prunes_partitions(
    spark, frame, tmp_path
):
    rows = [
        (month, 1, 1, Decimal("1.00"), datetime(2022, month, 1))
        for month in range(1, 10)
    ]
    table = payments.payment_table(spark, str(tmp_path / "payment"))
    rejected_table = Table(spark, str(tmp_path / "rejected"))
    for _ in range(2):
        payments.load_months(frame("payment", rows), table, rejected_table)
    assert (
        collect_sorted_rows(table.read().drop("payment_month")),
        collect_sorted_rows(rejected_table.read()),
    ) == (
        rows[:7],
        rows[7:],
    )

    for pruned_month in ("2022-02", "2022-05"):
        for path in tmp_path.glob(f"payment/*/payment_month={pruned_month}/*.parquet"):
            path.write_text("deliberately unreadable")
    in_range_df = payments.read_range(table, "2022-03-01", datetime(2022, 5, 1))
    assert [row[0] for row in collect_sorted_rows(in_range_df)] == [3, 4]
    assert "PartitionFilters: [isnotnull(payment_month" in get_physical_plan(
        in_range_df
    )


def test_late_rentals_export_is_globally_sorted_across_files(
    spark, sample_dir, tmp_path
):
    row_count = queries.late_rentals_sorted_export(
        spark, sample_dir, output_dir=str(tmp_path)
    ).count()
    files = sorted(tmp_path.glob("load=*/part-*"))
    assert len(files) > 1
    assert [
        line_no
        for path in files
        for line_no in pq.read_table(path)["line_no"].to_pylist()
    ] == list(range(1, row_count + 1))


def test_restored_documents_are_queryable_and_default_to_load_time(
    spark, frame, tmp_path
):
    rows = [
        (1, "apt", None, '{"size": {"download": 7}}'),
        (2, "a/b", datetime(2022, 1, 1), None),
        (3, "apt", None, "{"),
    ]
    started_at = spark.range(1).select(localtimestamp()).first()[0]
    tables = restore_documents(frame("package_docs", rows), str(tmp_path))
    stored_df = tables.read().select(
        "repo", "id", variant_get("document", "$.size.download", "int"), "last_updated"
    )
    other_row, apt_row = collect_sorted_rows(stored_df)
    assert other_row == ("a/b", 2, None, datetime(2022, 1, 1))
    assert apt_row[:3] == ("apt", 1, 7) and apt_row[3] >= started_at
    assert collect_sorted_rows(
        Table(spark, str(tmp_path / "rejected")).read().select("entry_id", "body")
    ) == [(3, "{")]


def test_scratch_tables_use_shared_dir_and_are_deleted_on_exit(spark):
    with Scratch(spark, "test") as scratch:
        saved_df, odd_count = scratch.save_counting(spark.range(5), col("id") % 2 == 1)
        assert odd_count == 2 and all(
            shared_dir(spark).removeprefix("file:") in path
            for path in saved_df.inputFiles()
        )
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        saved_df.collect()


def test_scratch_cleanup_deletes_only_tables_created_in_its_context(spark):
    outer_df = materialize(spark.range(2), "test")
    with removing_scratch():
        inner_df = materialize(spark.range(3), "test")
        assert inner_df.count() == 3
    assert outer_df.count() == 2
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        inner_df.collect()


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(conf={}, sparkContext=context))
