"""Loads are idempotent and leave their tables readable after a failure."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tallyworks.plans.packages.documents import append_documents
from tallyworks.plans.rentals import foreign_keys, normalized, queries, restore
from tallyworks.plans.rentals.facts import RentalFacts
from tallyworks.sources.catalog import read_table
from tallyworks.sources.table import Table
from tests.support import collect_sorted_rows, sort_rows

NOON = datetime(2022, 3, 1, 12)
ONE = Decimal("1.00")


def inject_publish_failure(patch, table_name):
    def failing_publish(table, version, original_publish=Table._publish):
        if table.location.name == table_name:
            raise OSError("disk full")
        original_publish(table, version)

    patch.setattr(Table, "_publish", failing_publish)


def test_normalized_exports_restore_to_queryable_tables(spark, tmp_path):
    exports = {
        "film": "1\tOne\t\\N\t3\t1.00\n2\t\t\t3\t1.00\n",
        "category": "7\tb\n8\tB\n",
        "film_category": "1\t7\n1\t8\n",
        "customer": "1\tAl\tBo\t\\N\t5\n2\tCy\t\t\\N\t\\N\n",
        "address": "5\t123\n",
    }
    for name, lines in exports.items():
        (tmp_path / name).write_text(lines)
    root = f"{tmp_path}/tables"
    normalized.restore_normalized(spark, str(tmp_path), root)
    (tmp_path / "address").write_text("5\t123\n5\t456\n")
    with pytest.raises(ValueError, match="1 with a repeated key"):
        normalized.restore_normalized(spark, str(tmp_path), root)

    assert collect_sorted_rows(Table(spark, f"{root}/normalized/address").read()) == [
        (5, "123")
    ]
    assert collect_sorted_rows(read_table(spark, root, "film")) == [
        (1, "One", None, ["B", "b"], 3, ONE),
        (2, "", "", [], 3, ONE),
    ]
    renters = collect_sorted_rows(read_table(spark, root, "renter"))
    assert [row[-2:] for row in renters] == [(5, "123"), (None, None)]
    assert collect_sorted_rows(queries.films_per_category(spark, root)) == [
        ("B", 1),
        ("b", 1),
    ]


def test_every_row_is_loaded_with_valid_foreign_keys_or_quarantined(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        violations_df = queries.foreign_key_load(spark, awkward_dir, str(tmp_path))
    assert {row.reason for row in violations_df.collect()} == {"absent", "rejected"}
    for name in restore.TABLES:
        quarantined_df = (
            foreign_keys.quarantine(spark, str(tmp_path), name).read().drop("broken")
        )
        loaded_df = read_table(spark, str(tmp_path), name)
        source_df = read_table(spark, awkward_dir, name)
        assert sort_rows(
            collect_sorted_rows(loaded_df) + collect_sorted_rows(quarantined_df)
        ) == collect_sorted_rows(source_df)
    assert queries.foreign_key_load(spark, str(tmp_path)).isEmpty()


def test_pending_payments_and_returns_for_late_arriving_rental_survive_failed_load(
    spark, frame, tmp_path, monkeypatch
):
    dimensions = frame("inventory", [(1, 4, 9)]), frame(
        "film", [(4, "", "", [], 3, ONE)]
    )
    five_days_later = NOON + timedelta(days=5)

    def apply_load(load_no, rental_ids, returns, paid_rental_ids):
        facts = RentalFacts(spark, str(tmp_path))
        facts.apply(
            load_no,
            frame(
                "rental", [(rental_id, NOON, 1, 7, None) for rental_id in rental_ids]
            ),
            frame("rental_id bigint, return_date timestamp_ntz", returns),
            frame(
                "payment",
                [
                    (10 * load_no + i, 7, rental_id, ONE, NOON)
                    for i, rental_id in enumerate(paid_rental_ids)
                ],
            ),
            *dimensions,
        )
        return facts

    first_load = 1, [1], [(2, five_days_later)], [1, 2, 2, 3]
    second_load = 2, [2], [(1, five_days_later - timedelta(microseconds=1))], [1, 2, 3]
    facts = apply_load(*first_load)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_publish_failure(patch, "facts")
        apply_load(*second_load)
    assert collect_sorted_rows(facts.read()) == [(1, 7, 4, 9, NOON, None, None, 1, ONE)]

    for load in (second_load, second_load, first_load):
        apply_load(*load)
    assert [row[-3:] for row in collect_sorted_rows(facts.read())] == [
        (1, 2, 2 * ONE),
        (2, 3, 3 * ONE),
    ]
    assert collect_sorted_rows(facts.waiting_payments().select("payment_id")) == [
        (13,),
        (22,),
    ]


def test_rejected_rows_consume_no_ids_and_failed_append_can_be_retried(
    frame, tmp_path, monkeypatch
):
    def append_batch(append_no, *entries):
        df = frame(
            "package_docs",
            [(entry_id, repo, None, body) for entry_id, repo, body in entries],
        )
        return append_documents(df, str(tmp_path), NOON, append_no)

    append_batch(1, (9, "apt", "1"), (5, "apt", ""), (7, "apt", None))
    second_batch = (
        (1, "apt", "[]"),
        (2, "yum", "[" * 1000 + "]" * 1000),
        (3, "yum", "{}"),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_publish_failure(patch, "packages_yum")
        append_batch(2, *second_batch)
    tables = append_batch(2, *second_batch)
    assert collect_sorted_rows(tables.read().select("repo", "id", "entry_id")) == [
        ("apt", 1, 7),
        ("apt", 2, 9),
        ("apt", 3, 1),
        ("yum", 1, 3),
    ]
    assert collect_sorted_rows(
        tables.rejected().read().select("entry_id", "reason")
    ) == [
        (2, "beyond_limits"),
        (5, "bad_json"),
    ]
