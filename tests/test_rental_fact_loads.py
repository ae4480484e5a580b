"""Tests for scan counts and edge-case handling in rental fact loads."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from tallyworks.plans.rentals.facts import IDS_PER_BLOCK, RentalFacts
from tallyworks.sources.catalog import read_tables
from tallyworks.sources.scratch import Scratch
from tests.support import recorded_stages, collect_sorted_rows, write_tables

NOON = datetime(2022, 3, 1, 12)
ONE = Decimal("1.00")
LATE = NOON + timedelta(days=5)
LATER = NOON + timedelta(days=6)
COPIES = [(1, 4, 9)]
FILMS = [(4, "", "", [], 3, ONE)]
RETURNS_SCHEMA = "rental_id bigint, return_date timestamp_ntz"


def test_load_scan_count_is_bounded(spark, tmp_path):
    facts = RentalFacts(spark, f"{tmp_path}/facts")
    row_count = 1000
    scan_counts = []
    for load_no in (1, 2):
        ids = range(load_no * row_count, (load_no + 1) * row_count)
        (input_dir := tmp_path / str(load_no)).mkdir()
        write_tables(
            input_dir,
            rental=[(key, NOON, 1, 7, LATE) for key in ids],
            payment=[(key, 7, key, ONE, NOON) for key in (*ids, load_no)],
            inventory=COPIES,
            film=FILMS,
        )
        rental_df, *other_dfs = read_tables(
            spark, str(input_dir), "rental", "payment", "inventory", "film"
        )
        with recorded_stages(spark) as stages:
            facts.apply(load_no, rental_df, rental_df, *other_dfs)
        scan_counts.append(sum(stage.inputRecords() for stage in stages) // row_count)

    assert collect_sorted_rows(facts.read()) == [
        (key, 7, 4, 9, NOON, LATE, 2, 1, ONE) for key in range(row_count, 3 * row_count)
    ]
    assert collect_sorted_rows(facts.waiting_payments().select("rental_id")) == [
        (1,),
        (2,),
    ]
    assert scan_counts[0] <= 5 and scan_counts[1] <= 9


def test_handles_null_ids_duplicate_rows_and_empty_loads(spark, frame, tmp_path):
    facts = RentalFacts(spark, str(tmp_path))
    high_id = 3 * IDS_PER_BLOCK

    def apply_load(load_no, rentals=(), returns=(), payments=()):
        facts.apply(
            load_no,
            frame("rental", rentals),
            frame(RETURNS_SCHEMA, returns),
            frame(
                "payment",
                [(load_no, None, key, amount, NOON) for key, amount in payments],
            ),
            frame("inventory", 2 * COPIES),
            frame("film", 2 * FILMS),
        )
        return collect_sorted_rows(
            facts.waiting_payments().select("rental_id", "payment_id", "amount")
        )

    rentals = [
        (1, NOON, 1, 7, None),
        (1, NOON, None, 6, LATE),
        (None, NOON, 1, 7, LATE),
    ]
    returns = [(2, LATE), (2, LATER), (high_id, LATE), (5, None), (None, LATE)]
    payments = [
        (1, None),
        (1, -ONE),
        (2, ONE),
        (2, ONE),
        (3, None),
        (None, ONE),
        (None, ONE),
    ]
    null_key_payments = 2 * [(None, 1, ONE)]
    early_payments = 2 * [(2, 1, ONE)]
    assert apply_load(1, rentals, returns, payments) == [
        *null_key_payments,
        *early_payments,
        (3, 1, None),
    ]
    assert apply_load(2) == [*null_key_payments, *early_payments, (3, 1, None)]
    assert apply_load(3, payments=[(2, ONE)]) == [
        *null_key_payments,
        *early_payments,
        (2, 3, ONE),
        (3, 1, None),
    ]
    late_arriving_rentals = [(2, NOON, 1, None, None), (high_id, NOON, 8, 7, None)]
    for load_no in (4, 5):
        assert apply_load(load_no, late_arriving_rentals) == [
            *null_key_payments,
            (3, 1, None),
        ]
        assert collect_sorted_rows(facts.read()) == [
            (1, 7, 4, 9, NOON, LATE, 2, 2, -ONE),
            (2, None, 4, 9, NOON, LATER, 3, 3, 3 * ONE),
            (high_id, 7, None, None, NOON, LATE, None, 0, 0),
        ]


@pytest.mark.parametrize(
    ("condition", "met"),
    [("nullif(id, 0) < 2", [1]), ("id < 0", []), ("id < 9", [0, 1, 2])],
)
def test_save_split_writes_each_row_to_one_output_without_sorting(
    spark, condition, met
):
    with Scratch(spark, "split") as scratch:
        with recorded_stages(spark) as stages:
            split_dfs = scratch.save_split(
                spark.range(3, numPartitions=1), expr(condition)
            )
        assert collect_sorted_rows(split_dfs[0]) == [(key,) for key in met]
        assert collect_sorted_rows(split_dfs[1]) == [
            (key,) for key in range(3) if key not in met
        ]
    assert [stage.peakExecutionMemory() for stage in stages] == [0]
