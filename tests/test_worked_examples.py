"""Check queries against hand-calculated results, with a case on either side of each boundary."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import localtimestamp

from tallyworks.plans.packages import queries as packages
from tallyworks.plans.rentals import listings
from tallyworks.plans.rentals import queries as rentals
from tallyworks.plans.rides import queries as rides
from tallyworks.plans.sales import queries as sales
from tests.fake_service import make_sale
from tests.support import (
    assert_same_rows,
    collect_rows,
    collect_sorted_rows,
    write_tables,
)

DAY = date(2022, 8, 9)
NOON = datetime(2022, 3, 1, 12)
TICK = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
ONE = Decimal("1.00")


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def film(film_id, *categories, rate=ONE):
    return (film_id, f"Film {film_id}", None, list(categories), 3, rate)


def rental(rental_id, copy=1, rental_date=NOON, back=None, customer=1):
    return (rental_id, rental_date, copy, customer, back)


def payments(*rows):
    """Build payment rows from ``(rental_id, amount[, payment_date])`` tuples, with IDs starting at 1."""
    return [
        (payment_id, 1, *(*row, NOON)[:3]) for payment_id, row in enumerate(rows, 1)
    ]


@pytest.mark.parametrize(
    ("paid", "expected"),
    [
        (
            [(1, 3 * ONE), (1, -ONE), (2, 2 * ONE), (3, ONE)],
            [("A", 2), ("B", 2), ("a", 2)],
        ),
        ([(1, 9 * ONE), (3, None), (9, 50 * ONE)], [("C", None)]),
    ],
)
def test_top_category_keeps_ties_and_ranks_nulls_first(run, paid, expected):
    result = run(
        rentals.top_revenue_category,
        film=[
            film(1, "A", "B", "A", None),
            film(2, "a"),
            film(3, "C"),
            film(4, "Unpaid"),
        ],
        inventory=[(n, n, 1) for n in (1, 2, 3, 4)],
        rental=[rental(n, n) for n in (1, 2, 3, 4)],
        payment=payments(*paid),
    )
    assert collect_sorted_rows(result) == expected


def test_top_actors_groups_by_name_counts_duplicate_credits_and_breaks_ties_by_name(
    run,
):
    tied_actors = [(10 + n, "Z", letter) for n, letter in enumerate("ihgfedcba")]
    result = run(
        rentals.top_actors_by_rentals,
        actor=[
            (1, "Al", "Bo"),
            (2, "Al", "Bo"),
            (3, None, "Cy"),
            (4, "No", "Film"),
            *tied_actors,
        ],
        film_actor=[
            (1, 1),
            (2, 1),
            *[(3, 1)] * 3,
            *((actor[0], 1) for actor in tied_actors),
        ],
        inventory=[(1, 1, 1)],
        rental=[rental(1), rental(2, back=NOON), rental(3, copy=None)],
    )
    assert collect_rows(result) == [
        (" Cy", 6),
        ("Al Bo", 4),
        *((f"Z {c}", 2) for c in "abcdefgh"),
    ]


def test_duplicate_payments_flags_charges_within_one_minute_of_previous(run):
    times = [
        NOON,
        NOON,
        NOON + 60 * SECOND,
        NOON + 120 * SECOND + TICK,
        NOON + 122 * SECOND,
    ]
    non_duplicates = [(1, 2 * ONE), *[(1, 0 * ONE), (None, ONE)] * 2]
    payment_rows = payments(*((1, ONE, time) for time in times), *non_duplicates)
    result = run(rentals.duplicate_payments, payment=payment_rows)
    assert collect_sorted_rows(result) == [
        (2, 1, ONE, 1, 0),
        (3, 1, ONE, 2, 60),
        (5, 1, ONE, 4, 1),
    ]


def test_overlap_uses_latest_ending_prior_rental_with_exclusive_end(run):
    end = NOON + 5 * HOUR
    intervals = [
        (NOON, end),
        (NOON + HOUR, end),
        (end - TICK, end - TICK),
        (end, None),
        (end, end),
    ]
    result = run(
        rentals.overlapping_rentals,
        rental=[
            *(rental(n, 1, *interval) for n, interval in enumerate(intervals, 1)),
            rental(6, None),
            rental(7, None),
        ],
    )
    overlaps_df = result.select(
        "rental_id", "blocking_rental_id", "blocking_return_date"
    )
    assert collect_sorted_rows(overlaps_df) == [(2, 1, end), (3, 1, end), (5, 4, None)]


def test_stock_utilization_counts_copies_rented_out_at_end_of_day(run):
    jan_2 = datetime(2022, 1, 2)
    jan_3 = datetime(2022, 1, 3)
    enclosing_interval = (jan_2 - TICK, jan_3 + TICK)
    result = run(
        rentals.daily_stock_utilization,
        inventory=[(1, 1, 7), (2, 1, 7), (3, 1, None)],
        rental=[
            rental(1, 1, jan_2, jan_3),
            rental(2, 2, *enclosing_interval),
            rental(3, 2, *enclosing_interval),
        ],
    )
    assert result.count() == 212
    assert collect_sorted_rows(result.filter("copies_out > 0")) == [
        (7, date(2022, 1, 1), 2, 1, 0.5),
        (7, date(2022, 1, 2), 2, 1, 0.5),
    ]


def test_reconciliation_reports_first_applicable_finding(run):
    cent = Decimal("0.01")
    result = run(
        rentals.rental_payment_reconciliation,
        film=[film(1), film(2, rate=None)],
        inventory=[(1, 1, 1), (2, 2, 1)],
        rental=[rental(1), rental(2), rental(3), rental(4, 2), rental(5, 2)],
        payment=payments(
            (1, ONE), (2, ONE), (2, -cent), (3, None), (5, ONE), (9, ONE), (None, ONE)
        ),
    )
    assert collect_sorted_rows(result) == [
        (2, "underpaid", 2, ONE - cent, ONE),
        (3, "underpaid", 1, 0, ONE),
        (4, "unpaid", 0, 0, None),
        (5, "no_rate", 1, ONE, None),
        (9, "unknown_rental", 1, ONE, None),
    ]


def test_cohort_retention_uses_calendar_months(run):
    new_year = datetime(2022, 1, 1)
    year_end = new_year - TICK
    visits = [(1, new_year), (1, new_year), (1, year_end), (2, year_end), (3, new_year)]
    result = run(
        rentals.customer_cohort_retention,
        rental=[
            rental(n, 1, t, customer=c)
            for n, (c, t) in enumerate([*visits, (None, NOON)])
        ],
    )
    assert collect_sorted_rows(result) == [
        ("2021-12", 0, 2, 2, 1.0),
        ("2021-12", 1, 1, 2, 0.5),
        ("2022-01", 0, 1, 1, 1.0),
    ]


def test_feed_audit_counts_valid_pages_after_first_invalid_page(run):
    responses = [
        (1, 500, "[1]"),
        (1, 200, "[1]"),
        (2, 200, "[1]"),
        (2, 200, "[]"),
        (4, 200, "[1, 2]"),
    ]
    feed = [
        (n, DAY, *response) for n, response in enumerate([*responses, (5, None, None)])
    ]
    assert collect_sorted_rows(run(sales.sales_feed_audit, sale_feed=feed)) == [
        (DAY, 6, 2, 2, 2, 1, 2)
    ]


def test_revision_diff_compares_first_and_last_arrays_as_multisets(run):
    before = [
        make_sale("same"),
        make_sale("twice"),
        make_sale("twice"),
        make_sale("priced", 1),
    ]
    after = [
        make_sale("priced", 2),
        make_sale("twice"),
        make_sale("same", note="new"),
        make_sale(price=5.0),
    ]
    bodies = [{}, before, [make_sale("between")], after, "no array"]
    feed = [(n, DAY, 1, 200, json.dumps(body)) for n, body in enumerate(bodies)]
    changes_df = run(sales.sales_revision_diff, sale_feed=feed)
    assert collect_sorted_rows(
        changes_df.select("client", "price", "count_before", "count_after")
    ) == [
        ("priced", 1, 1, 0),
        ("priced", 2, 0, 1),
        ("twice", 5, 2, 1),
    ]


def test_driver_validity_uses_365_days_not_calendar_year(run):
    cases = [
        ("2024-01-01T00:00:00.000", "2024-12-31T00:00:00", "2024-12-31T00:00:00", True),
        (
            "2022-03-13T02:30:00.5",
            "2023-03-13T02:30:00.5",
            "2023-03-13T02:30:00.500000",
            False,
        ),
        ("1900-01-01T00:00:00", None, "1901-01-01T00:00:00", None),
        ("1899-12-31T23:59:59", "x", None, None),
        ("2023-02-29T00:00:00", "x", None, None),
        ("2023-02-28T00:00:00Z", "x", None, None),
    ]
    drivers = [(str(n), None, None, None, *case[:2]) for n, case in enumerate(cases)]
    result = run(rides.driver_validity, drivers=drivers)
    assert [row[1:] for row in collect_sorted_rows(result)] == [
        case[2:] for case in cases
    ]


def test_fare_model_requires_ten_valid_rides_with_varying_distances(run):
    distances = {
        "line": [*range(1, 10), 20, 20.5, 0.5],
        "few": range(1, 10),
        "flat": [5] * 10,
    }
    ride_rows = [
        (f"{driver}{n}", None, driver, float(distance), 20.0 + 2 * distance, NOON)
        for driver in distances
        for n, distance in enumerate(distances[driver])
    ]
    result = run(rides.driver_fare_model, rides=ride_rows * 2)
    assert_same_rows(collect_sorted_rows(result), [("line", 10, 20.0, 2.0, 40.0)])


def test_version_rollback_starts_new_period_even_at_same_timestamp(run):
    later = NOON + HOUR
    versions = [
        (later, "2"),
        (NOON, "1"),
        (NOON, "1"),
        (later, "1"),
        (None, "3"),
        (later, 4),
    ]
    entries = [
        (n, "apt", time, json.dumps({"name": "a", "version": version}))
        for n, (time, version) in enumerate(versions)
    ]
    history_df = run(packages.package_version_history, package_docs=entries)
    assert [row[2:] for row in collect_sorted_rows(history_df)] == [
        (1, "1", NOON, later, 2),
        (2, "2", later, later, 1),
        (3, "1", later, None, 1),
    ]


def test_reports_default_to_start_of_today_and_loads_to_current_time(spark, tmp_path):
    (now,) = spark.range(1).select(localtimestamp()).first()
    midnight = datetime.combine(now.date(), datetime.min.time())
    data_dir = write_tables(
        tmp_path,
        film=[film(1), film(2)],
        inventory=[(1, 1, 1), (2, 2, 1)],
        renter=[(1, "Al", "Bo", None, 1, "5")],
        rental=[rental(1, 1, midnight - TICK), rental(2, 2, midnight)],
        package_docs=[(1, "apt", None, "{}")],
    )
    assert collect_sorted_rows(rentals.late_rentals(spark, data_dir)) == [
        ("Bo, Al", "5", "Film 1")
    ]
    assert collect_sorted_rows(
        listings.unreturned_rentals(spark, data_dir).select("rental_id")
    ) == [(1,)]
    for load in (packages.json_document_table, packages.checked_document_append):
        assert now <= load(spark, data_dir).first().last_updated < now + HOUR
