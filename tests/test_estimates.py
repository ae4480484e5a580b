"""Approximate aggregates stay within their stated error bounds."""

import pytest

from tallyworks.plans.rentals import customers
from tallyworks.plans.rentals.duckdb_sql import EXACT_AUDIENCES
from tallyworks.plans.rentals.queries import category_monthly_audience_approx
from tallyworks.plans.rides import statistics
from tallyworks.plans.rides.duckdb_sql import EXACT_ACTIVE_RIDERS, EXACT_DISTANCES
from tallyworks.plans.rides.queries import (
    driver_distance_quantiles,
    rolling_active_riders_approx,
)
from tallyworks.plans.sales.duckdb_sql import EXACT_VALUE_COUNTS
from tallyworks.plans.sales.queries import sales_heavy_hitters
from tallyworks.plans.sales.reports import heavy_hitters
from tallyworks.sources.catalog import read_tables
from tests.support import collect_sorted_rows, run_sql


def assert_estimates(actual, expected, exact_columns):
    assert [row[:exact_columns] for row in actual] == [
        row[:exact_columns] for row in expected
    ]
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[exact_columns:] == pytest.approx(
            expected_row[exact_columns:], rel=0.05, abs=2
        )


def test_active_riders(spark, data_dir):
    actual = collect_sorted_rows(rolling_active_riders_approx(spark, data_dir))
    assert_estimates(
        actual,
        collect_sorted_rows(run_sql(EXACT_ACTIVE_RIDERS, data_dir)),
        exact_columns=2,
    )


def test_active_riders_when_cardinality_exceeds_sketch_size(spark):
    rides = spark.range(600_000).selectExpr(
        "string(id) AS ride_uuid",
        "if(id % 3 = 2, NULL, string(id)) AS user_uuid",
        "timestamp_ntz'2024-01-01' + make_dt_interval(int(id % 3 * 6)) AS ride_ts",
    )
    actual = [
        row[1:] for row in collect_sorted_rows(statistics.rolling_active_riders(rides))
    ]
    rides_per_day = 200_000
    assert_estimates(
        actual,
        [
            (rides_per_day, rides_per_day, rides_per_day, rides_per_day),
            (rides_per_day, rides_per_day, 2 * rides_per_day, 2 * rides_per_day),
            (rides_per_day, 0, rides_per_day, 2 * rides_per_day),
        ],
        1,
    )


def test_category_audiences(spark, data_dir):
    actual = collect_sorted_rows(category_monthly_audience_approx(spark, data_dir))
    assert_estimates(
        actual, collect_sorted_rows(run_sql(EXACT_AUDIENCES, data_dir)), exact_columns=3
    )


def test_stored_summaries_support_custom_month_range(spark, sample_dir, tmp_path):
    rental, inventory, film = read_tables(
        spark, sample_dir, "rental", "inventory", "film"
    )
    summaries = customers.summarize_audiences(
        rental, inventory, film, str(tmp_path)
    ).read()
    actual_df = customers.audiences(summaries, "2022-02", "2022-04").filter(
        "category_name = 'Children' AND rental_month = 'all'"
    )
    joined_df = (
        rental.filter("customer_id IS NOT NULL")
        .join(inventory, "inventory_id")
        .join(film, "film_id")
    )
    filtered_df = joined_df.filter(
        "array_contains(categories, 'Children') AND month(rental_date) BETWEEN 2 AND 4"
    )
    assert_estimates(
        [actual_df.first()[2:]],
        [filtered_df.selectExpr("count(*)", "count(DISTINCT customer_id)").first()[:]],
        1,
    )


def test_distance_quantiles(spark, data_dir):
    distances = dict(collect_sorted_rows(run_sql(EXACT_DISTANCES, data_dir)))
    actual = collect_sorted_rows(driver_distance_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (driver, len(values)) for driver, values in distances.items()
    ]
    for driver, count, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in distances[driver]
            assert (
                sum(distance < estimate for distance in distances[driver]) / count
                <= quantile + 0.01
            )
            assert (
                sum(distance <= estimate for distance in distances[driver]) / count
                >= quantile - 0.01
            )


def test_heavy_hitters(spark, data_dir):
    exact_counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(run_sql(EXACT_VALUE_COUNTS, data_dir))
    }
    total = sum(exact_counts.values()) // 2
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(sales_heavy_hitters(spark, data_dir))
    }
    assert {
        value for value, count in exact_counts.items() if count >= 0.005 * total
    } <= actual.keys()
    for value, (estimate, total_sales) in actual.items():
        assert (
            total_sales == total
            and exact_counts[value] >= 0.004 * total
            and abs(estimate - exact_counts[value]) <= 0.001 * total
        )


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    client_expr = """CASE WHEN id % 200 = 0 THEN 'on the limit' WHEN id % 1000 IN (1, 2, 3) THEN 'below'
                ELSE string(id) END"""
    ((_, value, estimate, total),) = collect_sorted_rows(
        heavy_hitters(
            spark.range(10**6).selectExpr(f"{client_expr} AS client"), ("client",)
        )
    )
    assert (value, total) == ("on the limit", 10**6) and 5000 <= estimate <= 5500
