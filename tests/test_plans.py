"""Tests for column pruning, predicate and limit pushdown, and result ordering."""

import pytest

from tallyworks.plans import snapshots
from tallyworks.plans.packages.queries import package_latest_versions
from tallyworks.plans.rentals import listings, queries
from tallyworks.plans.rides.queries import driver_distance
from tallyworks.plans.sales.queries import sales_records
from tests.support import collect_rows, get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize(
    ("query", "wanted"),
    [
        (queries.films_per_category, "ReadSchema: struct<categories:array<string>>"),
        (queries.films_not_in_inventory, "LeftAnti"),
        (queries.top_actors_by_rentals, "TakeOrderedAndProject(limit=10"),
        (queries.top_actors_in_category, "TakeOrderedAndProject(limit=3"),
        (queries.top_actors_per_category, "row_number(), 3, Partial"),
        (queries.top_revenue_category, ", 1, Partial"),
        (
            queries.late_rentals,
            "PushedFilters: [IsNotNull(rental_date), IsNull(return_date), LessThan(rental_date",
        ),
        (
            driver_distance,
            "ReadSchema: struct<ride_uuid:string,driver_uuid:string,distance:double>",
        ),
    ],
)
def test_physical_plan_has_expected_optimizations(spark, sample_dir, query, wanted):
    plan = get_physical_plan(query(spark, sample_dir))
    assert wanted in plan
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "Python")
    )


@pytest.mark.parametrize("query", [sales_records, package_latest_versions])
def test_each_body_is_parsed_once(spark, sample_dir, query):
    assert get_physical_plan(query(spark, sample_dir)).count("parseJson") == 1


def test_reports_have_expected_sort_order(spark, awkward_dir):
    categories = collect_rows(queries.films_per_category(spark, awkward_dir))
    assert categories == sorted(categories, key=lambda row: (-row[1], row[0]))
    actors = collect_rows(queries.top_actors_by_rentals(spark, awkward_dir))
    assert actors == sorted(actors, key=lambda row: (-row[1], row[0]))
    assert [
        row[1]
        for row in collect_rows(queries.top_actors_in_category(spark, awkward_dir))
    ] == [
        1,
        2,
        3,
    ]
    titles = collect_rows(listings.films_by_title(spark, awkward_dir))
    assert titles == sorted(
        titles, key=lambda row: (row[0] is None, row[0] or "", row[1])
    )


def test_category_pattern_supports_wildcards_and_is_case_sensitive(spark, awkward_dir):
    def get_films(pattern):
        return set(
            collect_sorted_rows(listings.films_in_category(spark, awkward_dir, pattern))
        )

    assert (
        get_films("_hildren%")
        == get_films("Children") | get_films("children")
        != get_films("Children")
    )
    assert get_films("CHILDREN") == set()


def test_unreturned_rentals_uses_current_date_when_as_of_is_none(spark, awkward_dir):
    today_df, future_df = (
        listings.unreturned_rentals(spark, awkward_dir, as_of)
        for as_of in (None, "2999-01-01")
    )
    assert (
        today_df.count()
        == future_df.count()
        > snapshots.unreturned_rentals(spark, awkward_dir).count()
    )
