import pytest
from pyspark.sql.functions import col, isnotnull, when

from tallyworks.plans import snapshots
from tallyworks.plans.rentals import normalized, queries
from tallyworks.plans.rentals.films import explode_categories
from tallyworks.sources.catalog import read_tables
from tests.support import collect_sorted_rows

CATEGORY_SIZES_SQL = """
SELECT name, count(*) FROM film JOIN film_category USING (film_id) JOIN category USING (category_id) GROUP BY 1"""

FIRST_CALLS_SQL = """
SELECT concat_ws('', last_name, ', ', first_name) AS name, phone, title
FROM film JOIN inventory USING (film_id) JOIN rental USING (inventory_id)
JOIN customer USING (customer_id) JOIN address USING (address_id)
WHERE return_date IS NULL AND rental_date < timestamp_ntz'2022-07-15'
ORDER BY title NULLS LAST, name, phone NULLS LAST LIMIT 5"""


@pytest.mark.parametrize(
    ("sql", "query"),
    [
        (CATEGORY_SIZES_SQL, queries.films_per_category),
        (FIRST_CALLS_SQL, snapshots.late_rentals),
    ],
)
def test_sql_on_normalized_views_matches_job_output(spark, awkward_dir, sql, query):
    normalized.register_views(spark, awkward_dir)
    assert (
        collect_sorted_rows(spark.sql(sql))
        == collect_sorted_rows(query(spark, awkward_dir))
        != []
    )


def test_normalize_denormalize_round_trip(spark, awkward_dir):
    film, renter = read_tables(spark, awkward_dir, "film", "renter")
    tables = normalized.normalize(film, renter)

    films = normalized.denormalize_categories(
        film.drop("categories"), tables["film_category"], tables["category"]
    )
    assert films.count() == film.count()
    assert collect_sorted_rows(explode_categories(films)) == collect_sorted_rows(
        explode_categories(film)
    )

    renters = normalized.denormalize_addresses(tables["customer"], tables["address"])
    has_address = {"address_id": isnotnull("address_id")}
    expected_df = renter.withColumn(
        "phone", when(isnotnull("address_id"), col("phone"))
    )
    assert collect_sorted_rows(renters.withColumns(has_address)) == collect_sorted_rows(
        expected_df.withColumns(has_address)
    )
