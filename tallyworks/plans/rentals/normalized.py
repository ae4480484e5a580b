"""Convert between the rental tables and the normalized schema of a relational database.

The jobs denormalize categories into an array on ``film`` and phone numbers into ``renter``, which
avoids three joins. The database has ``category``, ``film_category``, ``customer`` and ``address``
instead, and SQL written for it expects those tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    isnotnull,
    sort_array,
    struct,
    to_json,
    when,
)

from tallyworks.operators.merge import check_keys
from tallyworks.plans.rentals.films import explode_categories
from tallyworks.plans.rentals.restore import TABLES
from tallyworks.session import run_concurrently
from tallyworks.sources.catalog import SCHEMAS, read_table
from tallyworks.sources.table import Table
from tallyworks.sources.text_export import read_export

# Primary key and schema of each normalized table.
NORMALIZED = {
    "film": (
        ["film_id"],
        "film_id bigint, title string, description string, rental_duration int, "
        "rental_rate decimal(12,2)",
    ),
    "category": (["category_id"], "category_id bigint, name string"),
    "film_category": (["film_id", "category_id"], "film_id bigint, category_id bigint"),
    "customer": (
        ["customer_id"],
        "customer_id bigint, first_name string, last_name string, email string, address_id bigint",
    ),
    "address": (["address_id"], "address_id bigint, phone string"),
}


def restore_normalized(
    spark: SparkSession, export_dir: str, root: str
) -> dict[str, DataFrame]:
    """Restore the ``NORMALIZED`` exports, and return ``film`` and ``renter`` rebuilt from them.

    ``<export_dir>/<name>`` overwrites the table ``<root>/normalized/<name>``, unless it contains a
    malformed line or a null or duplicate key. ``<root>/film`` and ``<root>/renter``, which the
    rental reports read, are overwritten only if all five exports load.
    """

    def restore_table(name: str) -> DataFrame:
        keys, schema = NORMALIZED[name]
        table = Table(spark, f"{root}/normalized/{name}", schema)
        df = read_export(spark, f"{export_dir}/{name}", schema)
        table.replace(df, check=partial(check_keys, keys=keys))
        return table.read()

    def rebuild_table(name: str, df: DataFrame) -> tuple[str, DataFrame]:
        table = Table(spark, f"{root}/{name}", SCHEMAS[name])
        table.replace(df)
        return name, table.read()

    film, category, film_category, customer, address = run_concurrently(
        spark, (partial(restore_table, name) for name in NORMALIZED)
    )
    rebuild_tasks = [
        partial(
            rebuild_table, "film", denormalize_categories(film, film_category, category)
        ),
        partial(rebuild_table, "renter", denormalize_addresses(customer, address)),
    ]
    return dict(run_concurrently(spark, rebuild_tasks))


def denormalize_categories(
    film: DataFrame, film_category: DataFrame, category: DataFrame
) -> DataFrame:
    """Add a sorted ``categories`` array to each film; it is empty for uncategorized films."""
    category_names = film_category.join(category, "category_id")
    category_arrays = category_names.groupBy("film_id").agg(
        sort_array(collect_set("name")).alias("categories")
    )
    return film.join(category_arrays, "film_id", "left").withColumn(
        "categories", coalesce("categories", array())
    )


def denormalize_addresses(customer: DataFrame, address: DataFrame) -> DataFrame:
    """Build the ``renter`` table; ``address_id`` is null for customers with no matching address."""
    contacts = address.select(
        "address_id", col("address_id").alias("known_id"), "phone"
    )
    return customer.join(contacts, "address_id", "left").selectExpr(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "known_id AS address_id",
        "phone",
    )


def normalize(film: DataFrame, renter: DataFrame) -> dict[str, DataFrame]:
    """Return the four normalized tables, with value-derived surrogate keys meant only for joins.

    Phone numbers are stored in ``address``, so a customer without an address has no phone number.
    """
    film_categories = explode_categories(film).selectExpr(
        "film_id", "sha2(category_name, 256) AS category_id", "category_name AS name"
    )
    # Customers at the same address may have different phone numbers, so the key includes the phone.
    address_id = when(isnotnull("address_id"), to_json(struct("address_id", "phone")))
    rekeyed_renters = renter.withColumn("address_id", address_id)
    return {
        "category": film_categories.select("category_id", "name").distinct(),
        "film_category": film_categories.select("film_id", "category_id"),
        "customer": rekeyed_renters.drop("phone"),
        "address": rekeyed_renters.filter("address_id IS NOT NULL")
        .select("address_id", "phone")
        .distinct(),
    }


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register the rental tables and their normalized form as temporary views for ``spark.sql``."""
    tables = {name: read_table(spark, data_dir, name) for name in TABLES}
    for name, df in {**tables, **normalize(tables["film"], tables["renter"])}.items():
        df.createOrReplaceTempView(name)
