"""Declared schemas of the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.location import Location
from tallyworks.sources.table import Table

SCHEMAS = {
    "sale_feed": "response_id bigint, sale_date date, page int, status int, body string",
    "rides": (
        "ride_uuid string, user_uuid string, driver_uuid string, distance double, price double, "
        "ride_ts timestamp_ntz"
    ),
    "drivers": (
        "driver_uuid string, name string, surname string, car_uuid string, effective_from string, "
        "expiry_date string"
    ),
    "riders": "user_uuid string, name string, surname string, is_driver boolean",
    "film": (
        "film_id bigint, title string, description string, categories array<string>, "
        "rental_duration int, rental_rate decimal(12,2)"
    ),
    "actor": "actor_id bigint, first_name string, last_name string",
    "film_actor": "actor_id bigint, film_id bigint",
    "inventory": "inventory_id bigint, film_id bigint, store_id bigint",
    "renter": (
        "customer_id bigint, first_name string, last_name string, email string, address_id bigint, "
        "phone string"
    ),
    "rental": (
        "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
        "return_date timestamp_ntz"
    ),
    "payment": (
        "payment_id bigint, customer_id bigint, rental_id bigint, amount decimal(12,2), "
        "payment_date timestamp_ntz"
    ),
    "package_docs": "entry_id bigint, repo string, last_updated timestamp_ntz, body string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<name>.parquet``, falling back to the stored table ``<name>``."""
    if not Location(spark, f"{data_dir}/{name}.parquet").exists():
        table = Table(spark, f"{data_dir}/{name}", SCHEMAS[name])
        if table.exists():
            return table.read()
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]
