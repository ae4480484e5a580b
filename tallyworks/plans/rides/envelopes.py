"""Ride envelopes: records that hold a ride, its driver and its rider as three nested structs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tallyworks.operators.merge import insert_missing
from tallyworks.plans.rides.store import (
    DRIVER_SCHEMA,
    RIDE_SCHEMA,
    USER_SCHEMA,
    RideStore,
    deduplicate_rides,
)
from tallyworks.session import run_concurrently
from tallyworks.sources.scratch import Scratch
from tallyworks.sources.table import Table

ENVELOPE_SCHEMA = f"ride struct<{RIDE_SCHEMA}>, driver struct<{DRIVER_SCHEMA}>, user struct<{USER_SCHEMA}>"
RIDE_DETAIL_COLUMNS = ("user_uuid", "driver_uuid", "distance", "price")


def with_driver_and_user(
    rides: DataFrame, drivers: DataFrame, riders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``driver`` and ``user`` structs. With ``how="left"``, unmatched structs are null."""
    drivers = drivers.select("driver_uuid", struct(*drivers.columns).alias("driver"))
    riders = riders.select("user_uuid", struct(*riders.columns).alias("user"))
    return rides.join(drivers, "driver_uuid", how).join(riders, "user_uuid", how)


def to_envelopes(
    rides: DataFrame, drivers: DataFrame, riders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Build one ``(ride, driver, user)`` envelope per row of ``rides``."""
    ride = struct("ride_uuid", *RIDE_DETAIL_COLUMNS).alias("ride")
    return with_driver_and_user(rides, drivers, riders, how).select(
        ride, "driver", "user"
    )


def publish_envelopes(
    rides: DataFrame, drivers: DataFrame, riders: DataFrame, path: str
) -> Table:
    """Overwrite the table at ``path`` with one envelope per ride with a known driver and rider."""
    table = Table(rides.sparkSession, path, ENVELOPE_SCHEMA)
    table.replace(
        to_envelopes(deduplicate_rides(rides, *RIDE_DETAIL_COLUMNS), drivers, riders)
    )
    return table


def flatten(envelopes: DataFrame) -> DataFrame:
    return envelopes.selectExpr(
        "ride.*",
        "driver.name AS driver_name",
        "driver.surname AS driver_surname",
        "driver.car_uuid",
        "driver.effective_from",
        "driver.expiry_date",
        "user.name AS user_name",
        "user.surname AS user_surname",
        "user.is_driver",
    )


def write_json(envelopes: DataFrame, path: str) -> None:
    """Write envelopes as JSON Lines to a new directory, including null fields."""
    envelopes.write.json(path, ignoreNullFields=False)


def read_json(spark: SparkSession, path: str) -> DataFrame:
    """Read envelopes from JSON Lines; a malformed record fails the job."""
    return spark.read.json(path, schema=ENVELOPE_SCHEMA, mode="FAILFAST")


def ingest(store: RideStore, envelopes: DataFrame) -> None:
    """Deduplicate and insert the rides, drivers and users that are not already in the store."""
    targets = [
        (store.rides, "ride", "ride_uuid"),
        (store.drivers, "driver", "driver_uuid"),
        (store.users, "user", "user_uuid"),
    ]
    with Scratch(store.spark, "envelopes") as scratch:
        staged_df = scratch.save(envelopes)
        inserts = (
            partial(insert_missing, table, staged_df.select(f"{struct_name}.*"), key)
            for table, struct_name, key in targets
        )
        run_concurrently(store.spark, inserts)
