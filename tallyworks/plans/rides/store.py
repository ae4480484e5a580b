"""Schemas and keyed tables for the ride service's records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyworks.operators.joins import union_all
from tallyworks.sources.catalog import SCHEMAS
from tallyworks.sources.location import Location
from tallyworks.sources.table import Table

RIDE_SCHEMA = "ride_uuid string, user_uuid string, driver_uuid string, distance double, price double"
DRIVER_SCHEMA = SCHEMAS["drivers"]
USER_SCHEMA = SCHEMAS["riders"]
STATISTICS_SCHEMA = "driver_id string, total_distance double"


class RideStore:
    """The ``rides``, ``drivers``, ``users`` and ``driver_statistics`` tables under one directory.

    Opening a store creates any missing tables and leaves existing rows unchanged.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self._tables: dict[str, Table] = {}
        self.rides = self._open("rides", RIDE_SCHEMA)
        self.drivers = self._open("drivers", DRIVER_SCHEMA)
        self.users = self._open("users", USER_SCHEMA)
        self.statistics = self._open("driver_statistics", STATISTICS_SCHEMA)

    def row_counts(self) -> DataFrame:
        """Return ``(table_name, row_count)`` for each of the four tables."""
        return union_all(
            table.read().select(
                lit(name).alias("table_name"), count("*").alias("row_count")
            )
            for name, table in self._tables.items()
        )

    def _open(self, name: str, schema: str) -> Table:
        table = self._tables[name] = Table(self.spark, f"{self.root}/{name}", schema)
        table.create_if_absent()
        return table


def deduplicate_rides(rides: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ride, selecting only ``ride_uuid`` and the given columns.

    Rides are delivered at least once and duplicates are identical, so ``distinct`` is enough. It
    also deduplicates before the shuffle, so a heavily duplicated ride does not cause skew.
    """
    return rides.select("ride_uuid", *columns).distinct()


def drivers_as_users(drivers: DataFrame) -> DataFrame:
    return drivers.select(
        col("driver_uuid").alias("user_uuid"),
        "name",
        "surname",
        lit(True).alias("is_driver"),
    )


def union_users(riders: DataFrame, drivers: DataFrame) -> DataFrame:
    """Union riders and drivers, in that order, as user records. Anyone in both appears twice."""
    return riders.unionByName(drivers_as_users(drivers))
