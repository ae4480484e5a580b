"""Data quality checks for the ride service's business rules."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnull, lit, when

from tallyworks.functions.times import (
    format_iso_timestamp,
    parse_iso_timestamp,
    add_days,
)
from tallyworks.operators.joins import lookup
from tallyworks.plans.rides.store import deduplicate_rides

# Service limits: driver validity period, ride distance, and price per unit of distance.
VALIDITY_DAYS = 365
MIN_DISTANCE, MAX_DISTANCE = 1, 20
MIN_RATE, MAX_RATE = 1, 3

HALF_CENT = 0.005
MAX_AMOUNT = 1e12
FARE_TYPE = "decimal(18,2)"


def check_expiries(drivers: DataFrame) -> DataFrame:
    """Recompute each driver's expiry as start plus 365 days and compare it to the stored string."""
    expiry = add_days(parse_iso_timestamp(col("effective_from")), lit(VALIDITY_DAYS))
    expiries_df = drivers.withColumn("expiry", expiry).withColumn(
        "computed_expiry", format_iso_timestamp(col("expiry"))
    )
    return expiries_df.selectExpr(
        "driver_uuid",
        "computed_expiry",
        "computed_expiry = expiry_date AS expiry_matches",
    )


def outside_validity(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return rides outside their driver's ``[start, expiry)`` period or with an unparseable bound."""
    validity_df = drivers.select(
        "driver_uuid",
        parse_iso_timestamp(col("effective_from")).alias("start"),
        parse_iso_timestamp(col("expiry_date")).alias("expiry"),
    )
    reason = (
        when(isnull("start") | isnull("expiry"), "unknown_validity")
        .when(col("ride_ts") < col("start"), "before_start")
        .when(col("ride_ts") >= col("expiry"), "expired")
    )
    violations_df = (
        lookup(rides, validity_df, "driver_uuid")
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
    )
    return deduplicate_rides(violations_df, "driver_uuid", "ride_ts", "reason")


def reprice(rides: DataFrame, rate: Decimal | str | float) -> DataFrame:
    """Compute each ride's fare at ``rate`` and the charged price minus that fare.

    Amounts are rounded to cents, with ties rounded away from zero.
    """
    fare = (_to_decimal("distance") * lit(Decimal(str(rate)))).cast(FARE_TYPE)
    priced_df = deduplicate_rides(rides, "distance", "price").withColumn("fare", fare)
    return priced_df.select(
        "ride_uuid",
        "fare",
        (_to_decimal("price").cast(FARE_TYPE) - col("fare"))
        .cast(FARE_TYPE)
        .alias("difference"),
    )


def broken_rules(rides: DataFrame, drivers: DataFrame, riders: DataFrame) -> DataFrame:
    """Return one row per ride and violated rule, with the ride record's delivery count."""
    delivery_counts_df = rides.groupBy(
        "ride_uuid", "driver_uuid", "user_uuid", "distance", "price"
    ).agg(count("*").alias("deliveries"))
    drivers = drivers.selectExpr("driver_uuid", "true AS has_driver")
    riders = riders.selectExpr("user_uuid", "true AS has_rider")
    joined_df = delivery_counts_df.join(drivers, "driver_uuid", "left").join(
        riders, "user_uuid", "left"
    )
    distance = col("distance")
    price = col("price")
    min_price = distance * MIN_RATE - HALF_CENT
    max_price = distance * MAX_RATE + HALF_CENT
    rules = {
        "repeated": col("deliveries") > 1,
        "unknown_driver": isnull("has_driver"),
        "unknown_rider": isnull("has_rider"),
        "bad_distance": distance.isNull()
        | ~distance.between(MIN_DISTANCE, MAX_DISTANCE),
        "bad_price": price.isNull() | ~price.between(min_price, max_price),
    }
    rule_name = explode(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    )
    return joined_df.select(
        "ride_uuid", rule_name.alias("rule_name"), "deliveries"
    ).filter("rule_name IS NOT NULL")


def _to_decimal(column: str) -> Column:
    """Cast a double to its shortest decimal representation: 1.01, not 1.0100000000000000089."""
    return when(F.abs(column) < MAX_AMOUNT, col(column).cast("decimal(32,20)"))
