"""Ride jobs that run on the ``rides``, ``drivers`` and ``riders`` tables in a data directory."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.functions.times import TimestampLike, timestamp_literal
from tallyworks.operators.merge import insert_missing
from tallyworks.plans.rides import audits, envelopes, models, statistics, store
from tallyworks.sources.catalog import read_table, read_tables
from tallyworks.sources.scratch import scratch_dir


def rider_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the riders."""
    return read_table(spark, data_dir, "riders")


def driver_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all drivers with their cars and validity periods."""
    return read_table(spark, data_dir, "drivers")


def drivers_as_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all drivers as user records."""
    return store.drivers_as_users(driver_list(spark, data_dir))


def all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List riders and then drivers as user records."""
    return store.union_users(rider_list(spark, data_dir), driver_list(spark, data_dir))


def driver_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each driver's all-time distance over deduplicated rides."""
    return statistics.total_distances(
        store.deduplicate_rides(_rides(spark, data_dir), "driver_uuid", "distance")
    )


def driver_statistics_refresh(
    spark: SparkSession,
    data_dir: str,
    backlog_before: TimestampLike = "2024-03-01",
    output_dir: str | None = None,
) -> DataFrame:
    """Load a ride store in two batches, the backlog and then all rides; return its statistics."""
    rides_df = _rides(spark, data_dir)
    ride_store = store.RideStore(spark, output_dir or scratch_dir(spark, "rides"))
    statistics.refresh_statistics(
        ride_store, rides_df.filter(col("ride_ts") < timestamp_literal(backlog_before))
    )
    statistics.refresh_statistics(ride_store, rides_df)
    return ride_store.statistics.read()


def ride_store_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a ride store's missing tables, insert new rows, and return the table row counts."""
    ride_store = store.RideStore(spark, output_dir or scratch_dir(spark, "rides"))
    insert_missing(ride_store.drivers, driver_list(spark, data_dir), "driver_uuid")
    insert_missing(ride_store.users, rider_list(spark, data_dir), "user_uuid")
    statistics.refresh_statistics(ride_store, _rides(spark, data_dir))
    return ride_store.row_counts()


def driver_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each driver's monthly statement of rides, riders, distance and revenue."""
    return statistics.monthly_statements(
        *read_tables(spark, data_dir, "rides", "drivers")
    )


def driver_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each driver's ride distances."""
    return statistics.distance_quantiles(_rides(spark, data_dir))


def rolling_active_riders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 1-, 7- and 28-day active riders for each day."""
    return statistics.rolling_active_riders(_rides(spark, data_dir))


def ride_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each ride with its driver and rider as a nested record; return the flattened rows."""
    source_dfs = read_tables(spark, data_dir, "rides", "drivers", "riders")
    return envelopes.flatten(
        envelopes.publish_envelopes(
            *source_dfs, output_dir or scratch_dir(spark, "envelopes")
        ).read()
    )


def driver_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each driver's expiry and compare it with the stored one."""
    return audits.check_expiries(driver_list(spark, data_dir))


def rides_outside_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rides that fall outside their driver's validity period."""
    return audits.outside_validity(*read_tables(spark, data_dir, "rides", "drivers"))


def ride_fare(
    spark: SparkSession, data_dir: str, rate: Decimal | str | float = "1.5"
) -> DataFrame:
    """Reprice every ride at a flat rate and compare with the price charged."""
    return audits.reprice(_rides(spark, data_dir), rate)


def ride_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every ride that violates a business rule, with the rule name."""
    return audits.broken_rules(
        *read_tables(spark, data_dir, "rides", "drivers", "riders")
    )


def driver_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each driver's base fare and rate by linear regression."""
    return models.fit_fares(_rides(spark, data_dir))


def ride_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every ride by how unusual its distance, price and time are for its driver and rider."""
    return models.score_anomalies(_rides(spark, data_dir))


def _rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rides")
