"""Per-driver totals and distributions, and active rider counts."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    explode,
    isnull,
    lit,
    percentile_approx,
    sequence,
    when,
)

from tallyworks.functions.sketches import distinct_sketch, estimate_distinct
from tallyworks.functions.sums import sum_or_zero
from tallyworks.functions.times import as_date, month_of
from tallyworks.operators.merge import insert_missing, replace_keys
from tallyworks.plans.rides.store import STATISTICS_SCHEMA, RideStore, deduplicate_rides
from tallyworks.session import run_concurrently
from tallyworks.sources.scratch import Scratch
from tallyworks.sources.table import Table

log = logging.getLogger(__name__)

# Bounds the rank error of an approximate quantile to 0.1% of a driver's rides.
QUANTILE_ACCURACY = 1000


def total_distances(deduplicated_rides: DataFrame) -> DataFrame:
    """Return ``(driver_id, total_distance)`` from a deduplicated batch or stream of rides."""
    return deduplicated_rides.groupBy(col("driver_uuid").alias("driver_id")).agg(
        F.sum("distance").alias("total_distance")
    )


def refresh_statistics(store: RideStore, rides: DataFrame) -> DataFrame:
    """Insert new rides, recompute driver totals from all stored rides and upsert the totals.

    New totals overwrite the stored ones, so the refresh is idempotent and the next run recovers
    from a failed one. Returns the totals rejected for a null key or value, which are also written
    to the store's ``rejected_totals``.
    """
    insert_missing(store.rides, rides, "ride_uuid")
    is_invalid = isnull("driver_id") | isnull("total_distance")
    rejected_table = Table(
        store.spark, f"{store.root}/rejected_totals", STATISTICS_SCHEMA
    )
    with Scratch(store.spark, "statistics") as scratch:
        totals_df, rejected_count = scratch.save_counting(
            total_distances(store.rides.read()), is_invalid
        )
        valid_df = totals_df.filter(~is_invalid)
        upsert = partial(
            replace_keys, store.statistics, valid_df.select("driver_id"), valid_df
        )
        run_concurrently(
            store.spark,
            [upsert, partial(rejected_table.replace, totals_df.filter(is_invalid))],
        )
    if rejected_count:
        log.warning(
            "rejected %d totals with a null key or only null distances", rejected_count
        )
    return rejected_table.read()


def monthly_statements(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return monthly rides, riders, distance, revenue and cumulative distance per known driver."""
    deduplicated_df = deduplicate_rides(
        rides, "driver_uuid", "user_uuid", "distance", "price", "ride_ts"
    )
    monthly_df = deduplicated_df.groupBy(
        "driver_uuid", month_of("ride_ts").alias("ride_month")
    ).agg(
        count("*").alias("ride_count"),
        count_distinct("user_uuid").alias("rider_count"),
        sum_or_zero("distance").alias("total_distance"),
        sum_or_zero("price").alias("total_price"),
    )
    cumulative_distance = F.sum("total_distance").over(
        Window.partitionBy("driver_uuid").orderBy("ride_month")
    )
    return monthly_df.join(drivers, "driver_uuid").select(
        "driver_uuid",
        "ride_month",
        "name",
        "surname",
        *monthly_df.columns[2:],
        cumulative_distance.alias("distance_to_date"),
    )


def distance_quantiles(
    rides: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate distance percentiles per driver, using sketches that stay small even for hot keys."""
    deduplicated_df = deduplicate_rides(rides, "driver_uuid", "distance").dropna()
    estimates = percentile_approx(
        "distance", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    summary_df = deduplicated_df.groupBy("driver_uuid").agg(
        count("*").alias("ride_count"), estimates.alias("estimates")
    )
    percentile_columns = (
        col("estimates")[i].alias(f"p{percentile}")
        for i, percentile in enumerate(percentiles)
    )
    return summary_df.select("driver_uuid", "ride_count", *percentile_columns)


def rolling_active_riders(
    rides: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """For each day with rides, estimate distinct riders over the trailing ``window_days`` days.

    Rides are aggregated to one sketch per day, and only the sketches are exploded across windows.
    """
    deduplicated_df = deduplicate_rides(rides, "user_uuid", "ride_ts")
    daily_df = deduplicated_df.groupBy(as_date("ride_ts").alias("day")).agg(
        count("*").alias("rides"), distinct_sketch("user_uuid").alias("riders")
    )
    day_offset = col("age")
    exploded_df = daily_df.withColumn(
        "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
    )
    rolling_df = exploded_df.groupBy(date_add("day", day_offset).alias("ride_day")).agg(
        F.sum(when(day_offset == 0, col("rides"))).alias("ride_count"),
        *(
            estimate_distinct(when(day_offset < days, col("riders"))).alias(
                f"riders_{days}d"
            )
            for days in window_days
        ),
    )
    return rolling_df.filter("ride_count IS NOT NULL")
