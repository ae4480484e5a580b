"""Streaming jobs over ride events.

Every job deduplicates by ride id, so a ride counts once however late its duplicates arrive.
Each micro-batch writes only the rows that it changes.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    make_dt_interval,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions.sums import sum_or_zero
from tallyworks.functions.times import as_date, time_bucket_start
from tallyworks.plans.rides.envelopes import with_driver_and_user
from tallyworks.plans.rides.statistics import total_distances
from tallyworks.plans.rides.store import STATISTICS_SCHEMA
from tallyworks.sources.change_log import ChangeLog
from tallyworks.sources.scratch import Scratch
from tallyworks.sources.table import BatchId, Table
from tallyworks.streaming.runner import (
    StreamOptions,
    for_each_batch,
    deduplicate_stream,
)
from tallyworks.streaming.static_side import BucketedLookupTable

HOURLY_TOTALS_SCHEMA = "hour_start timestamp_ntz, ride_count bigint, total_distance double, total_price double"
ENRICHED_RIDES_SCHEMA = (
    "ride_uuid string, ride_ts timestamp_ntz, driver_surname string, car_uuid string, "
    "user_surname string, match_state string"
)
SHIFTS_SCHEMA = (
    "driver_uuid string, shift_start timestamp_ntz, shift_end timestamp_ntz, ride_count bigint, "
    "total_distance double, end_day date"
)


def distance_table(spark: SparkSession, path: str) -> ChangeLog:
    return ChangeLog(spark, path, STATISTICS_SCHEMA, ["driver_id"])


def hour_table(spark: SparkSession, path: str) -> ChangeLog:
    return ChangeLog(spark, path, HOURLY_TOTALS_SCHEMA, ["hour_start"])


def shift_table(spark: SparkSession, path: str) -> ChangeLog:
    return ChangeLog(
        spark, path, SHIFTS_SCHEMA, ["end_day", "driver_uuid", "shift_start"], "end_day"
    )


def track_distances(
    rides: DataFrame, path: str, options: StreamOptions
) -> StreamingQuery:
    """Upsert each driver's all-time distance into the ``distance_table`` at ``path``."""
    valid_rides = rides.dropna(subset=["driver_uuid", "distance"])
    totals = total_distances(
        _deduplicate_rides(valid_rides, options, "driver_uuid", "distance")
    )
    return _upsert_changes(totals, distance_table(rides.sparkSession, path), options)


def track_hours(rides: DataFrame, path: str, options: StreamOptions) -> StreamingQuery:
    """Upsert hourly ride count, distance and revenue into the ``hour_table`` at ``path``."""
    unique_rides = _deduplicate_rides(rides, options, "ride_ts", "distance", "price")
    hourly_totals = unique_rides.groupBy(
        time_bucket_start("ride_ts", 60).alias("hour_start")
    ).agg(
        count("*").alias("ride_count"),
        sum_or_zero("distance").alias("total_distance"),
        sum_or_zero("price").alias("total_price"),
    )
    return _upsert_changes(hourly_totals, hour_table(rides.sparkSession, path), options)


def enrich_rides(
    rides: DataFrame,
    drivers: DataFrame,
    riders: DataFrame,
    path: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Left-join each ride to its driver and rider details and append it to the table at ``path``."""
    table = Table(rides.sparkSession, path, ENRICHED_RIDES_SCHEMA)
    driver_details = drivers.select("driver_uuid", "surname", "car_uuid")
    lookups = [
        BucketedLookupTable(driver_details, "driver_uuid", drivers.count()),
        BucketedLookupTable(
            riders.select("user_uuid", "surname"), "user_uuid", riders.count()
        ),
    ]
    has_driver = isnotnull("driver")
    has_rider = isnotnull("user")
    match_state = (
        when(has_driver & has_rider, "both")
        .when(has_driver, "driver_only")
        .when(has_rider, "rider_only")
        .otherwise("neither")
    )
    enrichment_columns = {
        "driver_surname": col("driver.surname"),
        "car_uuid": col("driver.car_uuid"),
        "user_surname": col("user.surname"),
        "match_state": match_state,
    }

    def append_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        enriched = with_driver_and_user(
            batch_df, *(lookup.around(batch_df) for lookup in lookups), "left"
        )
        table.append(enriched.withColumns(enrichment_columns), batch=batch_id)
        table.tidy(options.retention_seconds)

    unique_rides = _deduplicate_rides(
        rides, options, "ride_ts", "driver_uuid", "user_uuid"
    )
    return for_each_batch(unique_rides, append_batch, options)


def track_shifts(
    rides: DataFrame, path: str, options: StreamOptions, break_minutes: int = 30
) -> StreamingQuery:
    """Sessionize rides into shifts and upsert them into the ``shift_table`` at ``path``.

    A gap longer than ``break_minutes`` ends a shift. Spark's session windows need a watermark and
    would drop late rides. Here the stored shifts are the state, so a late ride can still extend a
    shift or merge two. A batch reads only the date partitions from its earliest ride, less the
    allowed gap, onward.
    """
    table = shift_table(rides.sparkSession, path)
    max_gap = make_dt_interval(mins=lit(break_minutes))

    def merge_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        time_bounds = batch_df.groupBy("driver_uuid").agg(
            (F.min("ride_ts") - max_gap).alias("earliest"),
            (F.max("ride_ts") + max_gap).alias("latest"),
        )
        (first_day,) = batch_df.agg(
            as_date(F.min("ride_ts") - max_gap).cast("string")
        ).first()
        recent_shifts = table.read(
            lambda day: day >= first_day, among=time_bounds.select("driver_uuid")
        )
        with Scratch(batch_df.sparkSession, "shifts") as scratch:
            candidate_shifts = scratch.save(
                recent_shifts.join(time_bounds, "driver_uuid").filter(
                    "shift_end >= earliest AND shift_start <= latest"
                )
            )
            partial_shifts = _aggregate_partial_shifts(batch_df, break_minutes)
            shifts = _merge_partial_shifts(
                partial_shifts.unionByName(
                    candidate_shifts.select(*partial_shifts.columns)
                ),
                max_gap,
            )
            table.upsert(
                shifts.withColumn("end_day", as_date("shift_end")),
                candidate_shifts,
                batch_id,
            )
        table.tidy(options.retention_seconds)

    unique_rides = _deduplicate_rides(
        rides.filter("driver_uuid IS NOT NULL"),
        options,
        "driver_uuid",
        "ride_ts",
        "distance",
    )
    return for_each_batch(unique_rides, merge_batch, options)


def _deduplicate_rides(
    rides: DataFrame, options: StreamOptions, *columns: str
) -> DataFrame:
    return deduplicate_stream(
        rides.select("ride_uuid", *columns), ["ride_uuid"], options
    )


def _upsert_changes(
    totals: DataFrame, table: ChangeLog, options: StreamOptions
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.upsert(batch_df, batch=batch_id)
        table.tidy(options.retention_seconds)

    return for_each_batch(totals, upsert_batch, options, output_mode="update")


def _aggregate_partial_shifts(rides: DataFrame, break_minutes: int) -> DataFrame:
    """Pre-aggregate each driver's rides into time buckets of ``break_minutes``.

    Rides in one bucket always belong to the same shift, so the rows per driver are bounded by the
    time range rather than the number of rides.
    """
    bucket_totals = rides.groupBy(
        "driver_uuid", time_bucket_start("ride_ts", break_minutes).alias("slot")
    ).agg(
        F.min("ride_ts").alias("shift_start"),
        F.max("ride_ts").alias("shift_end"),
        count("*").alias("ride_count"),
        sum_or_zero("distance").alias("total_distance"),
    )
    return bucket_totals.drop("slot")


def _merge_partial_shifts(partial_shifts: DataFrame, max_gap: Column) -> DataFrame:
    """Merge each driver's partial shifts that overlap or are at most ``max_gap`` apart."""
    driver_window = Window.partitionBy("driver_uuid").orderBy("shift_start")
    max_previous_end = F.max("shift_end").over(
        driver_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_shifts.withColumn(
            "after_break", col("shift_start") > max_previous_end + max_gap
        )
        .withColumn("shift", count_if("after_break").over(driver_window))
        .groupBy("driver_uuid", "shift")
        .agg(
            F.min("shift_start").alias("shift_start"),
            F.max("shift_end").alias("shift_end"),
            F.sum("ride_count").alias("ride_count"),
            F.sum("total_distance").alias("total_distance"),
        )
        .drop("shift")
    )
