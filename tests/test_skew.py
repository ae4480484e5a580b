"""Skew join tests with broadcast joins disabled and a hot key holding a third of all rows."""

import pytest
from pyspark.sql.functions import bit_xor, lit, xxhash64

from tallyworks.operators.joins import lookup
from tallyworks.plans.rentals import circulation, revenue
from tallyworks.plans.rides import audits, envelopes
from tallyworks.session import session_settings
from tallyworks.sources.catalog import read_table, read_tables
from tests.support import get_physical_plan, collect_sorted_rows

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.shuffle.partitions": "64",
}


def uses_skew_join(df):
    checksum_df = df.agg(bit_xor(xxhash64(*df.columns)))
    with session_settings(df.sparkSession, SKEW_JOIN_CONF):
        checksum_df.collect()
    return "skew=true" in get_physical_plan(checksum_df)


def test_lookup_on_aggregate_uses_skew_join_unlike_plain_join(spark):
    skewed_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    counts_df = skewed_df.groupBy("key").count()
    joined_df = skewed_df.join(counts_df, "key")
    lookup_result = lookup(skewed_df, counts_df, "key")
    assert (
        joined_df.count() == lookup_result.count()
        and joined_df.exceptAll(lookup_result).isEmpty()
    )
    assert uses_skew_join(lookup_result) and not uses_skew_join(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize(
    "kinds", [("int", "bigint"), ("bigint", "int"), ("decimal(9,0)", "bigint")]
)
def test_lookup_matches_plain_join_when_key_types_differ(spark, how, kinds):
    left_df = spark.range(9).selectExpr(f"cast(nullif(id, 0) AS {kinds[0]}) AS key")
    right_df = spark.range(0, 20, 2).selectExpr(
        f"cast(id AS {kinds[1]}) AS key", "id AS detail"
    )
    expected_df = left_df.join(right_df, "key", how)
    assert (
        collect_sorted_rows(lookup(left_df, right_df, "key", how))
        == collect_sorted_rows(expected_df)
        != []
    )


@pytest.mark.parametrize(
    ("job", "people"),
    [
        (audits.outside_validity, 1),
        (audits.broken_rules, 2),
        (envelopes.to_envelopes, 2),
    ],
)
def test_ride_jobs_use_skew_join_for_hot_driver_key(spark, sample_dir, job, people):
    rides = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS ride_uuid",
        "string(id) AS user_uuid",
        "if(id % 3 = 0, 'busy', string(id)) AS driver_uuid",
        "1D AS distance",
        "2D AS price",
        "timestamp_ntz'2024-01-01' AS ride_ts",
    )
    drivers, riders = read_tables(spark, sample_dir, "drivers", "riders")
    drivers = drivers.union(drivers.limit(1).withColumn("driver_uuid", lit("busy")))
    riders = riders.union(riders.limit(1).withColumn("user_uuid", lit("0")))
    drivers = drivers.withColumn("expiry_date", lit("2020-01-01T00:00:00"))
    assert uses_skew_join(job(rides, *(drivers, riders)[:people]))


def test_rental_jobs_use_skew_join_for_hot_inventory_and_rental_keys(spark, sample_dir):
    skewed_key_expr = "if(id % 3 = 0, 1, id % 3000)"
    timestamp_expr = "timestamp_ntz'2022-01-01' + make_dt_interval(0, 0, 0, pmod(xxhash64(id), 10000000))"
    ids_df = spark.range(0, 200_000, numPartitions=8)
    rental = ids_df.selectExpr(
        "xxhash64(id) AS rental_id",
        f"{timestamp_expr} AS rental_date",
        f"{skewed_key_expr} AS inventory_id",
        "id % 1000 AS customer_id",
        "cast(NULL AS timestamp_ntz) AS return_date",
    )
    payment = ids_df.selectExpr(
        "xxhash64(id) AS customer_id",
        f"{skewed_key_expr} AS rental_id",
        "1.00 AS amount",
        f"{timestamp_expr} AS payment_date",
    )
    renter, inventory, film = read_tables(
        spark, sample_dir, "renter", "inventory", "film"
    )
    assert uses_skew_join(circulation.call_list(rental, renter, inventory, film))
    assert uses_skew_join(
        revenue.store_rollup(
            payment, read_table(spark, sample_dir, "rental"), inventory
        )
    )
