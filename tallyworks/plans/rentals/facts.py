"""Rental fact table maintained through incremental loads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    floor,
    isnotnull,
    lit,
    struct,
    when,
)

from tallyworks.functions.sums import MONEY_TOTAL_TYPE, sum_or_zero
from tallyworks.operators.joins import lookup, union_all
from tallyworks.operators.merge import partition_filter
from tallyworks.sources.change_log import ChangeLog
from tallyworks.sources.scratch import Scratch
from tallyworks.sources.table import RETENTION_SECONDS, BatchId, Table

FACTS_SCHEMA = (
    "rental_id bigint, customer_id bigint, film_id bigint, store_id bigint, "
    "rental_date timestamp_ntz, return_date timestamp_ntz, days_late bigint, payments bigint, "
    f"amount_paid {MONEY_TOTAL_TYPE}, rental_duration int, id_block bigint"
)
EARLY_ARRIVALS_SCHEMA = (
    "rental_id bigint, payment_id bigint, customer_id bigint, amount decimal(12,2), "
    "payment_date timestamp_ntz, return_date timestamp_ntz, payments bigint, id_block bigint"
)
DETAIL_COLUMNS = (
    "customer_id",
    "film_id",
    "store_id",
    "rental_date",
    "rental_duration",
)
# IDs increase over time, so a load touches only a few ID range partitions.
IDS_PER_BLOCK = 10_000_000


class RentalFacts:
    """Fact table of each rental's film, store, days late and payment totals, under ``root``.

    A load reads only the affected ``id_block`` partitions and upserts only the changed rentals.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        keys = ["id_block", "rental_id"]
        self._facts = ChangeLog(spark, f"{root}/facts", FACTS_SCHEMA, keys, "id_block")
        self._early = Table(spark, f"{root}/early", EARLY_ARRIVALS_SCHEMA, "id_block")

    def read(self) -> DataFrame:
        return self._facts.read().drop("rental_duration", "id_block")

    def waiting_payments(self) -> DataFrame:
        """Return the payments that have no matching rental yet."""
        early_payments = self._early.read().filter("payments > 0")
        pending = early_payments.drop("return_date", "payments", "id_block")
        return lookup(
            pending, self._facts.read().select("rental_id"), "rental_id", "left_anti"
        )

    def apply(
        self,
        load_number: int,
        rentals: DataFrame,
        returns: DataFrame,
        payments: DataFrame,
        inventory: DataFrame,
        film: DataFrame,
    ) -> None:
        """Merge new rentals, ``(rental_id, return_date)`` rows and payments, in any arrival order.

        Load numbers must increase, and replaying an applied load is a no-op. A failed load
        leaves the fact table unchanged and can be retried.
        """
        batch = BatchId("loads", load_number)
        payments = payments.withColumn("payments", lit(1))
        enriched = rentals.join(inventory, "inventory_id", "left").join(
            film.select("film_id", "rental_duration"), "film_id", "left"
        )
        totals = _aggregate_by_rental(
            [_with_details_struct(enriched), _to_return_updates(returns), payments]
        )
        with Scratch(self._spark, "rental-changes") as scratch:
            if self._early.exists() or self._facts.changes.exists():
                totals = self._with_earlier_loads(scratch.save(totals))
            matched, unmatched = scratch.save_split(totals, isnotnull("details"))

            # Write pending events first: only rentals from a later load can match these rows.
            self._early.append(_get_pending_events(unmatched, payments), batch=batch)
            facts = matched.select("*", "details.*").withColumnRenamed(
                "amount", "amount_paid"
            )
            self._facts.upsert(facts.withColumn("days_late", _days_late()), batch=batch)
        self._early.tidy(RETENTION_SECONDS)
        self._facts.tidy(RETENTION_SECONDS)

    def _with_earlier_loads(self, changes: DataFrame) -> DataFrame:
        """Merge each changed rental with its stored row, or its pending events if it has none."""
        predicate = partition_filter(changes, "id_block")
        ids = changes.select("rental_id")
        stored = _with_details_struct(
            self._facts.read(predicate, ids)
        ).withColumnRenamed("amount_paid", "amount")
        pending = self._early.read(predicate).join(stored, "rental_id", "left_anti")
        dfs = [stored, changes.withColumn("in_load", lit(True)), pending]
        totals = _aggregate_by_rental(dfs, bool_or("in_load").alias("in_load"))
        return totals.filter("in_load").drop("in_load")


def _id_block() -> Column:
    return expr(f"rental_id div {IDS_PER_BLOCK}")


def _with_details_struct(rentals: DataFrame) -> DataFrame:
    return rentals.withColumn("details", struct(*DETAIL_COLUMNS))


def _to_return_updates(df: DataFrame) -> DataFrame:
    return df.select("rental_id", "return_date", lit(0).alias("payments"))


def _get_pending_events(unmatched: DataFrame, payments: DataFrame) -> DataFrame:
    """Get each ``unmatched`` ID's latest return and payments, plus payments with no rental ID."""
    flagged_payments = payments.join(
        unmatched.select("rental_id", lit(True).alias("waits")), "rental_id", "left"
    )
    pending_payments = flagged_payments.filter("waits OR rental_id IS NULL").drop(
        "waits"
    )
    pending_returns = _to_return_updates(unmatched.filter("return_date IS NOT NULL"))
    return union_all([pending_returns, pending_payments]).withColumn(
        "id_block", _id_block()
    )


def _aggregate_by_rental(dfs: list[DataFrame], *extra_aggs: Column) -> DataFrame:
    """Union ``dfs`` and aggregate by rental ID; ``details`` is null until the rental arrives."""
    totals = (
        union_all(dfs)
        .filter("rental_id IS NOT NULL")
        .groupBy("rental_id")
        .agg(
            F.max("details").alias("details"),
            F.max("return_date").alias("return_date"),
            sum_or_zero("payments").alias("payments"),
            sum_or_zero("amount").cast(MONEY_TOTAL_TYPE).alias("amount"),
            *extra_aggs,
        )
    )
    return totals.withColumn("id_block", _id_block())


def _days_late() -> Column:
    seconds = (col("return_date") - col("rental_date")).cast("decimal(20,6)")
    days_overdue = floor(seconds / (24 * 60 * 60)).cast("bigint") - col(
        "rental_duration"
    )
    return when(days_overdue < 0, 0).otherwise(days_overdue)
