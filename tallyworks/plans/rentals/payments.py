"""The month-partitioned payment table and payment data quality checks."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    make_dt_interval,
    struct,
    when,
    zeroifnull,
)

from tallyworks.functions.sums import MONEY_TOTAL_TYPE, money_sum, sum_or_zero
from tallyworks.functions.times import (
    TimestampLike,
    as_date,
    timestamp_literal,
    month_of,
    seconds_between,
)
from tallyworks.operators.ordered import OrderedGroups, max_before
from tallyworks.session import run_concurrently
from tallyworks.sources.catalog import SCHEMAS
from tallyworks.sources.table import Table

# Inclusive range of the payment table's seven monthly partitions.
FIRST_MONTH, LAST_MONTH = "2022-01", "2022-07"


def with_month(payment: DataFrame) -> DataFrame:
    return payment.withColumn("payment_month", month_of("payment_date"))


def payment_table(spark: SparkSession, path: str) -> Table:
    """Return the payment table at ``path``, partitioned by ``payment_month``."""
    return Table(
        spark,
        path,
        f"{SCHEMAS['payment']}, payment_month string",
        partition_by="payment_month",
    )


def load_months(
    payment: DataFrame,
    table: Table,
    rejected_table: Table,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> None:
    """Overwrite ``table`` with the given months' payments, and ``rejected_table`` with the rest."""
    in_range = (
        month_of("payment_date").between(first_month, last_month).eqNullSafe(True)
    )
    run_concurrently(
        payment.sparkSession,
        [
            lambda: table.replace(with_month(payment.filter(in_range))),
            lambda: rejected_table.replace(payment.filter(~in_range)),
        ],
    )


def summarize_months(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the payment count, total and time range for each partition and for rejected rows."""
    payments = accepted.unionByName(
        rejected.withColumn("payment_month", lit("rejected"))
    )
    return payments.groupBy("payment_month").agg(
        count("*").alias("payments"),
        money_sum("amount").alias("total_amount"),
        F.min("payment_date").alias("first_payment"),
        F.max("payment_date").alias("last_payment"),
    )


def read_range(table: Table, start: TimestampLike, end: TimestampLike) -> DataFrame:
    """Read the payments in ``[start, end)``, scanning only the matching month partitions.

    Spark cannot infer the month from a timestamp filter, so partition pruning needs its own filter.
    """
    first_ts = timestamp_literal(datetime.fromisoformat(str(start)))
    last_ts = timestamp_literal(
        datetime.fromisoformat(str(end)) - timedelta(microseconds=1)
    )
    partition_filter = col("payment_month").between(
        month_of(first_ts), month_of(last_ts)
    )
    return table.read().filter(
        partition_filter & col("payment_date").between(first_ts, last_ts)
    )


def daily_revenue(payment: DataFrame) -> DataFrame:
    return payment.groupBy(as_date("payment_date").alias("payment_day")).agg(
        count("*").alias("payments"),
        count_distinct("customer_id").alias("customers"),
        money_sum("amount").alias("total_amount"),
    )


def count_late_arrivals(payment: DataFrame) -> DataFrame:
    """Return monthly counts and totals for all payments and for late-arriving payments.

    IDs follow arrival order, so a payment is late if its ID exceeds any later month's minimum ID.
    This needs only one value per month and avoids a global sort of the payments.
    """
    later_months = Window.orderBy(desc("payment_month")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_ids = payment.groupBy("payment_month").agg(
        F.min("payment_id").alias("first_id")
    )
    cutoff_ids = first_ids.select(
        "payment_month", F.min("first_id").over(later_months).alias("closed_by")
    )
    is_late = col("payment_id") > col("closed_by")
    return (
        payment.join(broadcast(cutoff_ids), "payment_month")
        .groupBy("payment_month")
        .agg(
            count("*").alias("payments"),
            count_if(is_late).alias("late_payments"),
            sum_or_zero("amount").cast(MONEY_TOTAL_TYPE).alias("total_amount"),
            sum_or_zero(when(is_late, col("amount")))
            .cast(MONEY_TOTAL_TYPE)
            .alias("late_amount"),
        )
    )


def find_duplicate_charges(payment: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Find payments within ``within_seconds`` of the previous one of the same rental and amount."""
    order_by = ["payment_date", "payment_id"]
    charges = payment.filter("rental_id IS NOT NULL AND amount > 0")
    charge_groups = OrderedGroups.of(charges, ["rental_id", "amount"], order_by)
    with_previous = charge_groups.with_preceding(
        previous=max_before(struct(*order_by))
    ).rows
    previous_ts = col("previous.payment_date")
    current_ts = col("payment_date")
    return with_previous.filter(
        current_ts - previous_ts <= make_dt_interval(secs=lit(within_seconds))
    ).select(
        "payment_id",
        "rental_id",
        "amount",
        col("previous.payment_id").alias("previous_payment_id"),
        seconds_between(previous_ts, current_ts).alias("gap_seconds"),
    )


def reconcile(
    rental: DataFrame, payment: DataFrame, inventory: DataFrame, film: DataFrame
) -> DataFrame:
    """Find rentals that are unpaid, underpaid or missing a rate, and orphaned payments."""
    payment_totals = (
        payment.filter("rental_id IS NOT NULL")
        .groupBy("rental_id")
        .agg(count("*").alias("payments"), F.sum("amount").alias("amount"))
    )
    rates = inventory.join(film, "film_id").select("inventory_id", "rental_rate")
    expected_charges = rental.join(rates, "inventory_id", "left").select(
        "rental_id", "rental_rate", lit(True).alias("known")
    )
    amount_paid = zeroifnull("amount").cast(MONEY_TOTAL_TYPE)
    finding = (
        when(isnull("known"), "unknown_rental")
        .when(isnull("payments"), "unpaid")
        .when(isnull("rental_rate"), "no_rate")
        .when(amount_paid < col("rental_rate"), "underpaid")
    )
    return (
        expected_charges.join(payment_totals, "rental_id", "full")
        .select(
            "rental_id",
            finding.alias("finding"),
            zeroifnull("payments").alias("payments"),
            amount_paid.alias("amount_paid"),
            "rental_rate",
        )
        .filter("finding IS NOT NULL")
    )
