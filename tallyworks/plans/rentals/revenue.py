"""Revenue by film category and by store."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    concat,
    count,
    dense_rank,
    desc,
    desc_nulls_first,
    inline,
    lag,
    lit,
    struct,
    when,
)

from tallyworks.functions.sums import MONEY_TOTAL_TYPE, money_sum, sum_or_zero
from tallyworks.plans.rentals.films import explode_categories
from tallyworks.plans.rentals.payments import with_month
from tallyworks.session import task_count

STORE_MONTH = ["store_id", "payment_month"]
# Grouping columns for each rollup level of the store report.
GRAINS = {
    "store_month": STORE_MONTH,
    "store": ["store_id"],
    "month": ["payment_month"],
    "total": [],
}
# Each store report task holds up to one entry per payment and rollup level.
PAYMENTS_PER_TASK = 250_000


def film_revenue(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``payments`` and ``revenue`` by ``film_id`` and the payment columns in ``by``."""
    inventory_payments_df = payment.join(
        rental.select("rental_id", "inventory_id"), "rental_id"
    )
    return _aggregate_by_film(
        inventory_payments_df.withColumns(
            {"payments": lit(1), "revenue": col("amount")}
        ),
        inventory,
        by,
    )


def category_revenue(
    payment: DataFrame,
    rental: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``payments`` and ``revenue`` by ``category_name`` and the columns in ``by``.

    A payment counts in full for each category of its film.
    """
    return _aggregate_by_category(
        film_revenue(payment, rental, inventory, by), film, by
    )


def category_revenue_by_legacy_key(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame
) -> DataFrame:
    """Compute category revenue with the legacy join key, for reconciling older reports.

    Those reports joined on ``payment.rental_id = rental.inventory_id``. That join is many-to-many,
    so each side is pre-aggregated and the totals are multiplied to avoid row fan-out.
    """
    payment_totals_df = payment.groupBy(col("rental_id").alias("inventory_id")).agg(
        count("*").alias("payments"), F.sum("amount").alias("amount")
    )
    joined_df = (
        rental.groupBy("inventory_id").count().join(payment_totals_df, "inventory_id")
    )
    inventory_payments_df = joined_df.selectExpr(
        "inventory_id", "payments * count AS payments", "amount * count AS revenue"
    )
    return _aggregate_by_category(
        _aggregate_by_film(inventory_payments_df, inventory), film
    )


def sum_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Sum ``payments`` and ``revenue`` per ``keys``."""
    return totals.groupBy(*keys).agg(
        F.sum("payments").alias("payments"), money_sum("revenue").alias("revenue")
    )


def with_rank(categories: DataFrame) -> DataFrame:
    """Add a dense ``revenue_rank`` to per-category totals. Null revenue ranks first."""
    rank = dense_rank().over(Window.orderBy(desc_nulls_first("revenue")))
    return categories.withColumn("revenue_rank", rank.cast("bigint"))


def top_revenue_categories(categories: DataFrame) -> DataFrame:
    """Return the categories with the highest revenue, including ties."""
    return (
        with_rank(categories)
        .filter("revenue_rank = 1")
        .selectExpr("category_name", "revenue AS total_sales")
    )


def monthly_category_revenue(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame
) -> DataFrame:
    """Return monthly revenue per category, with rank, prior-month revenue and running total."""
    payments_df = with_month(payment.filter("amount IS NOT NULL"))
    monthly_df = category_revenue(
        payments_df, rental, inventory, film, by=["payment_month"]
    )
    month_start = concat("payment_month", lit("-01")).cast("date")
    category_window = Window.partitionBy("category_name").orderBy("payment_month")
    is_consecutive_month = lag(month_start).over(category_window) == add_months(
        month_start, -1
    )
    rank = dense_rank().over(
        Window.partitionBy("payment_month").orderBy(desc("revenue"))
    )
    return monthly_df.select(
        "category_name",
        "payment_month",
        "revenue",
        rank.cast("bigint").alias("revenue_rank"),
        when(is_consecutive_month, lag("revenue").over(category_window)).alias(
            "previous_revenue"
        ),
        F.sum("revenue").over(category_window).alias("revenue_to_date"),
    )


def store_rollup(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Aggregate payments, paying customers and revenue by store and month.

    Includes subtotals and a grand total. Payments with an unknown store form their own group;
    ``grain`` distinguishes it from a subtotal.
    """
    store_payments_df = (
        with_month(payment)
        .join(rental.select("rental_id", "inventory_id"), "rental_id", "left")
        .join(inventory.select("inventory_id", "store_id"), "inventory_id", "left")
    )
    # Set the partition count explicitly, because AQE would size partitions by compressed input.
    num_partitions = max(
        math.ceil(payment.count() / PAYMENTS_PER_TASK), task_count(payment.sparkSession)
    )
    detail_keys = ["customer_id", *STORE_MONTH]
    rollup_keys = ["grain", *STORE_MONTH]
    payments_df = store_payments_df.selectExpr(
        *detail_keys, "1 AS payments", "amount AS revenue"
    )
    # Pre-aggregate so even a hot customer key has few rows, which one task sums for all levels.
    customer_totals_df = sum_totals(
        payments_df.repartition(num_partitions, *detail_keys), *detail_keys
    ).repartition(num_partitions, "customer_id")
    exploded_df = customer_totals_df.select(
        "customer_id", "payments", "revenue", _explode_rollup_levels()
    )
    return (
        sum_totals(exploded_df, "customer_id", *rollup_keys)
        .groupBy(*rollup_keys)
        .agg(
            sum_or_zero("payments").alias("payments"),
            count("customer_id").alias("customers"),
            sum_or_zero("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
        )
    )


def _explode_rollup_levels() -> Column:
    """Return a generator column with a ``(grain, store_id, payment_month)`` row per rollup level."""

    def build_level_struct(grain: str) -> Column:
        keys = (
            when(lit(key in GRAINS[grain]), col(key)).alias(key) for key in STORE_MONTH
        )
        return struct(lit(grain).alias("grain"), *keys)

    return inline(array(*map(build_level_struct, GRAINS)))


def _aggregate_by_film(
    inventory_payments: DataFrame, inventory: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    return sum_totals(
        inventory_payments.join(inventory, "inventory_id"), "film_id", *by
    )


def _aggregate_by_category(
    film_totals: DataFrame, film: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by category, exploding per-film totals rather than individual payments."""
    return sum_totals(
        explode_categories(film_totals.join(film, "film_id")), "category_name", *by
    )
