"""Customer reports: spending, loyalty, audiences and duplicate accounts."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    explode,
    expr,
    first,
    lit,
    lower,
    regexp_replace,
    struct,
    trim,
    trunc,
)

from tallyworks.functions.sketches import distinct_sketch, estimate_distinct
from tallyworks.functions.sums import money_sum
from tallyworks.functions.times import as_date, month_of
from tallyworks.operators.graph import connected_components
from tallyworks.operators.ordered import (
    OrderedGroups,
    count_before,
    max_before,
    sum_before,
)
from tallyworks.plans.rentals.films import explode_categories
from tallyworks.plans.rentals.payments import with_month
from tallyworks.sources.scratch import materialize
from tallyworks.sources.table import Table


def rank_by_spending(payment: DataFrame) -> DataFrame:
    """Rank customers by total spend, assigning a dense rank and a unique row number."""
    payments = payment.dropna(subset=["customer_id", "amount"])
    totals = materialize(
        payments.groupBy("customer_id").agg(money_sum("amount").alias("total_spent")),
        "spending",
    )
    sort_key = -col("total_spent")
    is_new_rank = (~sort_key.eqNullSafe(col("previous"))).cast("int")
    ranked = (
        OrderedGroups.of(totals, [], [sort_key, "customer_id"])
        .with_preceding(previous=max_before(sort_key), customers_before=count_before())
        .with_preceding(ranks_before=sum_before(is_new_rank))
    )
    return ranked.rows.select(
        "customer_id",
        "total_spent",
        (col("ranks_before") + is_new_rank).alias("spend_rank"),
        (col("customers_before") + 1).alias("spend_position"),
    )


def find_reward_customers(
    payment: DataFrame,
    renter: DataFrame,
    min_payments: int,
    min_amount: Decimal | str | float,
) -> DataFrame:
    """Find, per month, the customers who reach both ``min_payments`` and ``min_amount``."""
    monthly_totals = (
        with_month(payment.filter("amount IS NOT NULL"))
        .groupBy("customer_id", "payment_month")
        .agg(count("*").alias("payments"), money_sum("amount").alias("total_amount"))
    )
    eligible = monthly_totals.filter(
        (col("payments") >= min_payments)
        & (col("total_amount") >= Decimal(str(min_amount)))
    )
    return eligible.join(renter, "customer_id").select(
        "customer_id",
        "payment_month",
        "first_name",
        "last_name",
        "email",
        "payments",
        "total_amount",
    )


def cohort_retention(rental: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first rental month."""
    # With one row per customer and month, the number of months bounds both windows' partitions.
    activity = (
        rental.filter("customer_id IS NOT NULL")
        .select("customer_id", trunc(as_date("rental_date"), "month").alias("month"))
        .distinct()
    )
    cohorts = activity.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("customer_id"))
    )
    months_since = expr(
        "(year(month) - year(cohort)) * 12 + month(month) - month(cohort)"
    )
    group_keys = [
        month_of("cohort").alias("cohort_month"),
        months_since.alias("months_since"),
    ]
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        cohorts.groupBy(*group_keys)
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", first("active_customers").over(cohort_window))
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def cluster_duplicate_accounts(renter: DataFrame) -> DataFrame:
    """Cluster accounts that are transitively linked by shared email addresses or phone numbers."""
    normalized_contacts = create_map(
        lit("email"),
        lower(trim("email")),
        lit("phone"),
        regexp_replace("phone", "[^0-9]+", ""),
    )
    accounts = renter.withColumnRenamed("customer_id", "node")
    contacts = accounts.select("node", explode(normalized_contacts)).filter(
        "value != ''"
    )
    clusters = connected_components(
        accounts.select("node"),
        contacts.select("node", struct("key", "value").alias("hub")),
    )
    return clusters.toDF("customer_id", "cluster_id", "cluster_size")


def summarize_audiences(
    rental: DataFrame, inventory: DataFrame, film: DataFrame, path: str
) -> Table:
    """Overwrite ``path`` with a rental count and a customer sketch per category and month."""
    films = inventory.join(film, "film_id").select("inventory_id", "categories")
    rented = explode_categories(
        rental.filter("customer_id IS NOT NULL").join(films, "inventory_id")
    )
    summaries = rented.groupBy(
        "category_name", month_of("rental_date").alias("rental_month")
    ).agg(
        count("*").alias("rentals"), distinct_sketch("customer_id").alias("customers")
    )
    table = Table(rental.sparkSession, path)
    table.replace(summaries)
    return table


def audiences(
    summaries: DataFrame, first_month: str = "0001-01", last_month: str = "9999-12"
) -> DataFrame:
    """Estimate distinct customers per category and month in the range, plus an ``all`` rollup."""
    in_range = summaries.filter(col("rental_month").between(first_month, last_month))
    periods = in_range.withColumn(
        "rental_month", explode(array("rental_month", lit("all")))
    )
    return periods.groupBy("category_name", "rental_month").agg(
        F.sum("rentals").alias("rentals"),
        estimate_distinct("customers").alias("customers_estimate"),
    )
