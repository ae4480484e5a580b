"""Rental circulation reports: unreturned, overdue and overlapping rentals, and utilization."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    sequence,
    struct,
    zeroifnull,
)

from tallyworks.functions.text import join_names
from tallyworks.functions.times import (
    TimestampLike,
    as_date,
    timestamp_literal,
    add_days,
    start_of_today,
    seconds_between,
)
from tallyworks.operators.ordered import (
    OrderedGroups,
    max_before,
    nulls_last,
    with_row_number,
)
from tallyworks.session import task_count
from tallyworks.sources.scratch import Scratch
from tallyworks.sources.table import Table

CALL_LIST_SCHEMA = (
    "rental_id bigint, line_no bigint, customer string, phone string, title string"
)
CALL_SORT_COLUMNS = ("title", "customer", "phone")
SECONDS_PER_DAY = 24 * 60 * 60
# Spark pads file numbers to five digits, so more files would not sort by name.
MAX_EXPORT_FILES = 100_000


def customer_name() -> Column:
    return join_names("last_name", ", ", "first_name").alias("customer")


def unreturned(rental: DataFrame, as_of: TimestampLike | None = None) -> DataFrame:
    """Return unreturned rentals that started before ``as_of`` (default: start of today)."""
    cutoff = start_of_today() if as_of is None else timestamp_literal(as_of)
    return rental.filter(isnull("return_date") & (col("rental_date") < cutoff))


def call_list(
    rental: DataFrame,
    renter: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    as_of: TimestampLike | None = None,
) -> DataFrame:
    """Return the customer, phone and title of unreturned rentals for customers with an address."""
    open_rentals = (
        unreturned(rental, as_of).join(inventory, "inventory_id").join(film, "film_id")
    )
    calls = open_rentals.join(renter.filter("address_id IS NOT NULL"), "customer_id")
    return calls.select("rental_id", customer_name(), "phone", "title")


def preview_call_list(calls: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows of the call list, sorted by title, customer and phone."""
    return (
        calls.drop("rental_id")
        .orderBy(*map(asc_nulls_last, CALL_SORT_COLUMNS))
        .limit(limit)
    )


def export_call_list(calls: DataFrame, path: str) -> Table:
    """Overwrite the table at ``path`` with the numbered call list, sorted in file name order."""
    spark = calls.sparkSession
    table = Table(spark, path, CALL_LIST_SCHEMA)
    with Scratch(spark, "call-list") as scratch:
        calls, num_rows = scratch.save_counting(calls)
        numbered = with_row_number(
            calls, [*nulls_last(*CALL_SORT_COLUMNS), "rental_id"], "line_no"
        )
        num_files = min(task_count(spark), MAX_EXPORT_FILES)
        file_id = floor((col("line_no") - 1) / (num_rows // num_files + 1)).cast("int")
        table.replace(
            numbered.repartitionById(num_files, file_id).sortWithinPartitions("line_no")
        )
    return table


def overdue_by_customer(
    rental: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    as_of: TimestampLike | None = None,
) -> DataFrame:
    """Summarize each customer's overdue rentals at ``as_of`` (default: start of today)."""
    cutoff = start_of_today() if as_of is None else timestamp_literal(as_of)
    active = rental.filter(
        isnotnull("customer_id")
        & (col("rental_date") < cutoff)
        & (isnull("return_date") | (col("return_date") > cutoff))
    )
    due_date = add_days(col("rental_date"), col("rental_duration"))
    overdue = (
        active.join(inventory, "inventory_id")
        .join(film, "film_id")
        .filter(due_date < cutoff)
    )
    return overdue.groupBy("customer_id").agg(
        count("*").alias("overdue_rentals"),
        count_if(isnull("return_date")).alias("never_returned"),
        F.min(due_date).alias("earliest_due"),
        floor(seconds_between(F.min(due_date), cutoff) / SECONDS_PER_DAY).alias(
            "days_overdue"
        ),
    )


def find_overlapping_rentals(rental: DataFrame) -> DataFrame:
    """Find rentals that overlap earlier ones of the same copy, with the blocker that ends last."""
    # The max of this struct prefers unreturned rentals, then the latest return, then the lowest ID.
    blocking_key = struct(
        isnull("return_date").alias("open"),
        "return_date",
        bitwise_not("rental_id").alias("inverted_id"),
    )
    rentals_by_copy = OrderedGroups.of(
        rental.filter("inventory_id IS NOT NULL"),
        ["inventory_id"],
        ["rental_date", "rental_id"],
    )
    candidates = rentals_by_copy.with_preceding(hold=max_before(blocking_key)).rows
    return candidates.filter("hold.open OR hold.return_date > rental_date").select(
        "rental_id",
        "inventory_id",
        "rental_date",
        bitwise_not("hold.inverted_id").alias("blocking_rental_id"),
        col("hold.return_date").alias("blocking_return_date"),
    )


def daily_utilization(
    rental: DataFrame,
    inventory: DataFrame,
    first_day: TimestampLike,
    last_day: TimestampLike,
) -> DataFrame:
    """Compute the number and share of each store's copies checked out at the end of each day.

    To avoid exploding rentals into one row per day, each interval emits +1 on its first day and
    -1 after its last. A running sum of these deltas per store gives the count at midnight.
    """
    start = as_date(timestamp_literal(first_day))
    end = as_date(timestamp_literal(last_day))
    store_inventory = inventory.filter("store_id IS NOT NULL")
    deltas = (
        _checked_out_intervals(rental, start, date_add(end, 1))
        .join(store_inventory, "inventory_id")
        .selectExpr(
            "store_id", "stack(2, out_on, 1, back_on, -1) AS (stock_day, change)"
        )
        .groupBy("store_id", "stock_day")
        .agg(F.sum("change").alias("change"))
    )
    date_spine = (
        store_inventory.groupBy("store_id")
        .agg(count("*").alias("copies"))
        .withColumn("stock_day", explode(sequence(start, end, expr("INTERVAL 1 DAY"))))
    )
    running_window = Window.partitionBy("store_id").orderBy("stock_day")
    copies_out = F.sum(zeroifnull("change")).over(running_window)
    return (
        date_spine.join(deltas, ["store_id", "stock_day"], "left")
        .select("store_id", "stock_day", "copies", copies_out.alias("copies_out"))
        .withColumn("utilization", col("copies_out") / col("copies"))
    )


def _checked_out_intervals(rental: DataFrame, start: Column, end: Column) -> DataFrame:
    """Return disjoint ``[out_on, back_on)`` intervals when a copy is checked out at end of day."""
    out_on = greatest(as_date("rental_date"), start)
    back_on = least(as_date(col("return_date") - expr("INTERVAL 1 MICROSECOND")), end)
    # With one interval per copy and start date, the number of days bounds each window partition.
    copy_window = Window.partitionBy("inventory_id").orderBy("out_on")
    prev_max_end = F.max("back_on").over(
        copy_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rental.groupBy("inventory_id", out_on.alias("out_on"))
        .agg(F.max(back_on).alias("back_on"))
        .withColumn("out_on", greatest("out_on", prev_max_end))
        .filter("out_on < back_on")
    )
