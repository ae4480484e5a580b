"""Streaming jobs for rentals and payments.

These jobs keep join and aggregation state in tables instead of Spark's state store. No watermark
is needed, so late data is never dropped, and skewed keys are split as in any batch join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    make_dt_interval,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions.times import timestamp_literal, month_of
from tallyworks.operators.joins import union_all
from tallyworks.plans.rentals.films import explode_categories
from tallyworks.plans.rentals.payments import payment_table, with_month
from tallyworks.plans.rentals.revenue import sum_totals, with_rank
from tallyworks.sources.table import BatchId, Table
from tallyworks.streaming.runner import (
    StreamOptions,
    for_each_batch,
    deduplicate_stream,
)
from tallyworks.streaming.static_side import BucketedLookupTable

RENTAL_EVENTS_SCHEMA = (
    "rental_id bigint, customer_id bigint, event string, event_time timestamp_ntz"
)
OPEN_RENTALS_SCHEMA = (
    "customer_id bigint, open_rentals bigint, oldest_rental_id bigint, "
    "oldest_rental_date timestamp_ntz"
)
LEADERBOARD_SCHEMA = (
    "category_name string, payments bigint, revenue decimal(22,2), revenue_rank bigint"
)
MATCHES_SCHEMA = (
    "payment_id bigint, rental_id bigint, customer_id bigint, rental_date timestamp_ntz, "
    "payment_date timestamp_ntz, amount decimal(12,2)"
)
ARRIVALS_SCHEMA = f"{MATCHES_SCHEMA}, time timestamp_ntz, month string"
RENTAL_COLUMNS = ("rental_id", "customer_id", "rental_date")
PAYMENT_COLUMNS = ("rental_id", "payment_id", "payment_date", "amount")
PENDING_RENTALS_SCHEMA = (
    "rental_id bigint, customer_id bigint, rental_date timestamp_ntz, returned boolean"
)


def append_payments(
    payments: DataFrame, path: str, options: StreamOptions
) -> StreamingQuery:
    """Append payments, including late ones, to their month partitions in the table at ``path``."""
    table = payment_table(payments.sparkSession, path)

    def append_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.append(batch_df, batch=batch_id)
        table.tidy(options.retention_seconds)

    return for_each_batch(with_month(payments), append_batch, options)


def track_category_revenue(
    payments: DataFrame,
    rental: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    path: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Publish a revenue leaderboard of film categories at ``path`` after each batch of payments."""
    table = Table(payments.sparkSession, path, LEADERBOARD_SCHEMA)
    rental_films = rental.join(inventory, "inventory_id").join(film, "film_id")
    category_lookup = BucketedLookupTable(
        rental_films.select("rental_id", "categories"), "rental_id", rental.count()
    )

    def update_leaderboard(batch_df: DataFrame, batch_id: BatchId) -> None:
        category_payments = explode_categories(
            batch_df.join(category_lookup.around(batch_df), "rental_id")
        )
        increments = category_payments.selectExpr(
            "category_name", "1 AS payments", "amount AS revenue"
        )
        totals = sum_totals(union_all([table.read(), increments]), "category_name")
        table.replace(with_rank(totals), batch=batch_id)
        table.expire(options.retention_seconds)

    return for_each_batch(
        payments.select("rental_id", "amount").dropna(), update_leaderboard, options
    )


def match_payments(
    rentals: DataFrame,
    payments: DataFrame,
    path: str,
    options: StreamOptions,
    within_days: int = 7,
) -> StreamingQuery:
    """Append each payment made within ``within_days`` of its checkout to the table at ``path``.

    Either side may arrive first. Each micro-batch reads only the stored events within the join
    window of its event-time range, using partition pruning by month and data skipping by file
    statistics.
    """
    spark = rentals.sparkSession
    matches_table = Table(spark, path, MATCHES_SCHEMA)
    state_table = Table(
        spark,
        f"{options.checkpoint_dir}/arrivals",
        ARRIVALS_SCHEMA,
        partition_by="month",
    )
    join_window = make_dt_interval(lit(within_days))

    def match_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        bounds = F.min("time") - join_window, F.max("time") + join_window
        start_time, end_time, start_month, end_month = batch_df.agg(
            *bounds, *map(month_of, bounds)
        ).first()
        state_df = state_table.read(
            lambda month: start_month <= month <= end_month
        ).filter(
            col("time").between(
                timestamp_literal(start_time), timestamp_literal(end_time)
            )
        )
        new_payment_matches = _join_payments_to_rentals(
            batch_df, state_df.unionByName(batch_df), join_window
        )
        prior_payment_matches = _join_payments_to_rentals(
            state_df, batch_df, join_window
        )
        # Commit matches first: if a replay recomputes them, ``state_df`` must not contain this batch.
        matches_table.append(
            new_payment_matches.union(prior_payment_matches), batch=batch_id
        )
        state_table.append(batch_df, batch=batch_id)
        for table in (matches_table, state_table):
            table.tidy(options.retention_seconds)

    payments = payments.filter("rental_id IS NOT NULL")
    events = (
        union_all([rentals.select(*RENTAL_COLUMNS), payments.select(*PAYMENT_COLUMNS)])
        .withColumn("time", coalesce("rental_date", "payment_date"))
        .withColumn("month", month_of("time"))
    )
    return for_each_batch(events, match_batch, options)


def track_open_rentals(
    events: DataFrame, path: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain each customer's open rentals at ``path`` from ``checkout`` and ``return`` events.

    A rental is closed once both events have arrived, in either order. With a duplicate-free source,
    all its state is then evicted, so state size scales with open rentals, not the full history.
    """
    spark = events.sparkSession
    open_rentals_table = Table(spark, path, OPEN_RENTALS_SCHEMA)
    state_table = Table(
        spark, f"{options.checkpoint_dir}/unsettled", PENDING_RENTALS_SCHEMA
    )

    def update_open_rentals(batch_df: DataFrame, batch_id: BatchId) -> None:
        rentals = (
            state_table.read()
            .unionByName(batch_df)
            .groupBy("rental_id", "customer_id")
            .agg(
                F.min("rental_date").alias("rental_date"),
                bool_or("returned").alias("returned"),
            )
        )
        state_table.replace(
            rentals.filter("NOT returned OR rental_date IS NULL"), batch=batch_id
        )
        oldest_rental = F.min(struct("rental_date", "rental_id"))
        customer_summary = (
            state_table.read()
            .filter("NOT returned")
            .groupBy("customer_id")
            .agg(
                count("*").alias("open_rentals"),
                oldest_rental["rental_id"].alias("oldest_rental_id"),
                oldest_rental["rental_date"].alias("oldest_rental_date"),
            )
        )
        open_rentals_table.replace(customer_summary, batch=batch_id)
        for table in (state_table, open_rentals_table):
            table.expire(options.retention_seconds)

    valid_events = events.filter(
        "customer_id IS NOT NULL AND event IN ('checkout', 'return')"
    )
    changes = deduplicate_stream(
        valid_events, ["rental_id", "event"], options
    ).selectExpr(
        "rental_id",
        "customer_id",
        "if(event = 'checkout', event_time, NULL) AS rental_date",
        "event = 'return' AS returned",
    )
    return for_each_batch(changes, update_open_rentals, options)


def _join_payments_to_rentals(
    left_events: DataFrame, right_events: DataFrame, join_window: Column
) -> DataFrame:
    """Join payments in ``left_events`` to rentals in ``right_events`` within ``join_window``."""
    payments = left_events.filter("payment_date IS NOT NULL").select(*PAYMENT_COLUMNS)
    rentals = right_events.filter("rental_date IS NOT NULL").select(*RENTAL_COLUMNS)
    is_within_window = col("payment_date").between(
        col("rental_date"), col("rental_date") + join_window
    )
    return payments.join(rentals, "rental_id").filter(is_within_window)
