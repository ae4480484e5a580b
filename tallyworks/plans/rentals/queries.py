"""Entry points for the rental jobs, which read the seven rental tables from a data directory."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tallyworks.functions.times import TimestampLike, timestamp_literal
from tallyworks.plans.rentals import (
    circulation,
    customers,
    films,
    foreign_keys,
    networks,
    payments,
    restore,
    revenue,
    search,
)
from tallyworks.plans.rentals.models import (
    categories,
    demand,
    late_returns,
    segments,
)
from tallyworks.sources.catalog import read_table, read_tables
from tallyworks.sources.scratch import materialize, scratch_dir
from tallyworks.sources.table import Table

SEARCH = "fate&india"
PAYMENT_TO_FILM = ("payment", "rental", "inventory", "film")
RENTAL_TO_FILM = ("rental", "inventory", "film")


def films_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the films in each category, largest first."""
    return films.count_by_category(read_table(spark, data_dir, "film"))


def films_not_in_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the titles of films that have no copies in inventory."""
    return films.unstocked_titles(*read_tables(spark, data_dir, "film", "inventory"))


def film_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each film's copies and the stores that stock it."""
    return films.stock_levels(*read_tables(spark, data_dir, "film", "inventory"))


def top_actors_by_rentals(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Find the top actor names by the rental count of their films."""
    return films.most_rented_actors(
        *read_tables(spark, data_dir, "actor", "film_actor", "inventory", "rental"),
        limit,
    )


def top_actors_in_category(
    spark: SparkSession, data_dir: str, category: str = "Children", limit: int = 3
) -> DataFrame:
    """Find the top actor names by appearances in categories matching a LIKE pattern."""
    top_actors = films.most_cast_actors(
        *read_tables(spark, data_dir, "actor", "film_actor", "film"), category, limit
    )
    return top_actors.toDF(
        "actor", "children_category_played_rank", "played_in_children_category"
    )


def top_actors_per_category(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Find the top actors by rental count in each category."""
    tables = read_tables(
        spark, data_dir, "actor", "film_actor", "film", "inventory", "rental"
    )
    return films.most_rented_actors_by_category(*tables, limit)


def top_revenue_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the category with the highest revenue, including ties."""
    return revenue.top_revenue_categories(
        revenue.category_revenue(*read_tables(spark, data_dir, *PAYMENT_TO_FILM))
    )


def top_revenue_category_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top revenue category using the mismatched payment join key from legacy reports."""
    return revenue.top_revenue_categories(
        revenue.category_revenue_by_legacy_key(
            *read_tables(spark, data_dir, *PAYMENT_TO_FILM)
        )
    )


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's revenue by month, with its rank and running total."""
    return revenue.monthly_category_revenue(
        *read_tables(spark, data_dir, *PAYMENT_TO_FILM)
    )


def store_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and paying customers by store and month, with all subtotals."""
    return revenue.store_rollup(
        *read_tables(spark, data_dir, "payment", "rental", "inventory")
    )


def month_partitioned_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write payments partitioned by month, quarantine out-of-range rows, and summarize both."""
    root = output_dir or scratch_dir(spark, "payments")
    table = payments.payment_table(spark, f"{root}/payment")
    rejected_table = Table(spark, f"{root}/rejected")
    payments.load_months(read_table(spark, data_dir, "payment"), table, rejected_table)
    return payments.summarize_months(table.read(), rejected_table.read())


def payment_range_read(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2022-03-15 12:00:00",
    end: TimestampLike = "2022-05-10",
    output_dir: str | None = None,
) -> DataFrame:
    """Write payments by month and report a time range's daily revenue using partition pruning."""
    table = payments.payment_table(spark, output_dir or scratch_dir(spark, "payments"))
    table.replace(payments.with_month(read_table(spark, data_dir, "payment")))
    return payments.daily_revenue(payments.read_range(table, start, end))


def duplicate_payments(
    spark: SparkSession, data_dir: str, within_seconds: int = 60
) -> DataFrame:
    """Find likely duplicate charges."""
    return payments.find_duplicate_charges(
        read_table(spark, data_dir, "payment"), within_seconds
    )


def rental_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unpaid and underpaid rentals, and payments with no matching rental."""
    return payments.reconcile(
        *read_tables(spark, data_dir, "rental", "payment", "inventory", "film")
    )


def late_rentals(
    spark: SparkSession,
    data_dir: str,
    as_of: TimestampLike | None = None,
    limit: int = 5,
) -> DataFrame:
    """List the first ``limit`` unreturned rentals by title, with the customer's name and phone."""
    return circulation.preview_call_list(_call_list(spark, data_dir, as_of), limit)


def late_rentals_sorted_export(
    spark: SparkSession,
    data_dir: str,
    as_of: TimestampLike | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the full call list, globally sorted by title across output files, and return it."""
    path = output_dir or scratch_dir(spark, "calls")
    return circulation.export_call_list(_call_list(spark, data_dir, as_of), path).read()


def overdue_rentals_by_customer(
    spark: SparkSession, data_dir: str, as_of: TimestampLike | None = None
) -> DataFrame:
    """Report the customers with overdue rentals at ``as_of``, which defaults to today."""
    return circulation.overdue_by_customer(
        *read_tables(spark, data_dir, *RENTAL_TO_FILM), as_of
    )


def overlapping_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rentals that overlap an earlier rental of the same copy."""
    return circulation.find_overlapping_rentals(read_table(spark, data_dir, "rental"))


def daily_stock_utilization(
    spark: SparkSession,
    data_dir: str,
    first_day: TimestampLike = "2022-01-01",
    last_day: TimestampLike = "2022-07-31",
) -> DataFrame:
    """Report the number of copies rented out per store and day."""
    return circulation.daily_utilization(
        *read_tables(spark, data_dir, "rental", "inventory"), first_day, last_day
    )


def customer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by total spending."""
    return customers.rank_by_spending(read_table(spark, data_dir, "payment"))


def rewards_report(
    spark: SparkSession,
    data_dir: str,
    min_payments: int = 7,
    min_amount: Decimal | str | float = "20.00",
) -> DataFrame:
    """List each month's customers whose payment count and total qualify for a reward."""
    return customers.find_reward_customers(
        *read_tables(spark, data_dir, "payment", "renter"), min_payments, min_amount
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first rental month."""
    return customers.cohort_retention(read_table(spark, data_dir, "rental"))


def duplicate_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate accounts connected by a shared email address or phone number."""
    return customers.cluster_duplicate_accounts(read_table(spark, data_dir, "renter"))


def category_monthly_audience_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sketches and estimate each category's distinct customers per month and overall."""
    path = output_dir or scratch_dir(spark, "audiences")
    return customers.audiences(
        customers.summarize_audiences(
            *read_tables(spark, data_dir, *RENTAL_TO_FILM), path
        ).read()
    )


def fulltext_search(
    spark: SparkSession, data_dir: str, terms: str = SEARCH
) -> DataFrame:
    """Find the films whose text contains every search term."""
    return search.search_films(read_table(spark, data_dir, "film"), terms)


def fulltext_stemmed_search(
    spark: SparkSession, data_dir: str, terms: str = SEARCH
) -> DataFrame:
    """Find the films that match every term after English stemming and stop word removal."""
    return search.search_films_stemmed(read_table(spark, data_dir, "film"), terms)


def fulltext_index_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build, write and return the inverted index."""
    path = output_dir or scratch_dir(spark, "index")
    return search.build_index(read_table(spark, data_dir, "film"), path).read()


def fulltext_index_lookup(
    spark: SparkSession,
    data_dir: str,
    terms: str = SEARCH,
    index_dir: str | None = None,
) -> DataFrame:
    """Search the inverted index at ``index_dir``, or a newly built one if no path is given."""
    index = (
        Table(spark, index_dir).read()
        if index_dir
        else fulltext_index_build(spark, data_dir)
    )
    return search.search_index(index, terms)


def fulltext_stemmed_lookup(
    spark: SparkSession,
    data_dir: str,
    terms: str = SEARCH,
    index_dir: str | None = None,
) -> DataFrame:
    """Run a stemmed search on the index tables under ``index_dir``, building them if missing."""
    root = index_dir or scratch_dir(spark, "index")
    index = Table(spark, f"{root}/postings")
    stem_index = Table(spark, f"{root}/forms")
    if not stem_index.exists():
        postings = fulltext_index_build(spark, data_dir, index.location.uri)
        search.build_stem_index(postings, stem_index.location.uri)
    return search.search_stem_index(index.read(), stem_index.read(), terms)


def foreign_key_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the rental tables without foreign key violations, and return the violations."""
    root = output_dir or scratch_dir(spark, "consistent")
    sources = {name: read_table(spark, data_dir, name) for name in restore.TABLES}
    foreign_keys.load_with_foreign_key_checks(spark, sources, root)
    return foreign_keys.read_foreign_key_violations(spark, root)


def rental_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all foreign keys of the rental tables."""
    return restore.audit_foreign_keys(
        {name: read_table(spark, data_dir, name) for name in restore.TABLES}
    )


def actor_collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group actors into connected components of the co-star graph."""
    return networks.find_actor_components(
        *read_tables(spark, data_dir, "actor", "film_actor")
    )


def actor_degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's degrees of separation from the actor with the most films."""
    return networks.degrees_of_separation(
        *read_tables(spark, data_dir, "actor", "film_actor")
    )


def actor_influence_rank(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Score actors by their PageRank in the co-star graph."""
    return networks.compute_actor_pagerank(
        *read_tables(spark, data_dir, "actor", "film_actor"), iterations
    )


def co_star_pairs(spark: SparkSession, data_dir: str, min_films: int = 2) -> DataFrame:
    """Find the pairs of actors who co-starred in at least ``min_films`` films."""
    tables = read_tables(spark, data_dir, "actor", "film_actor", "inventory", "rental")
    return networks.frequent_co_stars(*tables, min_films)


def films_rented_together(
    spark: SparkSession, data_dir: str, min_checkouts: int = 2
) -> DataFrame:
    """Find the pairs of films rented in the same checkout, with their lift."""
    return networks.rented_together(
        *read_tables(spark, data_dir, "rental", "inventory"), min_checkouts
    )


def similar_cast_films(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.6
) -> DataFrame:
    """Find the pairs of films with nearly the same cast, such as sequels and duplicate records."""
    return networks.similar_casts(
        read_table(spark, data_dir, "film_actor"), min_similarity
    )


def late_return_prediction(
    spark: SparkSession,
    data_dir: str,
    train_before: TimestampLike = "2022-06-01",
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a late-return model on rentals before ``train_before``, and score the rest."""
    labelled = late_returns.label_rentals(
        *read_tables(spark, data_dir, *RENTAL_TO_FILM)
    )
    model_table = Table(spark, output_dir or scratch_dir(spark, "late-return-model"))
    is_training = col("rental_date") < timestamp_literal(train_before)
    late_returns.train(labelled.filter(is_training), model_table)
    return late_returns.predict(labelled.filter(~is_training), model_table).select(
        "rental_id", "is_late", "late_probability"
    )


def film_category_prediction(
    spark: SparkSession, data_dir: str, hold_out_every: int = 5
) -> DataFrame:
    """Predict categories for uncategorized films and for a holdout set to evaluate the model."""
    film = read_table(spark, data_dir, "film").withColumn(
        "known_category", categories.known_category()
    )
    is_training = isnotnull("known_category") & (col("film_id") % hold_out_every != 0)
    predictions = categories.predict_categories(
        film.filter(is_training), film.filter(~is_training)
    )
    return predictions.select("film_id", "known_category", "predicted_category")


def customer_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(read_table(spark, data_dir, "payment"), count)


def rental_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: TimestampLike = "2022-07-18",
    days: int = 14,
) -> DataFrame:
    """Forecast each store's daily rentals from ``first_day`` on, and join the actual counts."""
    daily_counts = materialize(
        demand.daily_rentals(*read_tables(spark, data_dir, "rental", "inventory")),
        "daily-rentals",
    )
    return demand.with_actuals(
        demand.forecast(daily_counts, first_day, days), daily_counts
    )


def _call_list(
    spark: SparkSession, data_dir: str, as_of: TimestampLike | None
) -> DataFrame:
    return circulation.call_list(
        *read_tables(spark, data_dir, "rental", "renter", "inventory", "film"), as_of
    )
