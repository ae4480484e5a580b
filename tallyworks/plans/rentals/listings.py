"""Ad hoc queries over a directory of tables, for drilling down into report figures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, dense_rank, desc

from tallyworks.functions.times import TimestampLike
from tallyworks.operators.ordered import with_row_number
from tallyworks.plans.rentals import circulation, films, revenue
from tallyworks.plans.rentals.queries import PAYMENT_TO_FILM
from tallyworks.sources.catalog import read_table, read_tables
from tallyworks.sources.scratch import materialize


def film_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each film's rental rate and rental duration in days."""
    film = read_table(spark, data_dir, "film")
    return film.selectExpr(
        "film_id", "title", "rental_rate AS price", "rental_duration AS days"
    )


def films_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all films sorted by title, with null titles last."""
    return (
        read_table(spark, data_dir, "film")
        .select("title", "film_id")
        .orderBy(asc_nulls_last("title"), "film_id")
    )


def films_in_category(
    spark: SparkSession, data_dir: str, category: str = "Children"
) -> DataFrame:
    """List the films with a category matching the LIKE pattern ``category``."""
    return films.filter_by_category(
        read_table(spark, data_dir, "film"), category
    ).select("film_id", "title")


def film_rental_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rentals for each film in the film table, omitting films with no rentals."""
    rental, inventory, film = read_tables(
        spark, data_dir, "rental", "inventory", "film"
    )
    return film.select("film_id", "title").join(
        films.rentals_per_film(rental, inventory), "film_id"
    )


def most_rented_films(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` films by rental count."""
    return (
        film_rental_counts(spark, data_dir)
        .orderBy(desc("rentals"), "film_id")
        .limit(limit)
    )


def top_films_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each category's most rented film, including ties."""
    rental, inventory, film = read_tables(
        spark, data_dir, "rental", "inventory", "film"
    )
    film_rentals = films.explode_categories(
        film.join(films.rentals_per_film(rental, inventory), "film_id")
    )
    rank = dense_rank().over(
        Window.partitionBy("category_name").orderBy(desc("rentals"))
    )
    return (
        film_rentals.withColumn("rank", rank)
        .filter("rank = 1")
        .select("category_name", "film_id", "title", "rentals")
    )


def category_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by revenue; ties share a rank."""
    return revenue.with_rank(
        revenue.category_revenue(*read_tables(spark, data_dir, *PAYMENT_TO_FILM))
    )


def film_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the payments for each film in inventory."""
    payment, rental, inventory = read_tables(
        spark, data_dir, "payment", "rental", "inventory"
    )
    return revenue.film_revenue(payment, rental, inventory).filter(
        "film_id IS NOT NULL"
    )


def actor_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List full names shared by multiple actors; reports grouped by name merge these actors."""
    name_counts = (
        read_table(spark, data_dir, "actor")
        .groupBy(films.actor_name())
        .agg(count("*").alias("actors"))
    )
    return name_counts.filter("actors > 1")


def actor_credit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each credited actor a row number by descending credit count."""
    credit_counts = (
        read_table(spark, data_dir, "film_actor")
        .groupBy("actor_id")
        .agg(count("*").alias("credits"))
    )
    return with_row_number(
        materialize(credit_counts, "credits"), [-col("credits"), "actor_id"], "place"
    )


def copy_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every copy with its store and title; the title is null if no film matches."""
    inventory, film = read_tables(spark, data_dir, "inventory", "film")
    return inventory.join(film, "film_id", "left").select(
        "inventory_id", "store_id", "film_id", "title"
    )


def copies_never_rented(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the copies that have never been rented."""
    inventory, rental = read_tables(spark, data_dir, "inventory", "rental")
    return inventory.join(
        rental.select("inventory_id").distinct(), "inventory_id", "left_anti"
    )


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers as "Last, First" with their contact details."""
    return read_table(spark, data_dir, "renter").select(
        "customer_id", circulation.customer_name(), "email", "phone"
    )


def customers_without_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers who have no address and are therefore excluded from call lists."""
    renter = read_table(spark, data_dir, "renter")
    return renter.filter("address_id IS NULL").select(
        "customer_id", circulation.customer_name(), "email"
    )


def rental_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rentals with their store, customer name and film title, dropping unmatched rentals."""
    rental, renter, inventory, film = read_tables(
        spark, data_dir, "rental", "renter", "inventory", "film"
    )
    joined = (
        rental.join(inventory, "inventory_id")
        .join(film, "film_id")
        .join(renter, "customer_id")
    )
    return joined.select(
        "rental_id",
        "rental_date",
        "return_date",
        "store_id",
        circulation.customer_name(),
        "title",
    )


def unreturned_rentals(
    spark: SparkSession, data_dir: str, as_of: TimestampLike | None = None
) -> DataFrame:
    """List all unreturned rentals started before ``as_of``, even those without contact details."""
    return circulation.unreturned(read_table(spark, data_dir, "rental"), as_of).drop(
        "return_date"
    )


def unreturned_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's unreturned rentals as of the start of today."""
    rental, inventory = read_tables(spark, data_dir, "rental", "inventory")
    unreturned_with_store = circulation.unreturned(rental).join(
        inventory, "inventory_id"
    )
    return unreturned_with_store.groupBy("store_id").agg(
        count("*").alias("unreturned"), F.min("rental_date").alias("out_since")
    )
