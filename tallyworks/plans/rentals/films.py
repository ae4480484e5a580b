"""Reports on the film catalog: categories, stock and actors.

Rentals are pre-aggregated per copy and then per film before joining to actor credits, so the
many-to-many join runs at film grain rather than rental grain.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    desc,
    exists,
    explode,
    row_number,
)

from tallyworks.functions.text import join_names
from tallyworks.operators.joins import lookup


def explode_categories(df: DataFrame) -> DataFrame:
    """Explode ``categories`` into one row per distinct non-null ``category_name``."""
    exploded = df.withColumn("category_name", explode(array_distinct("categories")))
    return exploded.filter("category_name IS NOT NULL").drop("categories")


def filter_by_category(film: DataFrame, pattern: str) -> DataFrame:
    """Return films with any category matching a case-sensitive ``LIKE`` pattern."""
    return film.filter(exists("categories", lambda name: name.like(pattern)))


def actor_name() -> Column:
    return join_names("first_name", " ", "last_name").alias("actor")


def count_by_category(film: DataFrame) -> DataFrame:
    """Count the films in each category, sorted by count descending."""
    counts = (
        explode_categories(film)
        .groupBy("category_name")
        .agg(count("*").alias("film_count"))
    )
    return counts.orderBy(desc("film_count"), "category_name")


def unstocked_titles(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the titles of films with no copies in inventory."""
    stocked_film_ids = inventory.select("film_id").distinct()
    return film.join(stocked_film_ids, "film_id", "left_anti").select(
        col("title").alias("non_inventory_films")
    )


def stock_levels(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return every film with its copy count and the number of stores that stock it."""
    stock = inventory.groupBy("film_id").agg(
        count("*").alias("copies"), count_distinct("store_id").alias("stores")
    )
    return (
        film.select("film_id", "title")
        .join(stock, "film_id", "left")
        .fillna(0, ["copies", "stores"])
    )


def rentals_per_film(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return ``(film_id, rentals)`` for each film with at least one rental."""
    rentals_per_copy = rental.groupBy("inventory_id").count()
    return (
        rentals_per_copy.join(inventory, "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("count").alias("rentals"))
    )


def most_rented_actors(
    actor: DataFrame,
    film_actor: DataFrame,
    inventory: DataFrame,
    rental: DataFrame,
    limit: int = 10,
) -> DataFrame:
    """Return the top actors by rentals, grouping by name and counting duplicate credits."""
    credits = lookup(film_actor, rentals_per_film(rental, inventory), "film_id")
    return _top_actor_names(credits, F.sum("rentals"), actor, "rental_amount", limit)


def most_cast_actors(
    actor: DataFrame,
    film_actor: DataFrame,
    film: DataFrame,
    category: str,
    limit: int = 3,
) -> DataFrame:
    """Return ``(actor, place, credits)`` for the most credited names in matching categories."""
    credits = film_actor.join(
        filter_by_category(film, category), "film_id", "left_semi"
    )
    top_actors = _top_actor_names(credits, count("*"), actor, "credits", limit)
    rank_window = Window.orderBy(desc("credits"), "actor")
    return top_actors.select(
        "actor", row_number().over(rank_window).cast("bigint").alias("place"), "credits"
    )


def most_rented_actors_by_category(
    actor: DataFrame,
    film_actor: DataFrame,
    film: DataFrame,
    inventory: DataFrame,
    rental: DataFrame,
    limit: int = 3,
) -> DataFrame:
    """Return each category's top actors by rentals, grouping by ID and deduplicating credits."""
    film_rentals = rentals_per_film(rental, inventory).join(
        film.select("film_id", "categories"), "film_id"
    )
    totals = (
        explode_categories(lookup(film_actor.distinct(), film_rentals, "film_id"))
        .groupBy("category_name", "actor_id")
        .agg(F.sum("rentals").alias("rentals"), count("*").alias("films_rented"))
    )
    # Filtering directly on the row number lets each task keep only its top N before the shuffle.
    rank = row_number().over(
        Window.partitionBy("category_name").orderBy(desc("rentals"), "actor_id")
    )
    top_n = (
        totals.join(actor, "actor_id")
        .withColumn("place", rank)
        .filter(col("place") <= limit)
    )
    return top_n.selectExpr(
        "category_name",
        "actor_id",
        "bigint(place) AS actor_rank",
        "first_name",
        "last_name",
        "rentals",
        "films_rented",
    )


def _top_actor_names(
    credits: DataFrame, agg_expr: Column, actor: DataFrame, output_col: str, limit: int
) -> DataFrame:
    per_actor = (
        credits.groupBy("actor_id")
        .agg(agg_expr.alias(output_col))
        .join(actor, "actor_id")
    )
    per_name = per_actor.groupBy(actor_name()).agg(F.sum(output_col).alias(output_col))
    return per_name.orderBy(desc(output_col), "actor").limit(limit)
