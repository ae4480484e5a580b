"""Graph analysis of actor collaborations, and film similarity by cast and checkout."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, struct

from tallyworks.operators import graph
from tallyworks.operators.joins import lookup
from tallyworks.operators.overlap import overlapping_sets, similar_sets
from tallyworks.plans.rentals.films import rentals_per_film
from tallyworks.sources.scratch import materialize


def find_actor_components(actor: DataFrame, film_actor: DataFrame) -> DataFrame:
    """Return each actor's connected component in the co-star graph."""
    components = graph.connected_components(
        actor.selectExpr("actor_id AS node"), _build_credit_edges(actor, film_actor)
    )
    return components.toDF("actor_id", "component_id", "component_size")


def degrees_of_separation(actor: DataFrame, film_actor: DataFrame) -> DataFrame:
    """Return each actor's shortest-path distance from the actor with the most films."""
    edges = _build_credit_edges(actor, film_actor)
    source_node = edges.groupBy("node").count().orderBy(desc("count"), "node").limit(1)
    distances = graph.distances_from(source_node, edges).toDF(
        "actor_id", "degrees", "via_actor_id"
    )
    return actor.select("actor_id").join(distances, "actor_id", "left")


def compute_actor_pagerank(
    actor: DataFrame, film_actor: DataFrame, iterations: int = 10
) -> DataFrame:
    """Compute the PageRank of each actor who has a co-star."""
    return graph.page_rank(_build_credit_edges(actor, film_actor), iterations).toDF(
        "actor_id", "co_stars", "score"
    )


def frequent_co_stars(
    actor: DataFrame,
    film_actor: DataFrame,
    inventory: DataFrame,
    rental: DataFrame,
    min_films: int = 2,
) -> DataFrame:
    """Return actor pairs sharing at least ``min_films`` films, with those films' total rentals."""
    credits = _build_credit_edges(actor, film_actor).toDF("set_id", "element")
    rental_counts = rentals_per_film(rental, inventory).toDF("element", "rentals")
    weighted_credits = lookup(credits, rental_counts, "element", "left").fillna(
        {"rentals": 0}
    )
    return overlapping_sets(weighted_credits, min_films, weight="rentals").toDF(
        "actor_a", "actor_b", "shared_films", "shared_rentals"
    )


def rented_together(
    rental: DataFrame, inventory: DataFrame, min_checkouts: int = 2
) -> DataFrame:
    """Return film pairs that co-occur in checkouts; lift above 1 means more often than chance."""
    film_rentals = rental.filter("customer_id IS NOT NULL").join(
        inventory.filter("film_id IS NOT NULL"), "inventory_id"
    )
    items = film_rentals.select(
        col("film_id").alias("set_id"),
        struct("customer_id", "rental_date").alias("element"),
    )
    items = materialize(items.distinct(), "checkouts")
    total_checkouts = (
        items.select("element").distinct().agg(count("*").cast("double")).scalar()
    )

    pairs = overlapping_sets(items, min_checkouts)
    for side in ("a", "b"):
        checkouts_per_film = (
            items.groupBy("set_id").count().toDF(f"set_{side}", f"with_{side}")
        )
        pairs = lookup(pairs, checkouts_per_film, f"set_{side}")
    lift = col("shared") * total_checkouts / col("with_a") / col("with_b")
    return pairs.select("set_a", "set_b", "shared", lift).toDF(
        "film_a", "film_b", "together", "lift"
    )


def similar_casts(
    film_actor: DataFrame, min_similarity: float = 0.6, min_cast_size: int = 3
) -> DataFrame:
    """Return all film pairs whose fraction of shared actors is at least ``min_similarity``."""
    casts = materialize(
        film_actor.selectExpr("film_id AS set_id", "actor_id AS element").distinct(),
        "casts",
    )
    return similar_sets(casts, min_similarity, min_cast_size).toDF(
        "film_a", "film_b", "shared_actors", "similarity"
    )


def _build_credit_edges(actor: DataFrame, film_actor: DataFrame) -> DataFrame:
    """Return distinct actor-film edges as ``(node, hub)`` for the actors present in ``actor``."""
    valid_credits = lookup(film_actor, actor, "actor_id", "left_semi")
    return materialize(
        valid_credits.selectExpr("actor_id AS node", "film_id AS hub").distinct(),
        "credits",
    )
