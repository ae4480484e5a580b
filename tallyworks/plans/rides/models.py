"""Fare regression and anomaly scoring for rides.

Both need only sums per driver or rider, which allows partial aggregation before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    greatest,
    hour,
    isnotnull,
    lit,
    log,
    regr_intercept,
    regr_slope,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tallyworks.operators.joins import lookup
from tallyworks.plans.rides.audits import MAX_DISTANCE, MAX_RATE, MIN_DISTANCE, MIN_RATE
from tallyworks.plans.rides.store import deduplicate_rides
from tallyworks.sources.scratch import materialize

# Weight, in rides, of the global prior used to smooth per-person statistics.
PRIOR_RIDES = 10
# Standard deviation floor: differences under about 5% are never anomalous, even at low variance.
MIN_STDDEV = 0.05
# Replaces zero or negative amounts, whose logarithm is undefined.
TINY_AMOUNT = 0.01
HOURS_PER_DAY_PART = 4
DAY_PARTS = 24 // HOURS_PER_DAY_PART

MEASURE_COLUMNS = ("distance", "price")
PERSON_KEYS = ("driver_uuid", "user_uuid")


def fit_fares(rides: DataFrame, min_rides: int = 10) -> DataFrame:
    """Fit ``price = base_fare + rate * distance`` by least squares on each driver's valid rides."""
    valid_df = rides.filter(
        isnotnull("driver_uuid")
        & col("distance").between(MIN_DISTANCE, MAX_DISTANCE)
        & col("price").between(MIN_DISTANCE * MIN_RATE, MAX_DISTANCE * MAX_RATE)
    )
    regression_df = (
        deduplicate_rides(valid_df, "driver_uuid", "distance", "price")
        .groupBy("driver_uuid")
        .agg(
            F.count("*").alias("ride_count"),
            regr_intercept("price", "distance").alias("base_fare"),
            regr_slope("price", "distance").alias("rate"),
            (F.min("distance") < F.max("distance")).alias("varies"),
        )
    )
    fitted_df = regression_df.filter(
        (col("ride_count") >= min_rides) & col("varies")
    ).drop("varies")
    return fitted_df.withColumn("fare_at_10", col("base_fare") + 10 * col("rate"))


def score_anomalies(rides: DataFrame) -> DataFrame:
    """Score each ride by how far it deviates from the other rides of its driver and its rider.

    ``distance_score`` and ``price_score`` measure log distance and log price per unit distance in
    standard deviations from the baseline, and are null where the value is missing. ``time_score``
    puts the rarity of the time of day on the same scale. ``anomaly_score`` is the L2 norm of the
    three, and ``main_factor`` names the largest. Each ride is excluded from its own baseline.
    """
    log_distance, log_price = (
        log(when(col(name) <= 0, TINY_AMOUNT).otherwise(col(name)))
        for name in MEASURE_COLUMNS
    )
    features_df = deduplicate_rides(
        rides, *PERSON_KEYS, *MEASURE_COLUMNS, "ride_ts"
    ).select(
        "ride_uuid",
        *PERSON_KEYS,
        log_distance.alias("distance"),
        (log_price - log_distance).alias("price"),
        (hour("ride_ts") / HOURS_PER_DAY_PART).cast("int").alias("day_part"),
        expr("if(distance > 0 AND price > 0, 1, 0) AS weight"),
    )
    enriched_df = features_df = materialize(features_df, "ride-measures")
    global_stats = features_df.filter("weight = 1").agg(_habits()).first()[0]
    for person_key in PERSON_KEYS:
        stats_df = (
            features_df.filter("weight = 1")
            .groupBy(person_key)
            .agg(_habits().alias(f"{person_key}_habits"))
        )
        enriched_df = lookup(enriched_df, stats_df, person_key, "left")

    stats_columns = [col(f"{person_key}_habits") for person_key in PERSON_KEYS]
    squared_scores = {
        name: [_squared_deviation(name, stats, global_stats) for stats in stats_columns]
        for name in MEASURE_COLUMNS
    }
    squared_scores["time"] = [
        _squared_rarity(stats, global_stats) for stats in stats_columns
    ]
    scores_df = enriched_df.select(
        "ride_uuid",
        *PERSON_KEYS,
        *(
            sqrt(sum(components) / len(components)).alias(f"{name}_score")
            for name, components in squared_scores.items()
        ),
    )
    l2_norm = sqrt(sum(zeroifnull(f"{name}_score") ** 2 for name in squared_scores))
    top_factor = greatest(
        *(
            struct(col(f"{name}_score").alias("score"), lit(name).alias("name"))
            for name in squared_scores
        )
    )
    return scores_df.withColumns(
        {"anomaly_score": l2_norm, "main_factor": top_factor["name"]}
    )


def _habits() -> Column:
    return struct(
        F.count("*").alias("rides"),
        *(F.sum(name).alias(name) for name in MEASURE_COLUMNS),
        *(F.sum(col(name) ** 2).alias(f"{name}_squared") for name in MEASURE_COLUMNS),
        array(
            *(count_if(col("day_part") == day_part) for day_part in range(DAY_PARTS))
        ).alias("day_parts"),
    )


def _smoothed_mean(
    person_stats: Column,
    total: Column,
    current_value: Column,
    global_mean: Column | float,
) -> Column:
    """Return a person's leave-one-out mean, shrunk towards the global mean for small samples."""
    other_total = zeroifnull(total - current_value * col("weight"))
    other_count = zeroifnull(person_stats["rides"] - col("weight"))
    return (other_total + PRIOR_RIDES * global_mean) / (other_count + PRIOR_RIDES)


def _squared_deviation(measure: str, person_stats: Column, global_stats: Row) -> Column:
    value = col(measure)
    squared_field = f"{measure}_squared"
    mean = _smoothed_mean(
        person_stats,
        person_stats[measure],
        value,
        (global_stats[measure] or 0.0) / max(global_stats.rides, 1),
    )
    mean_square = _smoothed_mean(
        person_stats,
        person_stats[squared_field],
        value**2,
        (global_stats[squared_field] or 0.0) / max(global_stats.rides, 1),
    )
    return (value - mean) ** 2 / greatest(mean_square - mean**2, lit(MIN_STDDEV**2))


def _squared_rarity(person_stats: Column, global_stats: Row) -> Column:
    """Return the rarity of the ride's time of day as an equivalent squared z-score."""
    day_part = col("day_part")
    global_probabilities = lit(
        [
            (count + 1) / (global_stats.rides + DAY_PARTS)
            for count in global_stats.day_parts
        ]
    )
    probability = _smoothed_mean(
        person_stats,
        person_stats["day_parts"][day_part],
        lit(1),
        global_probabilities[day_part],
    )
    return greatest(-2 * log(probability * DAY_PARTS), lit(0.0))
