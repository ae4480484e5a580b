"""Daily rental counts and demand forecasts per store."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    floor,
    lit,
    sequence,
)

from tallyworks.functions.times import as_date

# Exponential decay half-lives, in weeks. The demand level drifts, so it uses a shorter half-life
# than the store and weekday shares, which are stable.
LEVEL_HALF_LIFE = 1.5
SHARE_HALF_LIFE = 26.0


def daily_rentals(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return ``(store_id, day, rentals)`` for each day on which a store had rentals."""
    store_rentals = rental.join(
        inventory.filter("store_id IS NOT NULL"), "inventory_id"
    )
    return store_rentals.groupBy("store_id", as_date("rental_date").alias("day")).agg(
        count("*").alias("rentals")
    )


def forecast(
    daily_counts: DataFrame, first_day: date | str, days: int = 14
) -> DataFrame:
    """Return ``(store_id, day, forecast_rentals)`` from ``first_day`` on, using only earlier data.

    Each forecast is the recent weekly level across all stores, times the store share, times the
    weekday share. Per-store daily counts are too small to estimate weekly seasonality separately.
    All earlier days contribute, with weights that decay exponentially by week.
    """
    first_day = date.fromisoformat(str(first_day))
    history = daily_counts.filter(col("day") < first_day)
    weeks_ago = floor((datediff(lit(first_day), "day") - 1) / 7)
    recent_sum, long_run_sum = (
        F.sum(col("rentals") * F.pow(0.5, weeks_ago / half_life))
        for half_life in (LEVEL_HALF_LIFE, SHARE_HALF_LIFE)
    )
    weekday_stats = history.groupBy(F.weekday("day").alias("weekday")).agg(
        recent_sum.alias("recent"),
        long_run_sum.alias("long_run"),
        F.min("day").alias("since"),
    )
    weekday_stats = {row.weekday: row for row in weekday_stats.collect()}
    history_days = max(
        ((first_day - row.since).days for row in weekday_stats.values()), default=1
    )
    weighted_weeks = (
        sum(
            0.5 ** (days_ago // 7 / LEVEL_HALF_LIFE) for days_ago in range(history_days)
        )
        / 7
    )
    weekly_level = sum(row.recent for row in weekday_stats.values()) / weighted_weeks
    total = sum(row.long_run for row in weekday_stats.values()) or 1.0
    weekday_shares = lit(
        [
            weekday_stats[weekday].long_run / total if weekday in weekday_stats else 0.0
            for weekday in range(7)
        ]
    )

    horizon = sequence(
        lit(first_day),
        lit(first_day + timedelta(days=days - 1)),
        expr("INTERVAL 1 DAY"),
    )
    store_days = (
        history.groupBy("store_id")
        .agg((long_run_sum / total).alias("share"))
        .withColumn("day", explode(horizon))
    )
    forecast_rentals = weekly_level * col("share") * weekday_shares[F.weekday("day")]
    return store_days.select(
        "store_id", "day", forecast_rentals.alias("forecast_rentals")
    )


def with_actuals(forecasts: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Join each forecast to the actual rental count for that store and day."""
    return forecasts.join(daily_counts, ["store_id", "day"], "left").selectExpr(
        "store_id",
        "day AS forecast_day",
        "zeroifnull(rentals) AS actual_rentals",
        "forecast_rentals",
    )
