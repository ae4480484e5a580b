"""The compacted sales table, and reports on typed sales."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    dense_rank,
    desc,
    expr,
    inline,
    spark_partition_id,
    try_divide,
)

from tallyworks.functions.times import parse_iso_date
from tallyworks.plans.sales.pages import SALE_FIELDS
from tallyworks.sources.sales_service import PAGE_KEY
from tallyworks.sources.scratch import materialize
from tallyworks.sources.table import Table

# A frequent-items sketch with m counters overestimates a count by at most 3.5 N / m.
SKETCH_ERROR_FACTOR = 3.5
MERGE_GROUPS = 1000


def compact_sales(spark: SparkSession, sales: DataFrame, path: str) -> Table:
    """Overwrite the table at ``path`` with the sales, partitioned by purchase day.

    A sale whose ``purchase_date`` cannot be parsed goes to the null partition.
    """
    table = Table(spark, path, partition_by="purchase_day")
    table.replace(
        sales.select(
            *PAGE_KEY,
            *SALE_FIELDS,
            parse_iso_date(col("purchase_date")).alias("purchase_day"),
        )
    )
    return table


def summarize_by_purchase_day(compacted_sales: DataFrame) -> DataFrame:
    """Aggregate sale count, revenue and late-arrival metrics per purchase day."""
    delay_days = datediff("sale_date", "purchase_day")
    return compacted_sales.groupBy("purchase_day").agg(
        count("*").alias("sale_count"),
        F.sum("price").alias("revenue"),
        count_if(delay_days > 0).alias("late_sales"),
        F.max(delay_days).alias("max_delay_days"),
    )


def top_products(sales: DataFrame, max_rank: int = 5) -> DataFrame:
    """Return each day's top products by revenue, including ties, with their revenue share."""
    product_totals = sales.groupBy("sale_date", "product").agg(
        count("*").alias("sale_count"), F.sum("price").alias("revenue")
    )
    product_totals = materialize(product_totals, "product-revenue")
    # Filtering directly on the rank lets each task prune lower-ranked rows before the shuffle.
    rank = dense_rank().over(Window.partitionBy("sale_date").orderBy(desc("revenue")))
    top_ranked = product_totals.withColumn("rank", rank).filter(col("rank") <= max_rank)
    daily_totals = product_totals.groupBy("sale_date").agg(
        F.sum("revenue").alias("day_revenue")
    )
    return top_ranked.join(daily_totals, "sale_date").select(
        *product_totals.columns,
        col("rank").cast("bigint").alias("revenue_rank"),
        try_divide("revenue", "day_revenue").alias("revenue_share"),
    )


def heavy_hitters(
    sales: DataFrame,
    fields: tuple[str, ...] = ("client", "product"),
    share: float = 0.005,
    error: float = 0.0005,
) -> DataFrame:
    """Find each field's values that account for at least ``share`` of all sales, in one pass.

    Tasks shuffle fixed-size sketches instead of one count per client. Counts are never
    underestimated, and are overestimated by at most ``error`` times the number of sales.
    """
    if not 0 < 2 * error < share:
        raise ValueError("error must be positive and less than half of share")
    max_items = math.ceil(1 / (share - error))
    counters = math.ceil(SKETCH_ERROR_FACTOR / error)
    # Merge sketches in two stages so that no single task receives all of them.
    partial_sketches = sales.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
        count("*").alias("sales"),
        *(
            expr(f"approx_top_k_accumulate(`{name}`, {counters})").alias(name)
            for name in fields
        ),
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {counters}), {max_items})"
    )
    return (
        partial_sketches.unpivot("sales", fields, "field_name", "sketch")
        .groupBy("field_name")
        .agg(F.sum("sales").alias("total_sales"), top_k.alias("top"))
        .select(
            "field_name",
            inline("top").alias("field_value", "count_estimate"),
            "total_sales",
        )
        .filter(col("count_estimate") / col("total_sales") >= share)
    )
