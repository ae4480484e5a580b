"""Customer segmentation by recency, frequency and monetary value (RFM)."""

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tallyworks.functions.sums import money_sum
from tallyworks.functions.times import as_date
from tallyworks.sources.scratch import Scratch, materialize

RFM_COLUMNS = ("recency_days", "payments", "total_amount")
SEEDS = range(10)
MIN_STDDEV = 1e-12


def segment_customers(payment: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster paying customers with k-means on log-transformed, standardized RFM features.

    Segments are numbered from 0 in ascending order of spending.
    """
    customer_stats = (
        payment.filter("customer_id IS NOT NULL AND amount > 0")
        .groupBy("customer_id")
        .agg(
            F.max(as_date("payment_date")).alias("last_day"),
            count("*").alias("payments"),
            money_sum("amount").alias("total_amount"),
        )
    )
    customer_stats = materialize(customer_stats, "paying-customers")
    latest_day = lit(customer_stats.agg(F.max("last_day")).first()[0]).cast("date")
    points = _standardize(
        customer_stats.withColumn("recency_days", datediff(latest_day, "last_day"))
    )

    with Scratch(payment.sparkSession, "segments") as scratch:
        # Deduplicate the feature vectors and weight each by its customer count.
        weighted_points, num_points = scratch.save_counting(
            points.groupBy("point").count()
        )
        if num_points <= 1:
            return points.select("customer_id", *RFM_COLUMNS, lit(0).alias("segment"))
        model = _fit(_with_features(weighted_points), min(num_segments, num_points))
    amounts = [
        centroid[RFM_COLUMNS.index("total_amount")]
        for centroid in model.clusterCenters()
    ]
    segment = lit(np.argsort(np.argsort(amounts)).tolist())[col("cluster")]
    return model.transform(_with_features(points)).select(
        "customer_id", *RFM_COLUMNS, segment.alias("segment")
    )


def _standardize(customers: DataFrame) -> DataFrame:
    log_features = [log1p(name) for name in RFM_COLUMNS]
    stat_exprs = (struct(avg(feature), stddev_pop(feature)) for feature in log_features)
    stats = customers.agg(*stat_exprs).first()
    z_scores = [
        (feature - mean) / stddev if stddev and stddev > MIN_STDDEV else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats)
    ]
    return customers.withColumn("point", array(*z_scores))


def _with_features(points: DataFrame) -> DataFrame:
    return points.withColumn("features", array_to_vector("point"))


def _fit(points: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means, retrying with another seed only if the initialization leaves a cluster empty."""
    for seed in SEEDS:
        k_means = KMeans(
            k=num_segments,
            weightCol="count",
            predictionCol="cluster",
            seed=seed,
            maxIter=100,
            tol=0.01,
        )
        model = k_means.fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            break
    return model
