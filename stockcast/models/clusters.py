"""Cluster SKUs by seasonal sales profile."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, count, lit, sqrt, when

from stockcast.operators.demand import filter_series_lines
from stockcast.runtime import materialize, run_concurrently

MONTHS = range(12)
# k-means converges to a local optimum, so fit once per seed and keep the model with the lowest training cost.
SEEDS = (42, 43, 44)


class Clustering(NamedTuple):
    """``members`` has one row per SKU; ``centres`` has one row per cluster with its mean profile and size."""

    members: DataFrame
    centres: DataFrame


def build_seasonal_profiles(sales: DataFrame, min_lines: int = 24) -> DataFrame:
    """Return each SKU's share of quantity per calendar month, for SKUs with at least ``min_lines`` purchases."""
    quantity = col("order_quantity")
    monthly_totals = [
        F.sum(when(F.month("order_date") == month + 1, quantity).otherwise(0.0))
        for month in MONTHS
    ]
    by_sku = (
        filter_series_lines(sales, ["sku_id"]).filter(quantity > 0).groupBy("sku_id")
    )
    profiles = by_sku.agg(
        count("*").alias("lines"),
        array(*[total / F.sum(quantity) for total in monthly_totals]).alias("profile"),
    )
    return profiles.filter(col("lines") >= min_lines).drop("lines")


def cluster_profiles(profiles: DataFrame, num_clusters: int = 5) -> Clustering:
    """Run k-means on ``build_seasonal_profiles`` output and compute each SKU's ``distance`` to its centroid."""
    points = materialize(profiles.withColumn("features", array_to_vector("profile")))
    if points.isEmpty():
        assignments = points.withColumn("cluster_id", lit(0))
    else:
        # Unlike the block solver, the row solver handles fewer distinct profiles than clusters.
        kmeans = partial(
            KMeans,
            k=num_clusters,
            maxIter=50,
            tol=1e-3,
            solver="row",
            predictionCol="cluster_id",
        )
        models = run_concurrently(
            points.sparkSession,
            [partial(kmeans(seed=seed).fit, points) for seed in SEEDS],
        )
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(points)

    profile = col("profile")
    centroids = materialize(
        assignments.groupBy("cluster_id").agg(
            array(*[avg(profile[month]) for month in MONTHS]).alias("mean_profile"),
            count("*").alias("sku_count"),
        )
    )
    distance = sqrt(
        sum(F.pow(profile[month] - col("mean_profile")[month], 2) for month in MONTHS)
    )
    # Safe to broadcast: there are at most ``num_clusters`` centroids.
    members = assignments.join(broadcast(centroids), "cluster_id")
    return Clustering(
        members.select("sku_id", "profile", "cluster_id", distance.alias("distance")),
        centroids,
    )
