"""Cluster customers by the mix of products that they request."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.functions.measures import deterministic_sum
from touchmark.plans.mart import Mart, Source
from touchmark.scratch import pin


def customer_segments(
    spark: SparkSession, source: Source, segments: int = 5
) -> DataFrame:
    """Return each customer's k-means ``segment`` and the ``distance`` from their profile to its centroid.

    A profile holds each product's share of the customer's requests. Most customers have one of a few
    profiles, so k-means iterates over the distinct profiles, weighted by customer count, until convergence.
    """
    mart = Mart.of(spark, source)
    shares = [
        F.avg((F.col("crm_prod_nm") == name).cast("int"))
        for name in mart.settings.product_names
    ]
    customers = pin(
        mart.current_requests.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(F.count("*").alias("request_cnt"), F.array(*shares).alias("profile"))
    )
    profiles = pin(customers.groupBy("profile").count())
    centroids = _init_centroids(profiles, segments) or [[0.0] * len(shares)]
    # The sum of squared distances decreases until convergence, so the centroids eventually repeat a state.
    visited = []
    while centroids not in visited:
        visited.append(centroids)
        centroids = _update_centroids(profiles, centroids)
    return _assign_segments(customers, centroids).select(
        "customer_id", "request_cnt", "segment", "distance"
    )


def _assign_segments(df: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add the index of the nearest centroid as ``segment``, and the ``distance`` to it."""

    def squared_distance(centroid: Column) -> Column:
        return F.aggregate(
            F.zip_with("profile", centroid, lambda a, b: a - b),
            F.lit(0.0),
            lambda acc, diff: acc + diff * diff,
        )

    centroid_array = F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")
    candidates = F.transform(
        centroid_array,
        lambda centroid, index: F.struct(
            squared_distance(centroid).alias("gap"), index.alias("no")
        ),
    )
    nearest = df.withColumn("nearest", F.array_min(candidates))
    return nearest.withColumns(
        {"segment": F.col("nearest.no"), "distance": F.sqrt("nearest.gap")}
    )


def _update_centroids(
    profiles: DataFrame, centroids: list[list[float]]
) -> list[list[float]]:
    """Recompute each centroid as the mean of its segment. Reseed empty segments with the farthest profiles."""
    assigned = _assign_segments(profiles, centroids)
    totals = (
        deterministic_sum(F.col("profile")[dim] * F.col("count"))
        for dim in range(len(centroids[0]))
    )
    mean = F.array(*(total / F.sum("count") for total in totals))
    means = dict(assigned.groupBy("segment").agg(mean).collect())
    empty_segments = [
        segment for segment in range(len(centroids)) if segment not in means
    ]
    if empty_segments:
        outliers = assigned.orderBy(F.desc("distance"), "profile").take(
            len(empty_segments)
        )
        means.update(zip(empty_segments, (row["profile"] for row in outliers)))
    return [means.get(segment, centroid) for segment, centroid in enumerate(centroids)]


def _init_centroids(profiles: DataFrame, segments: int) -> list[list[float]]:
    """Seed with the most common profile, then greedily add the one with the largest weighted squared distance."""
    centroids = [
        row["profile"] for row in profiles.orderBy(F.desc("count"), "profile").take(1)
    ]
    while 0 < len(centroids) < segments:
        remaining = _assign_segments(profiles, centroids).filter("distance > 0")
        farthest = remaining.orderBy(
            F.expr("-count * distance * distance"), "profile"
        ).first()
        if farthest is None:
            break
        centroids.append(farthest["profile"])
    return centroids
