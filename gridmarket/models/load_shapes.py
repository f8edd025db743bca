"""K-means clustering of daily load shapes across all regions and days."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmarket.functions.clock import STEPS_PER_DAY, STEPS_PER_HOUR, market_day
from gridmarket.functions.columns import collect_sorted_list
from gridmarket.functions.numeric import is_finite, int_div
from gridmarket.operators.readings import REGION_KEYS
from gridmarket.sources.folders import materialize

_HOURS_PER_DAY = 24
_MAX_ITERATIONS = 300
# Shapes closer than this differ only by floating-point noise.
_MIN_DISTANCE = 1e-9

Centroids = Sequence[Sequence[float]]


def compute_daily_shapes(demand: DataFrame) -> DataFrame:
    """Normalize hourly means by their daily mean, per region and day with readings in all 24 hours and a positive mean."""
    hour = int_div((F.col("step") - 1) % STEPS_PER_DAY, STEPS_PER_HOUR).alias("hour")
    return (
        demand.groupBy(
            *REGION_KEYS, market_day("settlementdate").alias("market_day"), hour
        )
        .agg(F.avg("reading").alias("mean"))
        .groupBy(*REGION_KEYS, "market_day")
        .agg(
            F.avg("mean").alias("day_mean"),
            collect_sorted_list("mean", "hour").alias("shape"),
        )
        .filter(
            (F.size("shape") == _HOURS_PER_DAY)
            & (F.col("day_mean") > 0)
            & is_finite("day_mean")
        )
        .withColumn(
            "shape", F.transform("shape", lambda mean: mean / F.col("day_mean"))
        )
    )


def cluster_shapes(
    demand: DataFrame, k: int = 6, tolerance: float = 0.004, seed: int = 7
) -> DataFrame:
    """Assign each day a ``cluster_id`` and compute its ``distance`` from that cluster's mean shape.

    No other cluster's mean is closer by more than twice ``tolerance``. All ``k`` clusters are non-empty if there are at
    least ``k`` distinct shapes.
    """
    shapes = materialize(compute_daily_shapes(demand), "load-shapes")
    centroids = [[1.0] * _HOURS_PER_DAY]
    if not shapes.isEmpty():
        vectors = shapes.select(array_to_vector("shape").alias("features"))
        centroids = [
            centroid.tolist()
            for centroid in KMeans(k=k, tol=tolerance / 2, seed=seed)
            .fit(vectors)
            .clusterCenters()
        ]
    centroids, means = _refine_centroids(shapes, centroids, k, tolerance)
    assigned = shapes.withColumn(
        "cluster_id", _nearest_centroid(centroids)["cluster_id"]
    )
    distance = _euclidean_distance(_centroids_to_array(means)[F.col("cluster_id")])
    return assigned.select(
        *REGION_KEYS, "market_day", "day_mean", "cluster_id", distance.alias("distance")
    )


def _refine_centroids(
    shapes: DataFrame, centroids: Centroids, k: int, tolerance: float
) -> tuple[Centroids, Centroids]:
    """Continue Lloyd's algorithm until the centroids are within ``tolerance`` of the cluster means, and return both.

    Spark ML may stop early or return fewer than ``k`` clusters. A missing cluster is seeded with the shape farthest
    from its centroid.
    """
    for _ in range(_MAX_ITERATIONS):
        clusters = (
            shapes.select("shape", F.inline(F.array(_nearest_centroid(centroids))))
            .groupBy("cluster_id")
            .agg(
                F.array(
                    *(F.avg(F.col("shape")[hour]) for hour in range(_HOURS_PER_DAY))
                ).alias("mean"),
                F.max(F.struct("distance", "shape")).alias("outermost"),
            )
            .collect()
        )
        means = [cluster.mean for cluster in sorted(clusters)]
        farthest = max((cluster.outermost for cluster in clusters), default=None)
        if farthest is None:
            return centroids, centroids
        if len(means) < k and farthest.distance > _MIN_DISTANCE:
            centroids = [*means, farthest.shape]
        elif (
            len(means) == len(centroids)
            and max(map(math.dist, means, centroids)) <= tolerance
        ):
            return centroids, means
        else:
            centroids = means
    raise RuntimeError(
        f"The clusters did not settle within {_MAX_ITERATIONS} iterations"
    )


def _centroids_to_array(centroids: Centroids) -> Column:
    return F.lit([list(centroid) for centroid in centroids])


def _euclidean_distance(centroid: Column) -> Column:
    squared_diffs = F.zip_with("shape", centroid, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _nearest_centroid(centroids: Centroids) -> Column:
    def build_candidate(centroid: Column, index: Column) -> Column:
        return F.struct(
            _euclidean_distance(centroid).alias("distance"), index.alias("cluster_id")
        )

    return F.array_min(F.transform(_centroids_to_array(centroids), build_candidate))
