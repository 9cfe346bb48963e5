"""Weighted k-means on distinct feature vectors."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, posexplode, row_number

from kerbside.session import run_concurrently
from kerbside.sources.scratch import checkpoint, materialise_with_size

_NUM_RESTARTS = 4


def weighted_kmeans(profiles: DataFrame, k: int) -> DataFrame:
    """Cluster distinct ``features`` arrays, each with a ``weight``, into ``k`` segments.

    Adds ``segment``, its total weight as ``segment_size``, its centroid as ``mean`` and the row's
    ``distance_to_mean``. K-means only finds a local optimum, so the best of several restarts is kept.
    """
    sized_profiles = materialise_with_size(profiles)
    profiles = sized_profiles.frame.withColumn("vector", array_to_vector("features"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=k,
            featuresCol="vector",
            weightCol="weight",
            seed=seed,
            maxIter=100,
            tol=1e-9,
        ).fit(profiles)

    if sized_profiles.rows > k:
        models = run_concurrently(
            profiles.sparkSession,
            *(partial(fit, seed) for seed in range(_NUM_RESTARTS)),
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        assignments = checkpoint(
            best_model.setPredictionCol("segment").transform(profiles)
        )
    else:
        assignments = profiles.withColumn(
            "segment", row_number().over(Window.orderBy("features")) - 1
        )

    centroids = (
        assignments.select(
            "segment", "weight", posexplode("features").alias("axis", "value")
        )
        .groupBy("segment", "axis")
        .agg(
            F.sum("weight").alias("segment_size"),
            expr("sum(weight * value) / sum(weight) AS value"),
        )
        .groupBy("segment", "segment_size")
        .agg(expr("sort_array(collect_list(struct(axis, value))).value AS mean"))
    )
    squared_diffs = "zip_with(features, mean, (own, middle) -> pow(own - middle, 2))"
    distance = expr(
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )
    # Safe to broadcast: there are at most k centroids.
    return assignments.join(broadcast(checkpoint(centroids)), "segment").withColumn(
        "distance_to_mean", distance
    )
