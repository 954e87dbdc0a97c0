"""Cluster reviews into themes using k-means on TF-IDF vectors."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    greatest,
    lit,
    sqrt,
    zip_with,
)

from platewise.functions.arrays import nested_literal, total
from platewise.operators.features import unpack_sparse_vector
from platewise.operators.labelling import SEED
from platewise.placement import map_concurrently, coalesce_for_iteration, materialize

log = logging.getLogger(__name__)

MAX_ITERATIONS = 100
TOLERANCE = 1e-3
RESTARTS = 4


def assign_themes(
    vectors: DataFrame,
    num_themes: int = 8,
    seed: int = SEED,
    restarts: int = RESTARTS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return the reviews with a non-zero vector, adding their `theme` and their `distance` from its centroid.

    Themes are numbered from 1 by descending size, with ties broken by lowest review id. A centroid is the mean of its
    members. The best of `restarts` runs is kept, and a warning is logged if that run reached `max_iterations`.
    """
    indices, values = unpack_sparse_vector(col("features"))
    nonzero_vectors = materialize(
        vectors.where(F.size(indices) > 0).select("review_id", "features")
    )
    # Deduplicate vectors into weighted points, so that duplicates cannot take up all the initial centroids.
    points = materialize(nonzero_vectors.groupBy("features").count())
    num_points = points.count()
    if num_points < 2:
        return nonzero_vectors.withColumns({"theme": lit(1), "distance": lit(0.0)})

    seeds = range(seed, seed + restarts)
    model = _fit_best_kmeans(
        coalesce_for_iteration(points, num_points),
        min(num_themes, num_points),
        seeds,
        max_iterations,
    )
    if model.summary.numIter >= max_iterations:
        log.warning("the themes had not settled after %d iterations", max_iterations)
    clustered = model.transform(nonzero_vectors)
    clusters = clustered.groupBy("cluster").agg(
        count("*").alias("size"),
        F.min("review_id").alias("first"),
        Summarizer.mean(col("features")).alias("centre"),
    )
    ranked = sorted(
        clusters.collect(), key=lambda cluster: (-cluster.size, cluster.first)
    )

    theme = array_position(
        lit([cluster.cluster for cluster in ranked]), col("cluster")
    ).cast("int")
    centroids = [
        dict(at=cluster.centre.toArray().tolist(), square=cluster.centre.norm(2) ** 2)
        for cluster in ranked
    ]
    centroid = nested_literal(
        centroids, "array<struct<at:array<double>,square:double>>"
    )[col("theme") - 1]
    sq_distance = centroid["square"] + total(
        zip_with(indices, values, lambda i, x: x * (x - 2 * centroid["at"][i]))
    )
    return clustered.withColumn("theme", theme).withColumn(
        "distance", sqrt(greatest(sq_distance, lit(0.0)))
    )


def _fit_best_kmeans(
    points: DataFrame, k: int, seeds: range, max_iterations: int
) -> KMeansModel:
    """Fit one model per seed and return the one with the most non-empty clusters, then the lowest training cost."""

    def fit_with_seed(seed: int) -> tuple:
        params = dict(
            k=k, seed=seed, initSteps=3, maxIter=max_iterations, tol=TOLERANCE
        )
        model = KMeans(weightCol="count", predictionCol="cluster", **params).fit(points)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return (-num_nonempty, model.summary.trainingCost), model

    return min(
        map_concurrently(points.sparkSession, fit_with_seed, seeds),
        key=lambda result: result[0],
    )[1]
