"""Cluster postings into job families with k-means over description embeddings."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.evaluation import once
from hireloom.functions.text import digest
from hireloom.functions.vectors import distance, inverse_norm
from hireloom.operators.encoders import TextEncoder
from hireloom.operators.joins import skew_aware_join
from hireloom.runtime import materialize_with_count

_POSTINGS_PER_TASK = 200_000
_MIN_TASKS = 8
# Centroids that move less than this have converged: almost no unit vector is reassigned after that.
_CONVERGENCE_TOLERANCE = 2e-3


def cluster_descriptions(
    postings_df: DataFrame, encoder: TextEncoder, num_clusters: int = 16, seed: int = 0
) -> DataFrame:
    """Return each posting's ``cluster`` and its ``distance`` from the centroid of that cluster's unit vectors.

    Each distinct description is encoded once and weighted by its posting count. A zero embedding
    cannot be normalized, so its postings get a null cluster and distance.
    """
    points_df, num_points = materialize_with_count(
        _embed_distinct_descriptions(postings_df, encoder)
    )
    if not num_points:
        return postings_df.selectExpr(
            "id", "int(NULL) AS cluster", "double(NULL) AS distance"
        )

    k_means = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=100,
        tol=_CONVERGENCE_TOLERANCE,
        weightCol="count",
        predictionCol="cluster",
    )
    assignments_df = k_means.fit(points_df).transform(points_df)
    weighted_mean = Summarizer.mean(F.col("features"), F.col("count").cast("double"))
    centroids_df = assignments_df.groupBy("cluster").agg(
        vector_to_array(weighted_mean).alias("mean")
    )
    distances_df = (
        assignments_df.join(F.broadcast(centroids_df), "cluster")
        .withColumn("point", vector_to_array("features"))
        .select("text_key", "cluster", distance("point", "mean").alias("distance"))
    )
    posting_keys_df = postings_df.select("id", digest("description").alias("text_key"))
    return skew_aware_join(posting_keys_df, distances_df, ["text_key"], "left").select(
        "id", "cluster", "distance"
    )


def _embed_distinct_descriptions(
    postings_df: DataFrame, encoder: TextEncoder
) -> DataFrame:
    """Return the unit vector and posting ``count`` of each distinct description.

    Partitioning and row order depend only on the data, because seeded k-means initialization is sensitive to both.
    """
    num_partitions = max(
        math.ceil(postings_df.count() / _POSTINGS_PER_TASK), _MIN_TASKS
    )
    descriptions_df = (
        postings_df.groupBy("description")
        .count()
        .withColumn("text_key", digest("description"))
    )
    return (
        encoder.embed(descriptions_df, {"raw": "description"})
        .select("text_key", "count", "raw")
        .repartition(num_partitions, "text_key")
        .sortWithinPartitions("text_key")
        .select("*", once(inverse_norm("raw")).alias("scale"))
        .filter("scale > 0")
        .select(
            "text_key",
            "count",
            array_to_vector(F.expr("transform(raw, x -> x * scale)")).alias("features"),
        )
    )
