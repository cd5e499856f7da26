"""Cluster users by activity profile."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardry.storage import materialize


def build_activity_profiles(
    actions_df: DataFrame, action_types: Sequence[str], min_actions: int
) -> DataFrame:
    """Build a ``profile`` of action type proportions for each user with at least ``min_actions``."""
    total = F.count("*")
    proportions = F.array(
        *[
            F.count_if(F.col("kind") == action_type) / total
            for action_type in action_types
        ]
    )
    profiles_df = actions_df.groupBy("identity_key").agg(
        total.alias("actions"), proportions.alias("profile")
    )
    return profiles_df.filter(F.col("actions") >= min_actions)


def cluster_profiles(profiles_df: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Add a k-means ``cluster`` and the Euclidean ``distance`` from each profile to its centroid."""
    profiles_df = materialize(profiles_df.sortWithinPartitions("identity_key"))
    distinct_profiles = profiles_df.select("profile").distinct().take(2)
    if len(distinct_profiles) < 2:
        return profiles_df.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})

    features_df = profiles_df.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=num_clusters, seed=seed, predictionCol="cluster").fit(features_df)
    clustered_df = model.transform(features_df).drop("features")
    # Recompute the centroids, as the fitted ones only converge to within a tolerance of the means.
    centroid = F.array(
        *[F.avg(F.col("profile")[i]) for i in range(len(distinct_profiles[0].profile))]
    )
    centroids_df = clustered_df.groupBy("cluster").agg(centroid.alias("mean"))
    squared_diffs = F.zip_with(
        "profile", "mean", lambda value, mean: F.pow(value - mean, 2)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # `centroids_df` has one row per cluster, so it is safe to broadcast.
    return clustered_df.join(F.broadcast(centroids_df), "cluster").select(
        *profiles_df.columns, "cluster", distance.alias("distance")
    )
