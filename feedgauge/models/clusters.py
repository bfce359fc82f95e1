"""Cluster users by their feed and messenger engagement."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.operators.activity import has_user, sum_columns
from feedgauge.operators.audience import aggregate_user_days
from feedgauge.workspace import checkpoint_dataframe

ENGAGEMENT_FEATURES = ("views", "likes", "messages", "active_days")


def compute_user_engagement(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return ``user_id`` and the four :data:`ENGAGEMENT_FEATURES` counts, aggregated over both logs."""
    return (
        aggregate_user_days(feed, messages)
        .where(has_user())
        .groupBy("user_id")
        .agg(
            *sum_columns("views", "likes"),
            F.sum("message_rows").alias("messages"),
            F.count("*").alias("active_days")
        )
    )


def cluster_users_by_engagement(
    feed: DataFrame, messages: DataFrame, k: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each user's engagement counts and k-means ``cluster``, numbered from least to most active.

    The model is fitted on log counts, with users that have identical counts collapsed into one weighted point.
    The lowest-cost fit of ``num_runs`` random initialisations is used.
    """
    engagement = checkpoint_dataframe(compute_user_engagement(feed, messages))
    log_features = [F.log1p(name) for name in ENGAGEMENT_FEATURES]
    profiles = checkpoint_dataframe(
        engagement.groupBy(F.array(log_features).alias("profile")).count()
    )
    distances = [
        F.struct(
            sum(
                (value - mean) ** 2 for value, mean in zip(log_features, centroid)
            ).alias("distance"),
            F.lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centroid in enumerate(
            sorted(_fit_centroids(profiles, k, num_runs), key=sum)
        )
    ]
    nearest_cluster = (
        F.array_min(F.array(distances))["cluster"] if distances else F.lit(0)
    )
    return engagement.withColumn("cluster", nearest_cluster)


def _fit_centroids(profiles: DataFrame, k: int, num_runs: int) -> list[list[float]]:
    first_rows = profiles.take(k + 1)
    if len(first_rows) <= k:
        return [row.profile for row in first_rows]
    points = profiles.select(array_to_vector("profile").alias("features"), "count")
    kmeans = KMeans(k=k, weightCol="count", initMode="random", tol=0.01)
    models = (kmeans.setSeed(seed).fit(points) for seed in range(num_runs))
    return [
        centroid.tolist()
        for centroid in min(
            models, key=lambda m: m.summary.trainingCost
        ).clusterCenters()
    ]
