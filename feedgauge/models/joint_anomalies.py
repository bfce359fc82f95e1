"""Detect multivariate anomalies: buckets whose metrics are jointly unusual even if each looks normal on its own."""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.operators.intraday import compute_bucket_metrics
from feedgauge.operators.periods import filter_time_range
from feedgauge.workspace import checkpoint_dataframe

JOINT_METRICS = ("dau", "views", "likes", "sent")

# Added to the covariance diagonal so that the matrix stays invertible when a metric is constant in training.
RIDGE = 1e-6


def detect_joint_anomalies(
    feed: DataFrame,
    messages: DataFrame,
    start: datetime,
    cutoff: datetime,
    threshold: float = 5.0,
) -> DataFrame:
    """Return ``ts, distance, is_alert`` for every bucket with feed rows at or after ``cutoff``.

    ``distance`` is the Mahalanobis distance of the bucket's log counts from those of the training buckets in
    ``[start, cutoff)``. It is null if there are fewer than two training buckets.
    """
    buckets = compute_bucket_metrics(
        filter_time_range(feed, start, None), filter_time_range(messages, start, None)
    )
    buckets = checkpoint_dataframe(
        buckets.select("ts", *(F.log1p(name).alias(name) for name in JOINT_METRICS))
    )
    distance = _fit_mahalanobis_distance(filter_time_range(buckets, None, cutoff, "ts"))
    scored_buckets = filter_time_range(buckets, cutoff, None, "ts").select(
        "ts", distance.alias("distance")
    )
    return scored_buckets.withColumn(
        "is_alert", F.coalesce(F.col("distance") > threshold, F.lit(False))
    )


def _fit_mahalanobis_distance(training: DataFrame) -> Column:
    means_expr = F.array(*(F.avg(name) for name in JOINT_METRICS))
    covariance_expr = F.array(
        *(
            F.covar_samp(left, right)
            for left in JOINT_METRICS
            for right in JOINT_METRICS
        )
    )
    row_count, means, covariance = training.agg(
        F.count("*"), means_expr, covariance_expr
    ).first()
    if row_count < 2:
        return F.lit(None).cast("double")

    dim = len(JOINT_METRICS)
    whitening = np.linalg.inv(
        np.linalg.cholesky(np.reshape(covariance, (dim, dim)) + RIDGE * np.eye(dim))
    )
    centred = [F.col(name) - mean for name, mean in zip(JOINT_METRICS, means)]
    whitened = (
        sum(value * weight for value, weight in zip(centred, row))
        for row in whitening.tolist()
    )
    return F.sqrt(sum(component**2 for component in whitened))
