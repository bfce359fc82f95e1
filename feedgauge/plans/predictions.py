"""Predictions and other outputs of the fitted models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedgauge.models.churn import predict_churn
from feedgauge.models.clusters import cluster_users_by_engagement
from feedgauge.models.decomposition import decompose_metrics
from feedgauge.models.forecast import forecast_views
from feedgauge.models.impact import estimate_incident_impact
from feedgauge.models.incident_scores import predict_incidents
from feedgauge.models.joint_anomalies import detect_joint_anomalies
from feedgauge.models.like_chance import predict_likes
from feedgauge.plans.dates import (
    DETECTOR_CUTOFF,
    HISTORY_END,
    HISTORY_START,
    PREDICTION_CUTOFF,
)
from feedgauge.sources.tables import Warehouse


def incident_classifier(
    spark: SparkSession,
    data_dir: str,
    start: datetime = HISTORY_START,
    cutoff: datetime = DETECTOR_CUTOFF,
    end: datetime = HISTORY_END,
) -> DataFrame:
    """Train on buckets before the cutoff and predict the incident probability of each later bucket."""
    warehouse = Warehouse(spark, data_dir)
    return predict_incidents(
        warehouse.feed, warehouse.messages, warehouse.incidents, start, cutoff, end
    )


def joint_metric_anomalies(
    spark: SparkSession,
    data_dir: str,
    start: datetime = HISTORY_START,
    cutoff: datetime = DETECTOR_CUTOFF,
) -> DataFrame:
    """Compute a multivariate anomaly score for each bucket from its users, views, likes and messages."""
    warehouse = Warehouse(spark, data_dir)
    return detect_joint_anomalies(warehouse.feed, warehouse.messages, start, cutoff)


def intraday_views_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = HISTORY_START,
    cutoff: datetime = PREDICTION_CUTOFF,
    end: datetime = HISTORY_END,
) -> DataFrame:
    """Return forecast and actual views per country and 15-minute bucket after the cutoff."""
    return forecast_views(Warehouse(spark, data_dir).feed, start, cutoff, end)


def user_churn_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = PREDICTION_CUTOFF
) -> DataFrame:
    """Predict each recently active feed user's probability of being inactive in the week after the cutoff."""
    warehouse = Warehouse(spark, data_dir)
    return predict_churn(warehouse.feed, warehouse.users, cutoff)


def expected_ctr_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = PREDICTION_CUTOFF
) -> DataFrame:
    """Predict the like probability for each post viewed after the cutoff."""
    warehouse = Warehouse(spark, data_dir)
    return predict_likes(warehouse.feed, warehouse.users, cutoff)


def user_engagement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users to five clusters based on feed and messenger engagement."""
    warehouse = Warehouse(spark, data_dir)
    return cluster_users_by_engagement(warehouse.feed, warehouse.messages)


def seasonal_trend_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each country's metrics into trend, daily and weekly seasonality, and a residual for alerting."""
    warehouse = Warehouse(spark, data_dir)
    return decompose_metrics(warehouse.feed, warehouse.messages)


def incident_impact_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each labelled incident's impact on users, views, likes and messages, with uncertainty bounds."""
    warehouse = Warehouse(spark, data_dir)
    return estimate_incident_impact(
        warehouse.feed, warehouse.messages, warehouse.incidents
    )
