"""Test the fitted models for accuracy on held-out days and for data leakage from after the cutoff."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedgauge.models.churn import predict_churn
from feedgauge.models.clusters import ENGAGEMENT_FEATURES, cluster_users_by_engagement
from feedgauge.models.forecast import forecast_views
from feedgauge.models.incident_scores import predict_incidents
from feedgauge.models.like_chance import predict_likes
from feedgauge.models.logistic import fit_probability
from feedgauge.plans import predictions
from feedgauge.plans.common_sql import LOGS_UNION, BUCKET, HISTORY_GRID, bucket_metrics
from feedgauge.plans.dates import (
    DETECTOR_CUTOFF,
    HISTORY_END,
    HISTORY_START,
    PREDICTION_CUTOFF,
)
from feedgauge.sources.schemas import FEED, MESSAGES
from feedgauge.sources.tables import Warehouse
from tests.tables import assert_same_rows, at, make_df, run_sql, get_sample_dir

INCIDENT_LABELS = f"""
    SELECT ts, EXISTS (FROM incident_labels WHERE started_at < ts + INTERVAL 15 MINUTE AND ended_at > ts)
    FROM {HISTORY_GRID} WHERE ts >= '2025-03-24'"""
CHURN_LABELS = """
    SELECT user_id, max(time) < '2025-03-31' FROM feed_actions
    WHERE user_id IS NOT NULL AND time >= '2025-03-17' AND time < '2025-04-07'
    GROUP BY 1 HAVING min(time) < '2025-03-31'"""
LIKE_LABELS = """
    SELECT user_id, post_id, time::DATE, bool_or(action = 'like') FROM feed_actions
    WHERE user_id IS NOT NULL AND post_id IS NOT NULL AND time >= '2025-03-31'
    GROUP BY ALL HAVING bool_or(action = 'view')"""

SCORERS = [
    (predictions.incident_classifier, INCIDENT_LABELS, 0.8),
    (predictions.user_churn_scores, CHURN_LABELS, 0.8),
    (predictions.expected_ctr_model, LIKE_LABELS, 0.62),
]
parametrize_scorers = pytest.mark.parametrize(
    "scorer", SCORERS, ids=lambda scorer: scorer[0].__name__
)


@pytest.fixture(scope="module")
def data(spark):
    return Warehouse(spark, get_sample_dir("sf0.01"))


def compute_validated_scores(
    spark, data_dir, plan, labels_sql
) -> tuple[pd.Series, pd.Series]:
    result = plan(spark, data_dir).toArrow()
    assert_same_rows(result.drop_columns("score"), run_sql(data_dir, labels_sql))
    labels, scores = (column.to_pandas() for column in result.columns[-2:])
    assert scores.between(0, 1).all()
    return labels, scores


@parametrize_scorers
def test_holdout_scores_meet_min_auc_and_are_calibrated(spark, scorer):
    plan, labels_sql, min_auc = scorer
    labels, scores = compute_validated_scores(
        spark, get_sample_dir("sf0.1"), plan, labels_sql
    )
    roc_auc = (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()
    assert roc_auc >= min_auc
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.03)


@parametrize_scorers
def test_all_edge_case_rows_are_scored(spark, awkward_folder, scorer):
    compute_validated_scores(spark, awkward_folder, *scorer[:2])


def test_incident_scores_ignore_future_rows_and_labels(data):
    midpoint = at("2025-03-30 12:00")
    period = (HISTORY_START, DETECTOR_CUTOFF, HISTORY_END)
    truncated_logs = (
        log.where(f"time < '{midpoint}'") for log in (data.feed, data.messages)
    )
    truncated_scores = predict_incidents(
        *truncated_logs,
        data.incidents.where(f"started_at < '{DETECTOR_CUTOFF}'"),
        *period,
    )
    full_scores = predict_incidents(data.feed, data.messages, data.incidents, *period)
    assert_same_rows(
        *(
            scores.where(f"ts < '{midpoint}'").select("ts", "score")
            for scores in (truncated_scores, full_scores)
        )
    )


def test_churn_scores_ignore_rows_after_cutoff(data):
    feeds = (data.feed, data.feed.where(f"time < '{PREDICTION_CUTOFF}'"))
    assert_same_rows(
        *(
            predict_churn(feed, data.users, PREDICTION_CUTOFF).drop("churned")
            for feed in feeds
        )
    )


def test_like_scores_ignore_likes_after_cutoff(data):
    feeds = (
        data.feed,
        data.feed.where(f"time < '{PREDICTION_CUTOFF}' OR action <> 'like'"),
    )
    assert_same_rows(
        *(
            predict_likes(feed, data.users, PREDICTION_CUTOFF).drop("liked")
            for feed in feeds
        )
    )


def test_forecast_ignores_rows_after_cutoff(data):
    feeds = (data.feed, data.feed.where(f"time < '{PREDICTION_CUTOFF}'"))
    period = (HISTORY_START, PREDICTION_CUTOFF, HISTORY_END)
    assert_same_rows(*(forecast_views(feed, *period).drop("views") for feed in feeds))


def test_single_class_fit_returns_smoothed_base_rate(spark):
    training_df = spark.range(8).withColumn("label", F.lit(False))
    assert (
        training_df.select(fit_probability(training_df, ["id"], "label")).first()[0]
        == 0.1
    )


@pytest.mark.parametrize(
    ("scale", "most_error"), [("sf0.01", 0.95), ("sf0.1", 0.8), (None, np.inf)]
)
def test_forecast_beats_country_mean_baseline(spark, awkward_folder, scale, most_error):
    data_dir = get_sample_dir(scale) if scale else awkward_folder
    actuals_sql = f"""
        WITH seen AS (SELECT country, {BUCKET} AS ts, 1 AS one FROM feed_actions WHERE action = 'view'),
        means AS (
            SELECT country, count(*) / (28 * 96) AS mean FROM seen
            WHERE country IS NOT NULL AND ts >= '2025-03-03' AND ts < '2025-03-31' GROUP BY 1)
        SELECT country, ts, count(one) AS views, mean
        FROM (FROM means, {HISTORY_GRID} WHERE ts >= '2025-03-31') LEFT JOIN seen USING (country, ts) GROUP BY ALL"""
    result = predictions.intraday_views_forecast(spark, data_dir).toArrow()
    expected = run_sql(data_dir, actuals_sql)
    assert_same_rows(result.drop_columns("forecast"), expected.drop_columns("mean"))
    predicted = result.to_pandas()
    baseline = expected.to_pandas()
    assert np.isfinite(predicted.forecast).all() and (predicted.forecast >= 0).all()
    assert (predicted.views - predicted.forecast).abs().sum() < most_error * (
        baseline.views - baseline["mean"]
    ).abs().sum()


@pytest.mark.parametrize("scale", ["sf0.01", None])
def test_mahalanobis_distances_match_numpy(spark, awkward_folder, scale):
    data_dir = get_sample_dir(scale) if scale else awkward_folder
    buckets = run_sql(
        data_dir, f"SELECT ts, dau, views, likes, sent FROM {bucket_metrics()}"
    ).to_pandas()
    features = np.log1p(buckets.set_index("ts"))
    training = features[
        (features.index >= HISTORY_START) & (features.index < DETECTOR_CUTOFF)
    ]
    deviations = features[features.index >= DETECTOR_CUTOFF] - training.mean()
    sq_distances = (
        deviations * np.linalg.solve(training.cov() + 1e-6 * np.eye(4), deviations.T).T
    ).sum(axis=1)
    expected = [
        (ts.to_pydatetime(), sq_distance**0.5, sq_distance > 25)
        for ts, sq_distance in sq_distances.items()
    ]
    assert_same_rows(predictions.joint_metric_anomalies(spark, data_dir), expected)


def test_mahalanobis_distances_are_null_without_training_buckets(spark, awkward_folder):
    result = predictions.joint_metric_anomalies(
        spark, awkward_folder, start=DETECTOR_CUTOFF
    )
    assert_same_rows(result.select("distance", "is_alert").distinct(), [(None, False)])


def test_clusters_explain_most_of_the_variance(spark, data):
    counts_sql = f"""
        SELECT user_id,
            (SELECT count(*) FROM feed_actions f WHERE f.user_id = e.user_id AND action = 'view' AND time NOTNULL),
            (SELECT count(*) FROM feed_actions f WHERE f.user_id = e.user_id AND action = 'like' AND time NOTNULL),
            count(*) FILTER (log_name = 'message'), count(DISTINCT time::DATE)
        FROM {LOGS_UNION} e WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY 1"""
    result = predictions.user_engagement_clusters(spark, data.folder).toArrow()
    assert_same_rows(result.drop_columns("cluster"), run_sql(data.folder, counts_sql))

    users = result.to_pandas()
    features = np.log1p(users[list(ENGAGEMENT_FEATURES)])
    within_cluster_sse = (
        ((features - features.groupby(users.cluster).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse <= 0.3 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    assert users.groupby(list(ENGAGEMENT_FEATURES)).cluster.nunique().max() == 1
    assert features.sum(axis=1).groupby(
        users.cluster
    ).mean().sort_values().index.tolist() == [0, 1, 2, 3, 4]


def test_clustering_handles_fewer_distinct_feature_vectors_than_clusters(spark):
    rows = [
        {"user_id": user_id, "action": "view", "time": HISTORY_START}
        for user_id in (1, 2, *[3] * 50, None)
    ]
    clusters = cluster_users_by_engagement(
        make_df(spark, FEED, rows), make_df(spark, MESSAGES, [])
    )
    assert_same_rows(clusters.select("user_id", "cluster"), [(1, 0), (2, 0), (3, 1)])
