"""Every plan with an exact result agrees with its plain SQL, on the sample tables and on awkward ones."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedgauge.plans import (
    alerts,
    alerts_sql,
    all_plans,
    daily,
    daily_sql,
    deliveries,
    deliveries_sql,
    engagement,
    engagement_sql,
    logs,
    logs_sql,
    network,
    network_sql,
    nodes,
    nodes_sql,
    reports,
    reports_sql,
)
from tests.tables import assert_matches_sql, get_sample_dir

REFERENCE_SQL = {
    reports.feed_daily_report: reports_sql.YESTERDAYS_CHANGES,
    reports.app_daily_report: reports_sql.LATEST_APP_METRICS,
    reports.scheduled_digest_outbox: reports_sql.FINAL_DIGESTS,
    reports.digest_notifications: reports_sql.DIGEST_CHART_POINTS,
    reports.feed_trend_series: reports_sql.FEED_CHART,
    reports.app_trend_series: reports_sql.APP_CHART,
    reports.refresh_intraday_table: reports_sql.REFRESHED_INTRADAY_TABLE,
    reports.refresh_daily_table: reports_sql.REFRESHED_DAILY_TABLE,
    daily.feed_kpis_daily: daily_sql.DAILY_FEED_KPIS,
    daily.day_over_day_original: daily_sql.ORIGINAL_CHANGE_LABELS,
    daily.day_over_day_symmetric: daily_sql.SYMMETRIC_CHANGE_LABELS,
    daily.ctr_change_breakdown: daily_sql.CTR_EFFECTS,
    daily.ctr_change_significance: daily_sql.CTR_SIGNIFICANCE,
    daily.audience_overlap_daily: daily_sql.AUDIENCE_OVERLAP,
    daily.audience_as_of_day: daily_sql.AUDIENCE_BY_ADOPTION,
    daily.service_ratios_daily: daily_sql.SERVICE_RATIOS,
    daily.events_per_user_daily: daily_sql.EVENTS_PER_USER,
    daily.report_restatements: daily_sql.RESTATEMENTS,
    daily.feed_kpi_cube: daily_sql.KPI_CUBE,
    alerts.intraday_alert_run: alerts_sql.LATEST_BUCKET_VERDICTS,
    alerts.alert_context_series: alerts_sql.ALERT_CHARTS,
    alerts.scheduled_alert_outbox: alerts_sql.ALERTS_OF_ALL_ATTEMPTS,
    alerts.scheduled_alert_charts: alerts_sql.CHARTS_OF_ALL_ALERTS,
    alerts.outage_alert_outbox: alerts_sql.GAP_FILLED_ALERTS_OF_ALL_ATTEMPTS,
    deliveries.outbox_delivery_backlog: deliveries_sql.UNDELIVERED_NOTIFICATIONS,
    deliveries.schedule_delivery_audit: deliveries_sql.DUE_RUN_OUTCOMES,
    alerts.alert_revisions: alerts_sql.ALERT_REVISIONS,
    alerts.intraday_metrics: alerts_sql.BUCKET_METRICS,
    alerts.intraday_senders: alerts_sql.BUCKET_SENDERS,
    alerts.intraday_pace: alerts_sql.RUNNING_PACE,
    alerts.bucket_deviation: alerts_sql.BUCKET_DEVIATIONS,
    alerts.anomaly_replay: alerts_sql.BUCKET_VERDICTS,
    alerts.seasonal_band_anomalies: alerts_sql.SEASONAL_VERDICTS,
    alerts.gap_filled_anomalies: alerts_sql.GAP_FILLED_VERDICTS,
    alerts.sliced_anomaly_replay: alerts_sql.SLICE_ALERTS,
    alerts.alert_slice_contributions: alerts_sql.SLICE_CONTRIBUTIONS,
    alerts.alert_account_contributions: alerts_sql.ACCOUNT_CONTRIBUTIONS,
    alerts.detector_tuning: alerts_sql.DETECTOR_BACKTEST,
    alerts.incident_detection_delays: alerts_sql.DETECTION_DELAYS,
    nodes.series_iqr_bands: nodes_sql.CENTRED_BANDS,
    nodes.series_latest_verdicts: nodes_sql.LATEST_VERDICTS,
    nodes.series_alert_messages: nodes_sql.ROUTED_ALERTS,
    nodes.series_configured_alerts: nodes_sql.CONFIGURED_ALERTS,
    nodes.alert_episodes: nodes_sql.ALERT_EPISODES,
    nodes.series_smoothed_alerts: nodes_sql.EWMA_VERDICTS,
    nodes.series_trimmed_baseline: nodes_sql.TRIMMED_BASELINES,
    nodes.series_stuck_gauges: nodes_sql.STUCK_GAUGES,
    nodes.fleet_outlier_nodes: nodes_sql.FLEET_OUTLIERS,
    engagement.rolling_active_users: engagement_sql.ROLLING_AUDIENCES,
    engagement.retention_cohorts: engagement_sql.COHORT_RETENTION,
    engagement.weekly_audience_flow: engagement_sql.WEEKLY_GROWTH_ACCOUNTING,
    engagement.user_activity_merge: engagement_sql.USER_ACTIVITY,
    engagement.user_activity_quantiles: engagement_sql.ACTIVITY_QUANTILES,
    engagement.kpis_without_outlier_users: engagement_sql.KPIS_WITHOUT_OUTLIERS,
    engagement.feed_sessions: engagement_sql.FEED_SESSIONS,
    engagement.top_accounts_daily: engagement_sql.TOP_ACCOUNTS,
    engagement.top_posts_daily: engagement_sql.TOP_POSTS,
    engagement.like_attribution: engagement_sql.LIKE_ATTRIBUTION,
    engagement.message_reply_times: engagement_sql.REPLY_TIMES,
    logs.event_log_ingest: logs_sql.LINE_OUTCOMES,
    logs.mapped_source_kpis: logs_sql.CLICKSTREAM_KPIS,
    logs.cleaned_feed_kpis: logs_sql.CLEANED_KPIS,
    logs.log_quality_daily: logs_sql.LOG_QUALITY,
    logs.log_silence_gaps: logs_sql.ACTIVITY_GAPS,
    network.messenger_components: network_sql.COMPONENTS,
    network.messenger_influence_rank: network_sql.PAGERANK_SCORES,
    network.messenger_adoption_chains: network_sql.ADOPTION_CHAINS,
    network.spam_wave_senders: network_sql.CONTACT_BURSTS,
}


@pytest.fixture(
    scope="module", params=["sample tables", "awkward rows in a zone with summer time"]
)
def comparisons(request, spark, awkward_folder) -> Iterator[dict[Callable, Future]]:
    """Map each selected plan to a comparison future. They run concurrently, as one small query leaves most cores idle."""
    session, data_dir = spark.newSession(), awkward_folder
    if request.param == "sample tables":
        data_dir = get_sample_dir("sf0.01")
    else:
        session.conf.set("spark.sql.session.timeZone", "America/New_York")

    def compare(plan: Callable) -> int:
        return assert_matches_sql(
            plan(session, data_dir), data_dir, REFERENCE_SQL[plan]
        )

    selected_plans = [
        test.callspec.params["plan"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {plan: pool.submit(compare, plan) for plan in dict.fromkeys(selected_plans)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan", REFERENCE_SQL, ids=lambda plan: plan.__name__)
def test_result_matches_reference_sql_and_is_not_empty(comparisons, plan):
    assert comparisons[plan].result() > 0


@pytest.mark.parametrize(
    "plan",
    [plan for plan in all_plans().values() if plan not in REFERENCE_SQL],
    ids=lambda p: p.__name__,
)
def test_plans_without_reference_sql_run_on_empty_tables(
    spark, awkward_folder, tmp_path, plan
):
    for table_path in Path(awkward_folder).iterdir():
        pq.write_table(
            pq.read_schema(table_path).empty_table(), tmp_path / table_path.name
        )
    expected_row_count = 14 * 96 if plan.__name__ == "incident_classifier" else 0
    assert len(plan(spark, str(tmp_path)).collect()) == expected_row_count


@pytest.mark.parametrize(
    ("plan", "column"),
    [(daily.feed_kpis_daily, "day"), (alerts.intraday_metrics, "ts")],
)
def test_time_series_are_sorted_chronologically(spark, awkward_folder, plan, column):
    times = [row[column] for row in plan(spark, awkward_folder).collect()]
    assert times == sorted(times)


def test_sql_comparison_detects_value_mismatch(spark, awkward_folder):
    result = daily.feed_kpis_daily(spark, awkward_folder)
    with pytest.raises(AssertionError):
        assert_matches_sql(
            result.withColumn("ctr", result.ctr + 1e-6),
            awkward_folder,
            daily_sql.DAILY_FEED_KPIS,
        )
