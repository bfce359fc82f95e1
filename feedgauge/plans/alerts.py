"""Plans for 15-minute feed and messenger metrics and their anomaly alerts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedgauge.jobs import alerts
from feedgauge.operators import (
    alert_attempts,
    attempts,
    bands,
    causes,
    charts,
    incidents,
    intraday,
)
from feedgauge.operators.bands import VERDICT_COLUMNS
from feedgauge.operators.series import unpivot_metrics, with_deviation
from feedgauge.plans.dates import ALERT_TIME, HISTORY_END, HISTORY_START
from feedgauge.sinks.outbox import Outbox
from feedgauge.sources.tables import Warehouse
from feedgauge.workspace import new_temp_path


def intraday_alert_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = ALERT_TIME,
    output: str | None = None,
    channel: str | None = None,
) -> DataFrame:
    """Evaluate the latest closed bucket, publish its alerts and return the verdicts for all five metrics."""
    warehouse = Warehouse(spark, data_dir)
    output = output or new_temp_path(spark, "alerts")
    return alerts.run_alerts(
        spark,
        warehouse.feed,
        warehouse.messages,
        as_of,
        output,
        channel,
        warehouse.catalog,
    )


def alert_context_series(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = ALERT_TIME,
    output: str | None = None,
) -> DataFrame:
    """Publish the chart for each current alert and return its points."""
    warehouse = Warehouse(spark, data_dir)
    outbox = Outbox(spark, output or new_temp_path(spark, "alerts"))
    period = alerts.publish_alert_chart(
        outbox, alerts.compute_recent_bands(warehouse.feed, warehouse.messages, as_of)
    )
    return outbox.chart(alerts.ALERT_KIND, period)


def scheduled_alert_outbox(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    channel: str | None = None,
) -> DataFrame:
    """Backfill and return deduplicated alerts for all recorded runs, using the data available as of each run."""
    warehouse = Warehouse(spark, data_dir)
    output = output or new_temp_path(spark, "alerts")
    return alerts.backfill_alerts(
        spark, warehouse.feed, warehouse.messages, warehouse.job_runs, output, channel
    ).drop("up", "down")


def scheduled_alert_charts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill alerts and point-in-time charts for all recorded runs, and return the stored chart points."""
    warehouse = Warehouse(spark, data_dir)
    output = output or new_temp_path(spark, "alerts")
    alerts.backfill_alerts(
        spark,
        warehouse.feed,
        warehouse.messages,
        warehouse.job_runs,
        output,
        with_charts=True,
    )
    points = Outbox(spark, output).charts(alerts.CHART_DETAILS).dropna(subset="run_id")
    return charts.pivot_band_lines(
        points, alerts.CHART_DETAILS.names
    ).withColumnRenamed("alert_ts", "ts")


def outage_alert_outbox(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    channel: str | None = None,
) -> DataFrame:
    """Backfill alerts and charts for all recorded runs on six gap-filled metrics, and return the alerts."""
    warehouse = Warehouse(spark, data_dir)
    output = output or new_temp_path(spark, "alerts")
    raised_alerts = alerts.backfill_alerts(
        spark,
        warehouse.feed,
        warehouse.messages,
        warehouse.job_runs,
        output,
        channel,
        warehouse.catalog,
        gapless=True,
        with_charts=True,
    )
    return raised_alerts.select("metric", "ts", "run_id", "value", "up", "down")


def alert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the recorded runs against the complete logs to find confirmed, refuted and missed alerts."""
    warehouse = Warehouse(spark, data_dir)
    runs = attempts.get_job_attempts(warehouse.job_runs, alerts.ALERT_KIND)
    live_verdicts = alert_attempts.AlertAttempts.over(
        warehouse.feed, warehouse.messages, runs
    ).verdicts()
    return alert_attempts.reconcile_alerts(
        live_verdicts, bands.replay(_build_metric_history(warehouse))
    )


def intraday_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed users, likes, views, click-through rate and messages sent per 15-minute bucket, ordered by time."""
    warehouse = Warehouse(spark, data_dir)
    return intraday.compute_bucket_metrics(warehouse.feed, warehouse.messages).orderBy(
        "ts"
    )


def intraday_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active messenger users and their messages per 15-minute bucket."""
    return intraday.count_senders_by_bucket(Warehouse(spark, data_dir).messages)


def intraday_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's cumulative users and views with the same time on the previous day."""
    return intraday.running_pace(Warehouse(spark, data_dir).feed)


def bucket_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed percentage change of each metric from its previous bucket."""
    deviations = with_deviation(_build_metric_history(Warehouse(spark, data_dir)))
    return deviations.select("metric", "ts", "value", "shown_value", "previous", "pct")


def anomaly_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the detector over the complete logs and return a verdict per bucket and metric."""
    return bands.replay(_build_metric_history(Warehouse(spark, data_dir))).select(
        "metric", *VERDICT_COLUMNS
    )


def seasonal_band_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each bucket against a seasonal baseline: the same time of day over the previous seven days."""
    verdicts = bands.compute_seasonal_verdicts(
        _build_metric_history(Warehouse(spark, data_dir))
    )
    return verdicts.select(
        "metric", "ts", "value", "baseline_points", "up", "down", "is_alert"
    )


def gap_filled_anomalies(
    spark: SparkSession,
    data_dir: str,
    start: datetime = HISTORY_START,
    end: datetime = HISTORY_END,
) -> DataFrame:
    """Evaluate gap-filled buckets so that full outages raise alerts, with messenger users as a sixth metric."""
    warehouse = Warehouse(spark, data_dir)
    totals = intraday.compute_gap_filled_totals(
        warehouse.feed, warehouse.messages, start, end
    )
    points = unpivot_metrics(totals, ["ts"], [*intraday.ALERT_METRICS, "senders"])
    return bands.replay(points).select("metric", *VERDICT_COLUMNS)


def sliced_anomaly_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts per OS and country to detect localized failures that the totals mask."""
    warehouse = Warehouse(spark, data_dir)
    dimensions = ["os", "country"]
    points = intraday.unpivot_alert_metrics(
        intraday.compute_bucket_metrics(warehouse.feed, warehouse.messages, dimensions),
        dimensions,
    )
    verdicts = bands.replay(points, [*dimensions, "metric"])
    return verdicts.where("is_alert").select(
        *dimensions, "metric", "ts", "value", "up", "down"
    )


def alert_slice_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the contribution of each OS, country and app version to every alert on views."""
    return causes.compute_slice_contributions(Warehouse(spark, data_dir).feed)


def alert_account_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing accounts for each alert on views, likes or messages sent."""
    warehouse = Warehouse(spark, data_dir)
    return causes.compute_account_contributions(warehouse.feed, warehouse.messages)


def anomaly_root_cause_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest set of slices by OS, country, app version and channel that explains each alert."""
    warehouse = Warehouse(spark, data_dir)
    return causes.find_root_causes(warehouse.feed, warehouse.messages, warehouse.users)


def detector_tuning(
    spark: SparkSession,
    data_dir: str,
    start: datetime = HISTORY_START,
    end: datetime = HISTORY_END,
) -> DataFrame:
    """Backtest a grid of detector settings against the labeled incidents."""
    warehouse = Warehouse(spark, data_dir)
    return incidents.backtest_detector(
        warehouse.feed, warehouse.messages, warehouse.incidents, start, end
    )


def incident_detection_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each labeled incident is detected, and the time to detect in minutes."""
    warehouse = Warehouse(spark, data_dir)
    return incidents.compute_detection_delays(
        bands.replay(_build_metric_history(warehouse)), warehouse.incidents
    )


def _build_metric_history(data: Warehouse) -> DataFrame:
    return intraday.unpivot_alert_metrics(
        intraday.compute_bucket_metrics(data.feed, data.messages)
    )
