"""Anomaly detection for serving node gauges, with one time series per node and metric."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedgauge.jobs.alerts import run_node_alerts
from feedgauge.operators import charts, gauges, monitoring, sessions
from feedgauge.operators.bands import VERDICT_COLUMNS
from feedgauge.operators.baselines import compute_trimmed_baseline
from feedgauge.operators.drawings import draw
from feedgauge.operators.level_shifts import detect_level_shifts
from feedgauge.operators.series import NODE_METRIC_KEYS, deduplicate_readings
from feedgauge.operators.smoothing import compute_ewma_verdicts
from feedgauge.plans.dates import ALERT_TIME
from feedgauge.sources.tables import Warehouse
from feedgauge.workspace import new_temp_path


def series_iqr_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling quartiles and centred IQR band for each point."""
    bands = monitoring.node_bands(Warehouse(spark, data_dir).readings)
    return bands.select(
        *NODE_METRIC_KEYS, "ts", "value", "q25", "q75", "iqr", "up", "down"
    )


def series_latest_verdicts(
    spark: SparkSession, data_dir: str, as_of: datetime = ALERT_TIME
) -> DataFrame:
    """Return the alert verdict for the latest closed bucket of each series."""
    verdicts = monitoring.latest_node_verdicts(
        Warehouse(spark, data_dir).readings, as_of
    )
    return verdicts.select(*NODE_METRIC_KEYS, *VERDICT_COLUMNS)


def series_alert_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each alert to its channel as a labelled HTML message and return the messages."""
    warehouse = Warehouse(spark, data_dir)
    output = output or new_temp_path(spark, "alerts")
    return run_node_alerts(spark, warehouse.readings, output, warehouse.catalog).select(
        *NODE_METRIC_KEYS,
        "ts",
        "display_name",
        "channel",
        "dashboard_url",
        "shown_value",
        "pct",
        "body"
    )


def series_alert_drawings(
    spark: SparkSession, data_dir: str, as_of: datetime = ALERT_TIME
) -> DataFrame:
    """Render an SVG chart of each series alerting at ``as_of``, with its band since the previous day's start."""
    bands = monitoring.alerting_node_bands(Warehouse(spark, data_dir).readings, as_of)
    lines = charts.build_band_lines(bands, ["node_id"])
    return draw(lines.withColumn("metric", lines["panel"]), NODE_METRIC_KEYS)


def series_configured_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect alerts using each metric's IQR multiplier and window size from the catalog."""
    warehouse = Warehouse(spark, data_dir)
    alerts = monitoring.configured_verdicts(
        warehouse.readings, warehouse.catalog
    ).where("is_alert")
    return alerts.select(
        *NODE_METRIC_KEYS, "ts", "value", "up", "down", "fence_width", "window_rows"
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each series' consecutive alerts into episodes, allowing gaps of up to one hour."""
    verdicts = monitoring.node_verdicts(Warehouse(spark, data_dir).readings)
    return sessions.merge_alert_episodes(verdicts, NODE_METRIC_KEYS)


def series_smoothed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each point with the exponentially weighted mean and standard deviation of earlier points."""
    return compute_ewma_verdicts(
        deduplicate_readings(Warehouse(spark, data_dir).readings), NODE_METRIC_KEYS
    )


def series_trimmed_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' baseline range by iteratively trimming outliers until none remain."""
    return compute_trimmed_baseline(
        deduplicate_readings(Warehouse(spark, data_dir).readings), NODE_METRIC_KEYS
    )


def series_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series into segments at sustained level shifts."""
    return detect_level_shifts(
        deduplicate_readings(Warehouse(spark, data_dir).readings), NODE_METRIC_KEYS
    )


def series_stuck_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of eight or more consecutive identical readings from a gauge."""
    return gauges.stuck_gauges(Warehouse(spark, data_dir).readings)


def fleet_outlier_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are outliers relative to other nodes in the same bucket."""
    return gauges.find_fleet_outliers(Warehouse(spark, data_dir).readings)
