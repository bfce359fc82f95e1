"""Build renderer-independent chart data as ``panel, series, x, y`` rows. Null points are preserved."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.clock import to_calendar_date
from feedgauge.operators.bands import DEFAULT_DETECTOR, DetectorConfig, iqr_bands
from feedgauge.operators.series import unpivot_metrics

FEED_PANELS = {
    "views": "Views",
    "likes": "Likes",
    "dau": "Active users",
    "ctr": "Click-through rate",
}
APP_PANELS = {
    "shared": "Users of both feed and messenger",
    "feed_only": "Users of the feed only",
    "user_ratio": "Feed users per messenger user",
    "event_ratio": "Feed events per message",
    "feed_per_user": "Events per feed user",
    "messages_per_user": "Messages per sender",
}


def build_daily_trend(
    daily_metrics: DataFrame, panels: Mapping[str, str], keys: Sequence[str] = ()
) -> DataFrame:
    """Build one panel per daily metric column; ``panels`` maps each column to its series label."""
    labels = F.create_map(*(F.lit(text) for pair in panels.items() for text in pair))
    return unpivot_metrics(daily_metrics, [*keys, "day"], list(panels)).select(
        *keys,
        F.col("metric").alias("panel"),
        labels[F.col("metric")].alias("series"),
        F.col("day").cast("timestamp_ntz").alias("x"),
        F.col("value").alias("y"),
    )


def build_feed_trend(daily_kpis: DataFrame) -> DataFrame:
    """Build the feed report's four panels."""
    return build_daily_trend(daily_kpis, FEED_PANELS)


def build_app_trend(app_metrics: DataFrame) -> DataFrame:
    """Build the app report's six panels."""
    return build_daily_trend(app_metrics, APP_PANELS)


def build_band_lines(banded_points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build one panel per metric with the series ``metric``, ``up`` and ``down``, preserving ``keys``."""
    lines = banded_points.select(
        *keys,
        F.col("metric").alias("panel"),
        F.col("ts").alias("x"),
        F.col("value").alias("metric"),
        "up",
        "down",
    )
    points = lines.unpivot(
        [*keys, "panel", "x"], ["metric", "up", "down"], "series", "y"
    )
    return points.select(*keys, "panel", "series", "x", "y")


def pivot_band_lines(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pivot the output of :func:`build_band_lines` back to wide format: ``metric, keys, x, value, up, down``."""
    wide = (
        lines.groupBy("panel", *keys, "x")
        .pivot("series", ["metric", "up", "down"])
        .agg(F.first("y"))
    )
    return wide.toDF("metric", *keys, "x", "value", "up", "down")


def build_alert_charts(detection_results: DataFrame) -> DataFrame:
    """Apply :func:`build_band_lines` to each metric whose latest point is an alert."""
    latest_is_alert = F.max_by("is_alert", "ts").over(Window.partitionBy("metric"))
    return build_band_lines(
        detection_results.withColumn("alerting", latest_is_alert).where("alerting")
    )


def build_historical_alert_charts(
    alerts: DataFrame, points: DataFrame, detector: DetectorConfig = DEFAULT_DETECTOR
) -> DataFrame:
    """Reconstruct the output of :func:`build_alert_charts` as of each ``period`` in ``alerts``."""
    chart_day = F.explode(
        F.array(F.date_sub(to_calendar_date("ts"), 1), to_calendar_date("ts"))
    )
    alert_days = alerts.select(
        "period", "metric", F.col("ts").alias("alert_ts"), chart_day.alias("day")
    )
    chart_points = points.withColumn("day", to_calendar_date("ts")).join(
        alert_days, ["metric", "day"]
    )
    banded_points = iqr_bands(
        chart_points.where(F.col("ts") <= F.col("alert_ts")),
        ["period", "metric"],
        detector,
    )
    return build_band_lines(banded_points, ["period"])
