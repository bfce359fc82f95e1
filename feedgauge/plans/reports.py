"""Daily reports, their charts and the underlying aggregate tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedgauge.jobs import refresh, reports
from feedgauge.operators import audience, charts, kpis
from feedgauge.plans.dates import (
    DAILY_REFRESH_TIMES,
    INTRADAY_REFRESH_TIMES,
    REPORT_TIME,
)
from feedgauge.sinks.outbox import Outbox
from feedgauge.sources.tables import Warehouse
from feedgauge.workspace import new_temp_path


def feed_daily_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    output: str | None = None,
    channel: str | None = None,
) -> DataFrame:
    """Publish the feed report and return the previous day's four KPIs and their changes."""
    feed = Warehouse(spark, data_dir).feed
    return reports.run_feed_report(
        spark, feed, as_of, output or new_temp_path(spark, "reports"), channel
    )


def app_daily_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    output: str | None = None,
    channel: str | None = None,
) -> DataFrame:
    """Publish the app report and return its audience counts, ratios and message body."""
    warehouse = Warehouse(spark, data_dir)
    output = output or new_temp_path(spark, "reports")
    return reports.run_app_report(
        spark, warehouse.feed, warehouse.messages, as_of, output, channel
    )


def scheduled_digest_outbox(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    channel: str | None = None,
) -> DataFrame:
    """Backfill both reports for all recorded runs and return the outbox, with one digest per kind and day."""
    warehouse = Warehouse(spark, data_dir)
    output = output or new_temp_path(spark, "reports")
    for report in reports.REPORTS:
        reports.backfill_report(
            spark,
            report,
            warehouse.feed,
            warehouse.messages,
            warehouse.job_runs,
            output,
            channel,
        )
    messages = Outbox(spark, output).messages(reports.BACKFILL_DETAILS)
    return messages.where(messages["kind"].isin(*reports.REPORTS)).select(
        "kind", "period", "run_id", "attempts", "users", "format", "silent", "body"
    )


def digest_notifications(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    channel: str | None = None,
) -> DataFrame:
    """Backfill both reports for all recorded runs and return one row per digest with its body and chart image."""
    warehouse = Warehouse(spark, data_dir)
    output = output or new_temp_path(spark, "reports")
    sources = (warehouse.feed, warehouse.messages, warehouse.job_runs)
    for report in reports.REPORTS:
        reports.backfill_report(
            spark, report, *sources, output, channel, with_pictures=True
        )
    messages = Outbox(spark, output).messages(
        StructType([*reports.BACKFILL_DETAILS, *reports.PICTURE_DETAILS])
    )
    return messages.where(messages["kind"].isin(*reports.REPORTS)).select(
        "kind", "period", "run_id", "points", "body", "picture"
    )


def feed_trend_series(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    output: str | None = None,
) -> DataFrame:
    """Publish the feed report's seven-day chart and return its data points."""
    points = charts.build_feed_trend(
        kpis.compute_feed_kpis(Warehouse(spark, data_dir).feed, as_of)
    )
    return _publish_chart(points, "feed", as_of, output)


def app_trend_series(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    output: str | None = None,
) -> DataFrame:
    """Publish the app report's six seven-day charts and return their data points."""
    warehouse = Warehouse(spark, data_dir)
    metrics = audience.select_app_metrics(
        audience.compute_recent_app_totals(warehouse.feed, warehouse.messages, as_of)
    )
    return _publish_chart(charts.build_app_trend(metrics), "app", as_of, output)


def _publish_chart(
    points: DataFrame, kind: str, as_of: datetime, output: str | None
) -> DataFrame:
    spark = points.sparkSession
    period = reports.report_period(as_of)
    outbox = Outbox(spark, output or new_temp_path(spark, "reports"))
    outbox.publish_chart(points, kind, period)
    return outbox.chart(kind, period)


def refresh_intraday_table(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = INTRADAY_REFRESH_TIMES,
    output: str | None = None,
) -> DataFrame:
    """Fully load the 15-minute metrics table on the first run, then refresh it incrementally."""
    warehouse = Warehouse(spark, data_dir)
    output = output or new_temp_path(spark, "intraday")
    first_run_time, *later_run_times = run_times
    refresh.refresh_intraday(
        spark, warehouse.feed, warehouse.messages, first_run_time, output, full=True
    )
    for as_of in later_run_times:
        refresh.refresh_intraday(
            spark, warehouse.feed, warehouse.messages, as_of, output
        )
    return refresh.read_intraday(spark, output)


def refresh_daily_table(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = DAILY_REFRESH_TIMES,
    output: str | None = None,
) -> DataFrame:
    """Fully load the daily metrics table on the first run, then refresh it incrementally and return its counts."""
    warehouse = Warehouse(spark, data_dir)
    output = output or new_temp_path(spark, "daily")
    first_run_time, *later_run_times = run_times
    refresh.refresh_daily(
        spark, warehouse.feed, warehouse.messages, first_run_time, output, full=True
    )
    for as_of in later_run_times:
        refresh.refresh_daily(spark, warehouse.feed, warehouse.messages, as_of, output)
    return refresh.read_daily(spark, output).select(
        "day",
        "dau",
        "views",
        "likes",
        "shared",
        "feed_events",
        "senders",
        "messages",
        "refreshed_at",
    )
