"""Plans for daily feed and messenger KPIs over the full history."""

from pyspark.sql import DataFrame, SparkSession

from feedgauge.operators import audience, kpis
from feedgauge.operators.activity import union_logs
from feedgauge.operators.changes import (
    decompose_ctr_change,
    compute_ctr_significance,
    compute_day_over_day,
)
from feedgauge.sinks.tables import read_table_or_empty, replace_partitions
from feedgauge.sources.tables import Warehouse
from feedgauge.workspace import new_temp_path


def feed_kpis_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily active users, views, likes and click-through rate (CTR), ordered by day."""
    return kpis.daily_feed_kpis(Warehouse(spark, data_dir).feed).orderBy("day")


def day_over_day_original(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label day-over-day KPI changes using the feed report's rule, which never flags a decrease in a count."""
    return compute_day_over_day(
        kpis.daily_feed_kpis(Warehouse(spark, data_dir).feed), "original"
    )


def day_over_day_symmetric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label day-over-day increases and decreases of more than 10% in the feed KPIs."""
    return compute_day_over_day(
        kpis.daily_feed_kpis(Warehouse(spark, data_dir).feed), "symmetric"
    )


def ctr_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each day's CTR change into mix and rate effects by OS, country and app version."""
    return decompose_ctr_change(Warehouse(spark, data_dir).feed)


def ctr_change_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each day's CTR change for statistical significance, accounting for user-level variance."""
    return compute_ctr_significance(Warehouse(spark, data_dir).feed)


def audience_overlap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each day's feed users by whether they sent a message at any point in the logs."""
    warehouse = Warehouse(spark, data_dir)
    return audience.compute_audience_overlap(warehouse.feed, warehouse.messages)


def audience_as_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each day's feed users by whether they had sent a message as of that day."""
    warehouse = Warehouse(spark, data_dir)
    return audience.segment_audience_by_adoption(warehouse.feed, warehouse.messages)


def service_ratios_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily feed-to-messenger ratios of users and events."""
    warehouse = Warehouse(spark, data_dir)
    return audience.compute_service_ratios(warehouse.feed, warehouse.messages)


def events_per_user_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feed events per feed user and messages per sender."""
    warehouse = Warehouse(spark, data_dir)
    return audience.compute_events_per_user(
        union_logs(warehouse.feed, warehouse.messages, "user_id", "time"), ["log_name"]
    )


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's feed KPIs as of the morning report with their values including late-arriving events."""
    return kpis.compute_restatements(Warehouse(spark, data_dir).feed)


def feed_kpi_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the dashboard's KPI cube over OS, country and channel, with totals, partitioned by day."""
    warehouse = Warehouse(spark, data_dir)
    output = output or new_temp_path(spark, "cube")
    cube = kpis.build_kpi_cube(warehouse.feed, warehouse.users)
    replace_partitions(cube, output, ["day"])
    return read_table_or_empty(spark, output, cube.schema)
