"""Event log ingestion and data quality checks."""

from collections.abc import Mapping
from datetime import datetime
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from feedgauge.jobs import ingest
from feedgauge.operators import kpis, quality
from feedgauge.operators.activity import union_logs
from feedgauge.plans.dates import HISTORY_END, HISTORY_START
from feedgauge.sources.tables import Warehouse, to_feed_actions
from feedgauge.workspace import new_temp_path

# Column and action mappings for reading a generic clickstream table as a feed log.
CLICKSTREAM_COLUMNS = MappingProxyType({"time": "ts", "action": "event_type"})
CLICKSTREAM_ACTIONS = MappingProxyType({"click": "like"})


def event_log_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest collector lines into typed logs, quarantine invalid ones and return each line's status."""
    lines = Warehouse(spark, data_dir).collector_lines
    ingested = ingest.ingest_lines(spark, lines, output or new_temp_path(spark, "logs"))
    return ingested.select(
        "line_id", "topic", "status", "user_id", "action", "receiver_id", "time"
    )


def mapped_source_kpis(
    spark: SparkSession,
    data_dir: str,
    table: str = "events",
    columns: Mapping[str, str] = CLICKSTREAM_COLUMNS,
    actions: Mapping[str, str] = CLICKSTREAM_ACTIONS,
) -> DataFrame:
    """Map an event table's columns and action values to the feed schema and compute daily KPIs."""
    source = spark.read.parquet(Warehouse(spark, data_dir).path(table))
    return kpis.daily_feed_kpis(to_feed_actions(source, columns, actions))


def cleaned_feed_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated feed log with normalized actions and return its daily KPIs."""
    feed = Warehouse(spark, data_dir).feed
    return quality.compute_cleaned_kpis(
        ingest.clean_feed_log(spark, feed, output or new_temp_path(spark, "feed"))
    )


def log_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, invalid, future-dated, late and duplicate rows per log and arrival day."""
    warehouse = Warehouse(spark, data_dir)
    return quality.compute_log_quality(warehouse.feed, warehouse.messages)


def log_silence_gaps(
    spark: SparkSession,
    data_dir: str,
    start: datetime = HISTORY_START,
    end: datetime = HISTORY_END,
) -> DataFrame:
    """Find intervals with no events for each log and country."""
    warehouse = Warehouse(spark, data_dir)
    events = union_logs(warehouse.feed, warehouse.messages, "country", "time")
    return quality.find_activity_gaps(events, ["log_name", "country"], start, end)
