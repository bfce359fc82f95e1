"""Incrementally refresh stored metric tables by recomputing their recent days.

Recomputing picks up late-arriving events. Only the recomputed date partitions are overwritten, so runs are
idempotent.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.clock import instant
from feedgauge.operators import audience, intraday, kpis
from feedgauge.operators.periods import filter_received_by
from feedgauge.sinks.tables import read_table_or_empty, replace_partitions
from feedgauge.sources.schemas import (
    DATE,
    DOUBLE,
    FEED,
    LONG,
    MESSAGES,
    TIMESTAMP_NTZ,
    Table,
    build_schema,
)
from feedgauge.sources.tables import Source, load_table

INTRADAY_SCHEMA = build_schema(
    ts=TIMESTAMP_NTZ,
    date=DATE,
    dau=LONG,
    likes=LONG,
    views=LONG,
    ctr=DOUBLE,
    sent=LONG,
    refreshed_at=TIMESTAMP_NTZ,
)
DAILY_SCHEMA = build_schema(
    day=DATE,
    dau=LONG,
    views=LONG,
    likes=LONG,
    ctr=DOUBLE,
    shared=LONG,
    feed_only=LONG,
    feed_events=LONG,
    senders=LONG,
    messages=LONG,
    user_ratio=DOUBLE,
    event_ratio=DOUBLE,
    feed_per_user=DOUBLE,
    messages_per_user=DOUBLE,
    refreshed_at=TIMESTAMP_NTZ,
)


def refresh_intraday(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    as_of: datetime,
    output: str,
    full: bool = False,
) -> None:
    """Overwrite the closed buckets for yesterday and today, or for all history if ``full`` is set."""
    feed = _read_log_as_of(spark, feed, FEED, as_of)
    messages = _read_log_as_of(spark, messages, MESSAGES, as_of)
    metrics_df = intraday.compute_recent_bucket_metrics(
        feed, messages, as_of, days_ago=None if full else 1
    )
    output_df = metrics_df.withColumn("refreshed_at", instant(as_of)).select(
        INTRADAY_SCHEMA.names
    )
    replace_partitions(output_df, output, ["date"])


def refresh_daily(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    as_of: datetime,
    output: str,
    full: bool = False,
) -> None:
    """Overwrite both reports' metrics for the last seven complete days, or for all history if ``full`` is set."""
    feed = _read_log_as_of(spark, feed, FEED, as_of)
    messages = _read_log_as_of(spark, messages, MESSAGES, as_of)
    totals_df = audience.compute_recent_app_totals(
        feed, messages, as_of, days=None if full else 7
    )
    metrics_df = kpis.with_ctr(totals_df.where(F.col("feed_rows") > 0))
    output_df = metrics_df.withColumn("refreshed_at", instant(as_of)).select(
        DAILY_SCHEMA.names
    )
    replace_partitions(output_df, output, ["day"])


def read_intraday(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by :func:`refresh_intraday`."""
    return read_table_or_empty(spark, path, INTRADAY_SCHEMA)


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by :func:`refresh_daily`."""
    return read_table_or_empty(spark, path, DAILY_SCHEMA)


def _read_log_as_of(
    spark: SparkSession, source: Source, table: Table, as_of: datetime
) -> DataFrame:
    """Read a log, keeping only rows received by ``as_of`` if it has a ``received_at`` column."""
    log_df = load_table(spark, source, table)
    return (
        filter_received_by(log_df, as_of) if "received_at" in log_df.columns else log_df
    )
