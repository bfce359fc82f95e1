"""Streaming jobs. Each takes streams from any source and a runner that sets the output location and trigger."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedgauge.functions.clock import HOUR, integer_divide
from feedgauge.jobs.alerts import ALERT_COLUMNS, ALERT_KIND
from feedgauge.jobs.ingest import EventLogs
from feedgauge.operators import charts, digests, intraday
from feedgauge.operators.bands import DEFAULT_DETECTOR, VERDICT_COLUMNS, DetectorConfig
from feedgauge.operators.series import METRIC_KEYS, NODE_METRIC_KEYS
from feedgauge.session import overridden
from feedgauge.sinks.outbox import Outbox
from feedgauge.sinks.tables import replace_partitions
from feedgauge.sources.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    Table,
    build_schema,
)
from feedgauge.streaming import buckets, daily
from feedgauge.streaming.buckets import DEFAULT_LATENESS, LatenessPolicy
from feedgauge.streaming.runner import Runner, read_parquet_stream
from feedgauge.streaming.silence import detect_silent_series
from feedgauge.streaming.verdicts import stream_verdicts
from feedgauge.workspace import cached

SILENCE_KIND = "silence"
_NODES_PER_STATE_ROW = 32

# Without this setting, session windows have no map-side combine, so all rows of a hot series go to one task.
_MERGE_LOCAL_SESSIONS_CONF = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)

BUCKET_METRICS = Table(
    "bucket_metrics",
    build_schema(
        ts=TIMESTAMP_NTZ, dau=LONG, likes=LONG, views=LONG, ctr=DOUBLE, sent=LONG
    ),
)
HOURLY_USERS = Table(
    "hourly_users", build_schema(window_start=TIMESTAMP_NTZ, events=LONG, users=LONG)
)
NODE_VERDICTS = Table(
    "node_verdicts",
    build_schema(
        node_id=LONG,
        metric=STRING,
        ts=TIMESTAMP_NTZ,
        value=DOUBLE,
        up=DOUBLE,
        down=DOUBLE,
        is_alert=BOOLEAN,
    ),
)
DAILY_KPIS = Table(
    "daily_kpis", build_schema(day=DATE, dau=LONG, views=LONG, likes=LONG, ctr=DOUBLE)
)
SHARD_COUNTS = Table(
    "daily_kpi_shards",
    build_schema(day=DATE, shard=LONG, dau=LONG, views=LONG, likes=LONG),
)
DAILY_AUDIENCES = Table(
    "daily_audiences", build_schema(day=DATE, shared=LONG, feed_only=LONG)
)


def run_bucket_metrics(
    feed: DataFrame,
    messages: DataFrame,
    runner: Runner,
    lateness: LatenessPolicy = DEFAULT_LATENESS,
) -> StreamingQuery:
    """Append each closed bucket to :data:`BUCKET_METRICS`."""
    return runner.append(
        buckets.closed_bucket_metrics(feed, messages, lateness), BUCKET_METRICS
    )


def run_alerts(
    feed: DataFrame,
    messages: DataFrame,
    runner: Runner,
    catalog: DataFrame | None = None,
    lateness: LatenessPolicy = DEFAULT_LATENESS,
    detector: DetectorConfig = DEFAULT_DETECTOR,
    with_charts: bool = False,
) -> list[StreamingQuery]:
    """Store closed buckets, check them for anomalies, and publish each alert once to the outbox.

    Spark does not allow custom stateful operators after an aggregation, so the detector is a second query that
    reads the bucket table. A bucket's metrics arrive in the same batch, so its period is written in full.
    ``with_charts`` also publishes each alert's chart data, built from the stored buckets.
    """
    spark = feed.sparkSession
    metrics_query = run_bucket_metrics(feed, messages, runner, lateness)
    points = intraday.unpivot_alert_metrics(
        read_parquet_stream(spark, runner.path(BUCKET_METRICS), BUCKET_METRICS)
    )
    alerts = digests.render_alert_messages(
        stream_verdicts(points, METRIC_KEYS, detector), catalog
    )

    def publish(batch: DataFrame) -> None:
        outbox = Outbox(spark, runner.output)
        with cached(batch):
            if with_charts and batch.count():
                history = intraday.unpivot_alert_metrics(
                    runner.read(batch.sparkSession, BUCKET_METRICS)
                )
                outbox.publish_charts(
                    charts.build_historical_alert_charts(batch, history, detector),
                    ALERT_KIND,
                )
            outbox.publish_periods(batch, ALERT_KIND)

    return [
        metrics_query,
        runner.each_batch(alerts.select(*ALERT_COLUMNS), "alerts", publish),
    ]


def run_hourly_users(
    feed: DataFrame,
    messages: DataFrame,
    runner: Runner,
    lateness: LatenessPolicy = DEFAULT_LATENESS,
) -> StreamingQuery:
    """Append the estimated user count for each closed one-hour window to :data:`HOURLY_USERS`."""
    return runner.append(
        buckets.estimate_sliding_window_users(feed, messages, lateness), HOURLY_USERS
    )


def run_node_verdicts(
    readings: DataFrame, runner: Runner, detector: DetectorConfig = DEFAULT_DETECTOR
) -> StreamingQuery:
    """Append each new reading's verdict to :data:`NODE_VERDICTS`. State is keyed by metric and node ID range."""
    state_key = F.xxhash64(
        "metric", integer_divide(F.col("node_id"), _NODES_PER_STATE_ROW)
    )
    verdicts = stream_verdicts(
        readings, NODE_METRIC_KEYS, detector, "received_at", bundle=state_key
    )
    return runner.append(
        verdicts.select(*NODE_METRIC_KEYS, *VERDICT_COLUMNS), NODE_VERDICTS
    )


def run_silence_notices(
    readings: DataFrame, runner: Runner, patience: timedelta = HOUR
) -> StreamingQuery:
    """Publish one notice to the outbox each time a series stops reporting for longer than ``patience``."""

    def publish(notices: DataFrame) -> None:
        outbox = Outbox(notices.sparkSession, runner.output)
        with cached(notices):
            outbox.publish_unseen(
                notices, SILENCE_KIND, [*NODE_METRIC_KEYS, "last_seen"]
            )

    with overridden(readings.sparkSession, _MERGE_LOCAL_SESSIONS_CONF, True):
        return runner.each_batch(
            detect_silent_series(readings, patience), "silences", publish
        )


def run_daily_kpis(
    feed: DataFrame, runner: Runner, shards: int = daily.COUNT_SHARDS
) -> StreamingQuery:
    """Keep :data:`DAILY_KPIS` up to date, including arbitrarily late events.

    Each batch appends its updated shards to :data:`SHARD_COUNTS`, then recomputes the affected days from that table.
    """

    def upsert(batch: DataFrame) -> None:
        with cached(batch):
            affected_days = [
                day for (day,) in batch.select(F.unix_date("day")).distinct().collect()
            ]
            batch.hint("rebalance", "day").write.mode("append").partitionBy(
                "day"
            ).parquet(runner.path(SHARD_COUNTS))
        shard_counts = runner.read(batch.sparkSession, SHARD_COUNTS).where(
            F.unix_date("day").isin(affected_days)
        )
        replace_partitions(
            daily.aggregate_shard_kpis(shard_counts), runner.path(DAILY_KPIS), ["day"]
        )

    return runner.each_batch(
        daily.stream_shard_counts(feed, shards), DAILY_KPIS.name, upsert, "update"
    )


def run_daily_audiences(
    feed: DataFrame,
    messages: DataFrame,
    runner: Runner,
    shards: int = daily.AUDIENCE_SHARDS,
) -> StreamingQuery:
    """Keep :data:`DAILY_AUDIENCES` up to date, including arbitrarily late events."""
    return runner.upsert_days(
        daily.stream_daily_audiences(feed, messages, shards), DAILY_AUDIENCES
    )


def run_ingest(lines: DataFrame, runner: Runner) -> StreamingQuery:
    """Load collector lines into the feed, message and quarantine tables exactly once.

    Lines are deduplicated against the target tables, so the stream accumulates no state and detects
    a redelivered line no matter how late it arrives.
    """
    return runner.each_batch(lines, "ingest", EventLogs(runner.output).load)
