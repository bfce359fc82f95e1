"""Detect that a series has stopped reporting, without waiting for its next point."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.addressing import format_bucket_period
from feedgauge.functions.clock import (
    HOUR,
    MICROSECOND,
    format_duration,
    epoch_micros,
    to_slot_index,
    slot_start,
)
from feedgauge.functions.text import (
    escape_html,
    format_timestamp_minutes,
    render_template,
)
from feedgauge.operators.series import NODE_METRIC_KEYS

SILENCE_TEMPLATE = (
    "<b>{metric}</b> on node {node_id} has not reported since <b>{last_seen}</b>"
)

# Watermarks have millisecond precision, so event time is scaled by 1000 to keep microseconds; this overflows in 2262.
# A one-tick watermark delay prevents a heartbeat that arrives exactly on time from being dropped as late.
_ONE_TICK = timedelta(milliseconds=1)
_TIME_SCALE_FACTOR = _ONE_TICK // MICROSECOND


def detect_silent_series(
    readings: DataFrame, timeout: timedelta = HOUR, template: str = SILENCE_TEMPLATE
) -> DataFrame:
    """Emit ``node_id, metric, last_seen, overdue_at, period, body`` whenever a series stops reporting.

    Each reading acts as a heartbeat. A series' heartbeats form a session window that closes after a gap
    longer than ``timeout``, and Spark emits it once readings from other series advance the watermark
    past its end. Processing time is not used, and state is one row per active series.
    """
    heartbeats = readings.withColumn(
        "event_time",
        F.timestamp_micros(epoch_micros("received_at") * _TIME_SCALE_FACTOR),
    )
    sessions = heartbeats.withWatermark(
        "event_time", format_duration(_ONE_TICK)
    ).groupBy(
        *NODE_METRIC_KEYS,
        F.session_window("event_time", format_duration(timeout * _TIME_SCALE_FACTOR)),
    )
    last_seen = F.col("last_seen")
    overdue_at = last_seen + F.lit(timeout)
    body = render_template(
        template,
        metric=escape_html(F.col("metric")),
        node_id=F.col("node_id"),
        last_seen=format_timestamp_minutes(last_seen),
    )
    return sessions.agg(F.max("received_at").alias("last_seen")).select(
        *NODE_METRIC_KEYS,
        last_seen,
        overdue_at.alias("overdue_at"),
        format_bucket_period(slot_start(to_slot_index(overdue_at))).alias("period"),
        body.alias("body"),
    )
