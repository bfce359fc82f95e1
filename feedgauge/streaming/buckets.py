"""Windowed aggregations over the feed and message logs. Each window is emitted once, after it closes."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.clock import (
    BUCKET,
    HOUR,
    format_duration,
    from_event_time,
    to_event_time,
)
from feedgauge.operators.activity import (
    anonymize_users,
    union_logs,
    group_total_aggs,
    has_user,
    aggregate_by_user,
    union_with_event_flags,
)
from feedgauge.operators.intraday import ALERT_METRICS
from feedgauge.operators.sketches import SKETCH_BITS


@dataclass(frozen=True)
class LatenessPolicy:
    """Allowed lateness and watermark settings for windowed aggregations.

    Only rows received within ``delay`` after their event time are kept. If the logs are delivered in arrival
    order, no kept row falls behind the watermark and a device clock that runs ahead cannot close windows
    early, so results don't depend on micro-batch boundaries. If one log can lag behind the other,
    ``slack`` extends the watermark delay to keep windows open longer.
    """

    delay: timedelta = timedelta(minutes=30)
    slack: timedelta = timedelta(0)

    def watermarked(self, events: DataFrame) -> DataFrame:
        """Keep the on-time rows of the unioned logs and apply one shared watermark, so an idle log can't stall it."""
        arrival_lag = F.col("received_at") - F.col("time")
        return (
            events.where(arrival_lag.between(F.lit(timedelta(0)), F.lit(self.delay)))
            .withColumn("event_time", to_event_time("time"))
            .withWatermark("event_time", format_duration(self.delay + self.slack))
        )


DEFAULT_LATENESS = LatenessPolicy()


def closed_bucket_metrics(
    feed: DataFrame,
    messages: DataFrame,
    lateness: LatenessPolicy = DEFAULT_LATENESS,
    bucket_size: timedelta = BUCKET,
) -> DataFrame:
    """Return ``ts`` and the five alert metrics for each closed bucket that has feed rows.

    Two chained aggregations keep ``dau`` exact with one small state row per open bucket and user,
    distributed across all partitions, instead of one set of users per bucket.
    """
    events = lateness.watermarked(
        union_with_event_flags(feed, anonymize_users(messages), ["received_at"])
    )
    user_totals = aggregate_by_user(
        events, F.window("event_time", format_duration(bucket_size))
    )
    bucket_totals = (
        user_totals.groupBy("window")
        .agg(*group_total_aggs())
        .where(F.col("feed_rows") > 0)
    )
    derived_columns = {
        "ts": from_event_time("window.start"),
        "ctr": F.try_divide("likes", "views"),
    }
    return bucket_totals.withColumns(derived_columns).select("ts", *ALERT_METRICS)


def estimate_sliding_window_users(
    feed: DataFrame,
    messages: DataFrame,
    lateness: LatenessPolicy = DEFAULT_LATENESS,
    window_size: timedelta = HOUR,
) -> DataFrame:
    """Estimate distinct app users over windows of ``window_size`` that slide every 15 minutes.

    Returns ``window_start, events, users``. Each event updates one bucket's HLL sketch, and the overlapping
    windows merge those sketches. State is a few fixed-size sketches, regardless of the number of users.
    """
    events = lateness.watermarked(
        union_logs(feed, messages, "user_id", "time", "received_at").where(has_user())
    )
    return (
        events.groupBy(F.window("event_time", format_duration(BUCKET)))
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        )
        .groupBy(
            F.window("window", format_duration(window_size), format_duration(BUCKET))
        )
        .agg(
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"),
        )
        .select(
            from_event_time("window.start").alias("window_start"), "events", "users"
        )
    )
