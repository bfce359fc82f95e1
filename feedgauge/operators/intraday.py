"""Intraday metrics in 15-minute buckets."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.functions.clock import (
    BUCKET,
    DAY,
    to_calendar_date,
    get_slot_index,
    to_slot_index,
    slot_start,
    truncate_to_slot,
)
from feedgauge.functions.numbers import total
from feedgauge.functions.text import format_timestamp_minutes
from feedgauge.operators.activity import (
    anonymize_users,
    group_total_aggs,
    has_user,
    is_view,
    aggregate_by_user,
    union_with_event_flags,
)
from feedgauge.operators.periods import (
    filter_closed_buckets,
    aggregate_by_day,
    aggregate_by_slot,
    filter_since_day,
    filter_time_range,
)
from feedgauge.operators.series import unpivot_metrics

# ``dau`` here counts distinct feed users per bucket, not per day.
ALERT_METRICS = ("dau", "likes", "views", "ctr", "sent")


def compute_slot_totals(
    feed: DataFrame,
    messages: DataFrame,
    dimensions: Sequence[str] = (),
    width: timedelta = BUCKET,
) -> DataFrame:
    """Aggregate all counts by ``dimensions`` and ``slot``, for groups with rows in either log."""
    user_totals = aggregate_by_user(
        union_with_event_flags(feed, messages, dimensions),
        *dimensions,
        truncate_to_slot("time", width).alias("ts"),
    )
    return (
        user_totals.groupBy(*dimensions, "ts")
        .agg(*group_total_aggs())
        .withColumn("slot", to_slot_index("ts", width))
        .drop("ts")
    )


def with_ts_and_ctr(totals: DataFrame, width: timedelta = BUCKET) -> DataFrame:
    """Add the slot start time ``ts`` and the unrounded ``ctr``, which is null when there are no views."""
    ctr = F.try_divide("likes", "views")
    return totals.withColumns({"ts": slot_start(F.col("slot"), width), "ctr": ctr})


def compute_bucket_metrics(
    feed: DataFrame,
    messages: DataFrame,
    dimensions: Sequence[str] = (),
    width: timedelta = BUCKET,
) -> DataFrame:
    """Return ``dimensions, ts, date, hm`` and the five alert metrics for each bucket with feed rows.

    Buckets without feed rows are omitted, so a full outage leaves nothing to alert on. Use
    :func:`compute_gap_filled_totals` or :func:`feedgauge.operators.quality.find_activity_gaps` to find them.
    """
    totals = compute_slot_totals(
        feed, anonymize_users(messages), dimensions, width
    ).where(F.col("feed_rows") > 0)
    return with_ts_and_ctr(totals, width).select(
        *dimensions,
        "ts",
        to_calendar_date("ts").alias("date"),
        F.substring_index(format_timestamp_minutes(F.col("ts")), " ", -1).alias("hm"),
        *ALERT_METRICS,
    )


def compute_recent_bucket_metrics(
    feed: DataFrame,
    messages: DataFrame,
    as_of: datetime,
    days_ago: int | None = 1,
    width: timedelta = BUCKET,
) -> DataFrame:
    """Compute metrics for the closed buckets an alert run evaluates, by default since the start of yesterday."""
    feed, messages = (
        filter_closed_buckets(filter_since_day(log, as_of, days_ago), as_of, width)
        for log in (feed, messages)
    )
    return compute_bucket_metrics(feed, messages, width=width)


def unpivot_alert_metrics(
    buckets: DataFrame, dimensions: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the alert metrics to long format: ``dimensions, ts, metric, value``."""
    return unpivot_metrics(buckets, [*dimensions, "ts"], ALERT_METRICS)


def count_senders_by_bucket(
    messages: DataFrame, width: timedelta = BUCKET
) -> DataFrame:
    """Return ``ts, senders, sent`` for each bucket with messages."""
    aggs = [
        F.count_distinct("user_id").alias("senders"),
        F.count("receiver_id").alias("sent"),
    ]
    return aggregate_by_slot(messages, [], *aggs, width=width).drop("slot")


def build_slot_grid(spark: SparkSession, start: datetime, end: datetime) -> DataFrame:
    """Generate one ``slot`` per 15 minutes from ``start`` (inclusive) to ``end`` (exclusive)."""
    return spark.range(get_slot_index(start), get_slot_index(end)).toDF("slot")


def compute_gap_filled_totals(
    feed: DataFrame, messages: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return all counts, ``ts`` and ``ctr`` for every bucket in a period, with zero counts for empty buckets."""
    totals = compute_slot_totals(
        filter_time_range(feed, start, end), filter_time_range(messages, start, end)
    )
    grid = build_slot_grid(feed.sparkSession, start, end)
    return with_ts_and_ctr(grid.join(totals, "slot", "left").fillna(0))


def running_pace(feed: DataFrame) -> DataFrame:
    """Return the day's cumulative users and views at each bucket, with the previous day's totals at the same time.

    Each user is counted in their first bucket of the day, which turns the running distinct count into a
    running sum over at most 96 rows.
    """
    first_events = aggregate_by_day(
        feed.where(has_user()), ["user_id"], F.min("time").alias("time")
    ).select("time", "user_id")
    bucket_counts = aggregate_by_slot(
        feed.select("time", "action").unionByName(
            first_events, allowMissingColumns=True
        ),
        [],
        F.count("user_id").alias("users"),
        F.count_if(is_view()).alias("views"),
    )

    # Emit each bucket twice: for its own day, and shifted forward as the next day's baseline.
    is_current = F.col("shift") == 0
    paired = (
        bucket_counts.withColumn("shift", F.explode(F.lit([0, 1])))
        .withColumn("ts", F.col("ts") + F.lit(DAY) * F.col("shift"))
        .withColumn("day", to_calendar_date("ts"))
    )
    day_window = Window.partitionBy("day")
    running_window = day_window.orderBy("ts")
    has_previous_day = F.bool_or(~is_current).over(day_window)
    running_totals = paired.select(
        "shift",
        "ts",
        total("users", is_current).over(running_window).alias("users_so_far"),
        total("views", is_current).over(running_window).alias("views_so_far"),
        F.when(
            has_previous_day, total("users", ~is_current).over(running_window)
        ).alias("previous_users"),
        F.when(
            has_previous_day, total("views", ~is_current).over(running_window)
        ).alias("previous_views"),
    )
    return running_totals.where(is_current).drop("shift")
