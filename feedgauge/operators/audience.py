"""Audience overlap and comparison metrics for the feed and the messenger.

A *member* of the messenger is a user who has sent a message; receiving one is not enough. The member
set grows with the user base, so it is joined as a large table, and only after the feed has been
aggregated to one row per user and day.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.clock import to_calendar_date
from feedgauge.functions.numbers import safe_ratio
from feedgauge.operators.activity import (
    COUNTERS,
    group_total_aggs,
    has_user,
    sum_columns,
    union_with_event_flags,
)
from feedgauge.operators.periods import (
    aggregate_by_day,
    filter_time_range,
    filter_trailing_days,
)

APP_METRICS = (
    "shared",
    "feed_only",
    "user_ratio",
    "event_ratio",
    "feed_per_user",
    "messages_per_user",
)


def get_distinct_senders(messages: DataFrame) -> DataFrame:
    """Return ``user_id, is_member`` with one row per sender."""
    return (
        messages.where(has_user())
        .select("user_id", F.lit(True).alias("is_member"))
        .distinct()
    )


def get_active_user_days(events: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, day`` pairs with at least one event."""
    return aggregate_by_day(events.where(has_user()), ["user_id"])


def count_shared_audience(
    feed: DataFrame, messages: DataFrame, as_of: datetime, days: int | None = 7
) -> DataFrame:
    """Return ``day, dau`` for recent feed users who sent a message at any time before ``as_of``."""
    return _count_audience(feed, messages, as_of, days, "left_semi")


def count_feed_only_audience(
    feed: DataFrame, messages: DataFrame, as_of: datetime, days: int | None = 7
) -> DataFrame:
    """Return ``day, dau`` for recent feed users who sent no message before ``as_of``."""
    return _count_audience(feed, messages, as_of, days, "left_anti")


def _count_audience(
    feed: DataFrame, messages: DataFrame, as_of: datetime, days: int | None, how: str
) -> DataFrame:
    senders = get_distinct_senders(filter_time_range(messages, None, as_of))
    user_days = get_active_user_days(filter_trailing_days(feed, as_of, days)).join(
        senders, "user_id", how
    )
    return user_days.groupBy("day").agg(F.count("*").alias("dau"))


def compute_audience_overlap(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return ``day, dau, shared, feed_only``. Membership applies retroactively to a user's earlier days."""
    return (
        aggregate_by_day(feed, ["user_id"])
        .join(get_distinct_senders(messages), "user_id", "left")
        .groupBy("day")
        .agg(F.count("user_id").alias("dau"), F.count("is_member").alias("shared"))
        .withColumn("feed_only", F.col("dau") - F.col("shared"))
    )


def segment_audience_by_adoption(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count daily feed users, segmented by when they sent their first message."""
    adoptions = messages.groupBy("user_id").agg(
        to_calendar_date(F.min("time")).alias("adopted")
    )
    adoption_day, day = F.col("adopted"), F.col("day")
    return (
        get_active_user_days(feed)
        .join(adoptions, "user_id", "left")
        .groupBy("day")
        .agg(
            F.count("*").alias("dau"),
            F.count_if(adoption_day < day).alias("adopted_before"),
            F.count_if(adoption_day == day).alias("adopted_that_day"),
            F.count_if(adoption_day > day).alias("adopted_later"),
            F.count_if(adoption_day.isNull()).alias("never_sent"),
        )
    )


def aggregate_user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Sum the counters of both logs per ``day`` and ``user_id``."""
    return aggregate_by_day(
        union_with_event_flags(feed, messages), ["user_id"], *sum_columns(*COUNTERS)
    )


def compute_service_ratios(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute feed-to-messenger user and event ratios for every day with feed rows."""
    daily_totals = (
        aggregate_user_days(feed, messages).groupBy("day").agg(*group_total_aggs())
    )
    return daily_totals.where(F.col("feed_rows") > 0).select(
        "day",
        F.col("dau").alias("feed_users"),
        "senders",
        "feed_events",
        "messages",
        safe_ratio("dau", "senders").alias("user_ratio"),
        safe_ratio("feed_events", "messages").alias("event_ratio"),
    )


def user_ratio(
    feed: DataFrame, messages: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Return feed users per sender as ``day, ratio`` for the last ``days`` complete days."""
    ratios = compute_service_ratios(
        filter_trailing_days(feed, as_of, days),
        filter_trailing_days(messages, as_of, days),
    )
    return ratios.select("day", F.col("user_ratio").alias("ratio"))


def compute_event_ratio(
    feed: DataFrame, messages: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Return feed events per message as ``day, ratio`` for the last ``days`` complete days."""
    ratios = compute_service_ratios(
        filter_trailing_days(feed, as_of, days),
        filter_trailing_days(messages, as_of, days),
    )
    return ratios.select("day", F.col("event_ratio").alias("ratio"))


def compute_events_per_user(events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``keys, day, events, users, ratio`` for either log. Rows with a null user are not counted."""
    daily_totals = aggregate_by_day(
        events,
        keys,
        F.count("user_id").alias("events"),
        F.count_distinct("user_id").alias("users"),
    )
    return daily_totals.withColumn("ratio", safe_ratio("events", "users"))


def compute_daily_app_totals(
    flagged_user_days: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute daily counts and ratios for both logs from :func:`aggregate_user_days` flagged with ``is_member``."""
    has_feed_rows = F.col("feed_rows") > 0
    daily_totals = flagged_user_days.groupBy(*keys, "day").agg(
        *group_total_aggs(),
        F.count_if(has_feed_rows & F.col("is_member")).alias("shared")
    )
    return daily_totals.withColumns(
        {
            "feed_only": F.col("dau") - F.col("shared"),
            "user_ratio": F.when(has_feed_rows, safe_ratio("dau", "senders")),
            "event_ratio": F.when(has_feed_rows, safe_ratio("feed_events", "messages")),
            "feed_per_user": safe_ratio("feed_events", "dau"),
            "messages_per_user": safe_ratio("messages", "senders"),
        }
    )


def compute_recent_app_totals(
    feed: DataFrame,
    messages: DataFrame,
    as_of: datetime,
    days: int | None = 7,
    history: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`compute_daily_app_totals` on the last ``days`` complete days, using all-time membership.

    This requires a full scan of the message log unless ``history`` provides each sender's first ``time``.
    """
    user_days = aggregate_user_days(
        filter_trailing_days(feed, as_of, days),
        filter_trailing_days(messages, as_of, days),
    )
    senders = get_distinct_senders(
        filter_time_range(messages if history is None else history, None, as_of)
    )
    return compute_daily_app_totals(user_days.join(senders, "user_id", "left"))


def select_app_metrics(totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Select the app report's six metrics by ``day``, replacing zero audience counts with null."""
    audience_counts = {
        name: F.nullif(F.col(name), F.lit(0)) for name in ("shared", "feed_only")
    }
    return totals.withColumns(audience_counts).select(*keys, "day", *APP_METRICS)
