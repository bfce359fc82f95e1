"""Two-stage aggregation used for all exact distinct user counts.

Events are first aggregated to one row per group and user, and those rows are then summed per group.
The first stage uses map-side aggregation and shuffles by both user and group, which avoids skew from
high-volume accounts, days or buckets. Both logs are aggregated as a single union, which
avoids a join and lets null grouping keys match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.numbers import total

COUNTERS = ("feed_rows", "views", "likes", "message_rows", "sent")


def is_view() -> Column:
    return F.col("action") == "view"


def is_like() -> Column:
    return F.col("action") == "like"


def has_user() -> Column:
    return F.col("user_id").isNotNull()


def view_and_like_aggs() -> list[Column]:
    """Return the ``views`` and ``likes`` aggregates for feed rows. Action names must match exactly."""
    return [F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes")]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def union_logs(feed: DataFrame, messages: DataFrame, *columns: str) -> DataFrame:
    """Union the given columns of both logs, adding ``log_name`` to identify the source."""
    return feed.select(F.lit("feed").alias("log_name"), *columns).unionByName(
        messages.select(F.lit("message").alias("log_name"), *columns)
    )


def anonymize_users(log: DataFrame) -> DataFrame:
    """Set ``user_id`` to null so aggregations that don't need user counts shuffle one row per group."""
    return log.withColumn("user_id", F.lit(None).cast("long"))


def union_with_event_flags(
    feed: DataFrame, messages: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Union both logs as ``user_id``, ``time``, ``extra_cols`` and a 0/1 flag for each of :data:`COUNTERS`.

    A message counts as ``sent`` only if it has a receiver.
    """

    def select_with_flags(log: DataFrame, **conditions: Column) -> DataFrame:
        flags = [
            F.when(conditions.get(name, F.lit(False)), 1).otherwise(0).alias(name)
            for name in COUNTERS
        ]
        return log.select("user_id", "time", *extra_cols, *flags)

    return select_with_flags(
        feed, feed_rows=F.lit(True), views=is_view(), likes=is_like()
    ).unionByName(
        select_with_flags(
            messages, message_rows=F.lit(True), sent=F.col("receiver_id").isNotNull()
        )
    )


def aggregate_by_user(events: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Sum the event flags per group and user, including null users (first stage)."""
    return events.groupBy(*group_cols, "user_id").agg(*sum_columns(*COUNTERS))


def group_total_aggs() -> list[Column]:
    """Return the aggregates to apply to the output of :func:`aggregate_by_user` (second stage).

    These cover the counters, each log's distinct users (``dau``, ``senders``) and each log's rows with
    a non-null user (``feed_events``, ``messages``).
    """
    return [
        *sum_columns(*COUNTERS),
        F.count_if(has_user() & (F.col("feed_rows") > 0)).alias("dau"),
        F.count_if(has_user() & (F.col("message_rows") > 0)).alias("senders"),
        total("feed_rows", has_user()).alias("feed_events"),
        total("message_rows", has_user()).alias("messages"),
    ]
