"""Daily feed KPIs: users, views, likes and click-through rate."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.clock import DAY, truncate_to_slot
from feedgauge.functions.numbers import safe_ratio
from feedgauge.operators.activity import (
    has_user,
    is_like,
    is_view,
    sum_columns,
    view_and_like_aggs,
)
from feedgauge.operators.periods import (
    filter_day,
    aggregate_by_day,
    filter_trailing_days,
)
from feedgauge.operators.task_sizes import compute_num_partitions

FEED_METRICS = ("dau", "likes", "views", "ctr")
REPORT_TIME_OF_DAY = timedelta(hours=11)

# The bit each cube dimension sets in the ``rolled_up`` bitmask when it is rolled up.
CUBE_FLAGS = {"os": 4, "country": 2, "acquired_via": 1}


def feed_count_aggs() -> list[Column]:
    """Return feed aggregate expressions for exact ``dau`` (across all actions), ``views`` and ``likes``."""
    return [F.count_distinct("user_id").alias("dau"), *view_and_like_aggs()]


def with_ctr(counts: DataFrame) -> DataFrame:
    """Add ``ctr``: likes per view rounded to three decimal places, or null when there are no views."""
    return counts.withColumn("ctr", safe_ratio("likes", "views"))


def daily_feed_kpis(feed: DataFrame) -> DataFrame:
    """Return ``day, dau, views, likes, ctr`` for each day with feed rows. Rows are not deduplicated."""
    return with_ctr(aggregate_by_day(feed, [], *feed_count_aggs()))


def compute_feed_kpis(feed: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Return daily KPIs for the last ``days`` complete days."""
    return daily_feed_kpis(filter_trailing_days(feed, as_of, days))


def compute_feed_kpis_for_day(
    feed: DataFrame, as_of: datetime, days_ago: int = 1
) -> DataFrame:
    """Return KPIs for one day, yesterday by default. The result is empty if that day has no feed rows."""
    return daily_feed_kpis(filter_day(feed, as_of, days_ago))


def compute_restatements(
    feed: DataFrame, report_time: timedelta = REPORT_TIME_OF_DAY
) -> DataFrame:
    """Compare each day's final KPIs with those from the rows received by the next morning's report cutoff."""
    cutoff = truncate_to_slot("time", DAY) + F.lit(DAY + report_time)
    is_on_time = F.col("in_time")
    user_days = aggregate_by_day(
        feed.withColumn("in_time", F.col("received_at") <= cutoff),
        ["user_id"],
        F.bool_or(is_on_time).alias("reported"),
        F.count_if(is_on_time & is_view()).alias("reported_views"),
        F.count_if(is_on_time & is_like()).alias("reported_likes"),
        *view_and_like_aggs(),
    )
    daily_totals = user_days.groupBy("day").agg(
        F.count_if(has_user() & F.col("reported")).alias("reported_dau"),
        *sum_columns("reported_views", "reported_likes"),
        F.count("user_id").alias("dau"),
        *sum_columns("views", "likes"),
    )
    reported_kpis = F.array("reported_dau", "reported_views", "reported_likes")
    return daily_totals.withColumn(
        "restated", reported_kpis != F.array("dau", "views", "likes")
    )


def build_kpi_cube(feed: DataFrame, users: DataFrame) -> DataFrame:
    """Build a cube of daily KPIs over os, country and acquisition channel.

    ``rolled_up`` is a bitmask of :data:`CUBE_FLAGS` for the rolled-up dimensions, which distinguishes a subtotal
    from a null dimension value. A user may appear under several operating systems and countries, so those
    are rolled up per user. A user has only one channel, so that is rolled up on the small aggregated result.
    The rollups expand each user activity row into four, so the partition count scales with the size of the feed.
    """
    group_keys = ("day", "rolled_up", *CUBE_FLAGS)
    user_activity = (
        aggregate_by_day(feed, ["user_id", "os", "country"], *view_and_like_aggs())
        .repartition(compute_num_partitions(feed), "user_id")
        .join(users.select("user_id", "acquired_via"), "user_id", "left")
        .withColumn("rolled_up", F.lit(0))
    )
    by_channel = (
        _with_rollup_rows(_with_rollup_rows(user_activity, "os"), "country")
        .groupBy(*group_keys, "user_id")
        .agg(*sum_columns("views", "likes"))
        .groupBy(*group_keys)
        .agg(F.count("user_id").alias("dau"), *sum_columns("views", "likes"))
    )
    grouped = _with_rollup_rows(by_channel, "acquired_via").groupBy(*group_keys)
    return with_ctr(grouped.agg(*sum_columns("dau", "views", "likes")))


def _with_rollup_rows(df: DataFrame, column: str) -> DataFrame:
    """Emit each row twice: unchanged, and with ``column`` set to null and flagged in ``rolled_up``."""
    flag = F.col("flag")
    exploded = df.withColumn("flag", F.explode(F.lit([0, CUBE_FLAGS[column]])))
    updates = {
        column: F.when(flag == 0, F.col(column)),
        "rolled_up": F.col("rolled_up") + flag,
    }
    return exploded.withColumns(updates).drop("flag")
