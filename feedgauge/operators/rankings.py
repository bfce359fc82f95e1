"""Daily top-N rankings.

Spark turns a filter on ``row_number`` into a per-task limit before the shuffle, so the task for a day
receives only the top rows from each upstream task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.operators.activity import is_view, view_and_like_aggs
from feedgauge.operators.distributions import count_daily_events_by_user
from feedgauge.operators.kpis import with_ctr
from feedgauge.operators.periods import join_on_day, aggregate_by_day
from feedgauge.workspace import materialize


def get_top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with their 1-based rank in ``place``."""
    rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("place", rank).where(F.col("place") <= top_n)


def get_top_accounts(
    events: DataFrame, keys: Sequence[str] = (), top_n: int = 10
) -> DataFrame:
    """Return each day's most active accounts and their ``share`` of its events, breaking ties by smallest id."""
    group_keys = [*keys, "day"]
    account_counts = count_daily_events_by_user(events, keys)
    totals = account_counts.groupBy(group_keys).agg(F.sum("events").alias("total"))
    top_accounts = get_top_n_per_group(
        account_counts, group_keys, [F.desc("events"), F.asc("user_id")], top_n
    )
    share = F.try_divide("events", "total").alias("share")
    return top_accounts.join(totals, group_keys).select(
        *group_keys, "place", "user_id", "events", share
    )


def get_top_posts(feed: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's most viewed posts with likes, distinct ``viewers`` and click-through rate.

    Viewers are counted in a second pass, for the top posts only. Counting them for every post
    would shuffle nearly the whole log.
    """
    viewed_posts = aggregate_by_day(
        feed.dropna(subset="post_id"), ["post_id"], *view_and_like_aggs()
    ).where(F.col("views") > 0)
    top_posts = materialize(
        get_top_n_per_group(
            viewed_posts, ["day"], [F.desc("views"), F.asc("post_id")], top_n
        )
    )
    post_reach = (
        join_on_day(feed.where(is_view()), top_posts, ["post_id"])
        .groupBy("day", "place", "post_id", "views", "likes")
        .agg(F.count_distinct("user_id").alias("viewers"))
    )
    return with_ctr(post_reach)
