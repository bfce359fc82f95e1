"""Plans for user engagement analysis: retention, sessions, distributions, rankings and attribution."""

from pyspark.sql import DataFrame, SparkSession

from feedgauge.jobs.user_table import merge_user_activity
from feedgauge.operators import (
    attribution,
    distributions,
    rankings,
    retention,
    sessions,
)
from feedgauge.operators.activity import union_logs
from feedgauge.sources.tables import Warehouse
from feedgauge.workspace import new_temp_path


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness for the feed."""
    return retention.rolling_active_users(Warehouse(spark, data_dir).feed)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for daily cohorts of first-time feed users, by acquisition channel."""
    warehouse = Warehouse(spark, data_dir)
    return retention.compute_cohort_retention(warehouse.feed, warehouse.users)


def weekly_audience_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned users per week."""
    warehouse = Warehouse(spark, data_dir)
    return retention.compute_weekly_growth_accounting(
        warehouse.feed, warehouse.messages
    )


def user_activity_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the logs into the stored per-user table in weekly batches and return the table."""
    warehouse = Warehouse(spark, data_dir)
    return merge_user_activity(
        spark,
        warehouse.feed,
        warehouse.messages,
        output or new_temp_path(spark, "users"),
    ).drop("first_sent")


def user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily quantiles of events per user, for feed and messenger."""
    warehouse = Warehouse(spark, data_dir)
    events = union_logs(warehouse.feed, warehouse.messages, "user_id", "time")
    return distributions.activity_quantiles(events, ["log_name"])


def kpis_without_outlier_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feed KPIs, excluding accounts with abnormally high activity on that day."""
    return distributions.compute_kpis_without_outliers(Warehouse(spark, data_dir).feed)


def feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's feed events, ending a session after more than 30 minutes of inactivity."""
    return sessions.feed_sessions(Warehouse(spark, data_dir).feed)


def top_accounts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active accounts per day in each log."""
    warehouse = Warehouse(spark, data_dir)
    return rankings.get_top_accounts(
        union_logs(warehouse.feed, warehouse.messages, "user_id", "time"), ["log_name"]
    )


def top_posts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed posts per day."""
    return rankings.get_top_posts(Warehouse(spark, data_dir).feed)


def like_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily likes by whether they can be attributed to a preceding view."""
    return attribution.like_attribution(Warehouse(spark, data_dir).feed)


def message_reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of messages answered within a day, and their reply times."""
    return attribution.compute_reply_times(Warehouse(spark, data_dir).messages)
