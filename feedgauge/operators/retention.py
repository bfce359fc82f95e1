"""Retention metrics: rolling active users, cohort retention and weekly growth accounting.

Each operator first reduces the logs to one row per user and day or week, so a window partitioned by user
holds at most one row per day, regardless of the account's event volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.clock import WEEK, to_calendar_date, slot_start
from feedgauge.functions.numbers import total
from feedgauge.operators.activity import union_logs, has_user
from feedgauge.operators.audience import get_active_user_days
from feedgauge.operators.periods import aggregate_by_slot

# Trailing window length in days for each active-user metric, including the reporting day.
AUDIENCE_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def rolling_active_users(feed: DataFrame) -> DataFrame:
    """Compute exact ``dau``, ``wau``, ``mau`` and ``stickiness`` for each day with active users.

    A user counts toward a later day through their most recent active day only. That makes the counts
    additive, so a histogram of gaps between active days can be exploded instead of the per-user rows.
    """
    max_window_days = max(AUDIENCE_WINDOW_DAYS.values())
    next_active_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    capped_gap_days = F.least(
        F.datediff(next_active_day, "day"), F.lit(max_window_days)
    )
    gap_histogram = (
        get_active_user_days(feed)
        .withColumn("reach", capped_gap_days)
        .groupBy("day", "reach")
        .count()
    )
    return (
        gap_histogram.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("reach") - 1))
        )
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            *(
                total("count", F.col("age") < window_days).alias(name)
                for name, window_days in AUDIENCE_WINDOW_DAYS.items()
            )
        )
        .where(F.col("dau") > 0)
        .withColumn("stickiness", F.try_divide("dau", "mau"))
    )


def compute_cohort_retention(feed: DataFrame, users: DataFrame) -> DataFrame:
    """Compute retention at each ``day_offset`` for cohorts defined by first active day and acquisition channel."""
    cohort_keys = ("cohort_day", "acquired_via")
    cohort_activity = (
        get_active_user_days(feed)
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
        .join(users.select("user_id", "acquired_via"), "user_id", "left")
        .groupBy(*cohort_keys, F.datediff("day", "cohort_day").alias("day_offset"))
        .agg(F.count("*").alias("active_users"))
    )
    cohort_size = F.min_by("active_users", "day_offset").over(
        Window.partitionBy(*cohort_keys)
    )
    return cohort_activity.withColumn("cohort_users", cohort_size).withColumn(
        "retention", F.try_divide("active_users", "cohort_users")
    )


def compute_weekly_growth_accounting(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count active, new, retained, returning and churned users per week across both logs."""
    events = union_logs(feed, messages, "user_id", "time").where(has_user())
    user_weeks = aggregate_by_slot(events, ["user_id"], width=WEEK)
    weeks_since_active = F.col("slot") - F.lag("slot").over(
        Window.partitionBy("user_id").orderBy("slot")
    )
    gap_histogram = (
        user_weeks.withColumn("absence", weeks_since_active)
        .groupBy("slot", "absence")
        .count()
    )

    # Copy each count into the following week as the baseline for that week's churn.
    is_current_week = F.col("shift") == 0
    weeks_since_active = F.col("absence")
    retained = total("count", is_current_week & (weeks_since_active == 1))
    return (
        gap_histogram.withColumn("shift", F.explode(F.lit([0, 1])))
        .groupBy(
            to_calendar_date(slot_start(F.col("slot") + F.col("shift"), WEEK)).alias(
                "week_start"
            )
        )
        .agg(
            total("count", is_current_week).alias("active_users"),
            total("count", is_current_week & weeks_since_active.isNull()).alias(
                "new_users"
            ),
            retained.alias("retained_users"),
            total("count", is_current_week & (weeks_since_active > 1)).alias(
                "returned_users"
            ),
            (total("count", ~is_current_week) - retained).alias("lost_users"),
        )
    )
