"""Reconstruct point-in-time daily reports for the scheduler's recorded attempts.

Only rows received by an attempt's start time are visible to it. All attempts are computed in one pass over the logs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.addressing import format_day_period
from feedgauge.functions.clock import MICROSECOND, to_calendar_date
from feedgauge.operators import audience, digests, kpis
from feedgauge.operators.activity import aggregate_by_user, union_with_event_flags
from feedgauge.operators.changes import compute_day_over_day
from feedgauge.operators.periods import (
    join_on_day,
    start_of_day,
    filter_received_by,
    filter_time_range,
)
from feedgauge.workspace import materialize


def get_job_attempts(runs: DataFrame, job_name: str) -> DataFrame:
    """Return ``run_id, started_at`` for each attempt of the given job."""
    return runs.where(F.col("job_name") == job_name).select("run_id", "started_at")


def filter_to_attempt_range(
    attempts: DataFrame, lookback_days: int, *logs: DataFrame
) -> list[DataFrame]:
    """Filter each log to rows visible to any attempt, from midnight ``lookback_days`` days before the first one."""
    first_start, last_start = attempts.agg(
        F.min("started_at"), F.max("started_at")
    ).first()
    if first_start is None:
        return [log.limit(0) for log in logs]
    return [
        filter_received_by(
            filter_time_range(
                log, start_of_day(first_start, lookback_days), last_start
            ),
            last_start,
        )
        for log in logs
    ]


def get_latest_attempts(attempts: DataFrame) -> DataFrame:
    """Materialize ``report_day, run_id, started_at, attempts`` for each day's last attempt, whose digest is final."""
    return materialize(
        attempts.groupBy(
            F.date_sub(to_calendar_date("started_at"), 1).alias("report_day")
        )
        .agg(
            F.max(F.struct("started_at", "run_id")).alias("last"),
            F.count("*").alias("attempts"),
        )
        .select("report_day", "last.run_id", "last.started_at", "attempts")
    )


def compute_feed_snapshots(
    feed: DataFrame, latest_attempts: DataFrame, lookback_days: int
) -> DataFrame:
    """Compute daily feed metrics as of each ``report_day``'s attempt, for lookback days with visible rows."""
    (feed,) = filter_to_attempt_range(latest_attempts, lookback_days, feed)
    return kpis.with_ctr(
        _filter_visible_events(feed, latest_attempts, lookback_days)
        .groupBy("report_day", "day")
        .agg(*kpis.feed_count_aggs())
    )


def compute_app_snapshots(
    feed: DataFrame, messages: DataFrame, latest_attempts: DataFrame, lookback_days: int
) -> DataFrame:
    """Compute app metrics like :func:`compute_feed_snapshots`. Membership uses the full visible message history."""
    events = union_with_event_flags(
        *filter_to_attempt_range(latest_attempts, lookback_days, feed, messages),
        ["received_at"]
    )
    visible_at = F.greatest("received_at", F.col("time") + F.lit(MICROSECOND))
    memberships = (
        messages.dropna(subset=["user_id", "time"])
        .groupBy("user_id")
        .agg(F.min(visible_at).alias("member_since"))
    )
    user_days = (
        aggregate_by_user(
            _filter_visible_events(events, latest_attempts, lookback_days),
            "report_day",
            "day",
            "started_at",
        )
        .join(memberships, "user_id", "left")
        .withColumn("is_member", F.col("member_since") <= F.col("started_at"))
    )
    return audience.compute_daily_app_totals(user_days, ["report_day"])


def build_final_feed_digests(
    latest_attempts: DataFrame, snapshots: DataFrame, rule: str = "original"
) -> DataFrame:
    """Build final digests (``period, run_id, attempts, users, body``) from :func:`compute_feed_snapshots` output."""
    daily = snapshots.join(
        _select_report_days(latest_attempts), ["report_day", "day"], "full"
    ).fillna(0, ["dau", "views", "likes"])
    changes = compute_day_over_day(daily, rule, keys=["report_day"]).where(
        F.col("day") == F.col("report_day")
    )
    return _join_attempt_digests(
        latest_attempts, digests.render_feed_digest(changes), headline="dau"
    )


def build_final_app_digests(
    latest_attempts: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Build final digests (``period, run_id, attempts, users, body``) from :func:`compute_app_snapshots` output."""
    totals = (
        _select_report_days(latest_attempts)
        .join(snapshots, ["report_day", "day"], "left")
        .fillna(0, ["shared", "feed_only"])
    )
    return _join_attempt_digests(
        latest_attempts, digests.render_app_digest(totals), headline="shared"
    )


def _select_report_days(latest_attempts: DataFrame) -> DataFrame:
    return latest_attempts.select("report_day", F.col("report_day").alias("day"))


def _filter_visible_events(
    log: DataFrame, latest_attempts: DataFrame, lookback_days: int
) -> DataFrame:
    """Return rows in the lookback window ending on each ``report_day`` that were received by its ``started_at``."""
    lookback_day = F.explode(
        F.array(*(F.date_sub("report_day", offset) for offset in range(lookback_days)))
    )
    cutoffs = latest_attempts.select(
        "report_day", "started_at", lookback_day.alias("day")
    )
    return join_on_day(log, cutoffs).where(F.col("received_at") <= F.col("started_at"))


def _join_attempt_digests(
    latest_attempts: DataFrame, reports: DataFrame, headline: str
) -> DataFrame:
    digest_rows = reports.select(
        F.col("day").alias("report_day"),
        F.col(headline).cast("long").alias("users"),
        "body",
    )
    period = format_day_period(F.col("report_day")).alias("period")
    return latest_attempts.join(digest_rows, "report_day").select(
        period, "run_id", "attempts", "users", "body"
    )
