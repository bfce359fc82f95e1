"""Jobs that build the daily feed and app reports from the logs and publish them to the outbox.

Each publishes one digest and its chart to the period partition for the day before ``as_of``. A rerun
overwrites only that partition.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from feedgauge.functions.addressing import format_day_period
from feedgauge.functions.clock import to_calendar_date, instant
from feedgauge.jobs.user_table import UserTable
from feedgauge.operators import attempts, audience, charts, digests, kpis
from feedgauge.operators.changes import compute_day_over_day
from feedgauge.operators.drawings import render_empty_chart, draw
from feedgauge.operators.periods import start_of_day
from feedgauge.sinks.outbox import Outbox
from feedgauge.sources.schemas import (
    DATE,
    DOUBLE,
    FEED,
    JOB_RUNS,
    LONG,
    MESSAGES,
    STRING,
    build_schema,
)
from feedgauge.sources.tables import Source, load_table
from feedgauge.workspace import checkpoint_dataframe

REPORTS = ("feed", "app")
CHART_DAYS = 7

# Extra columns that backfilled digests add to the base message schema.
BACKFILL_DETAILS = build_schema(run_id=LONG, attempts=LONG, users=LONG)
# Columns for a backfilled digest's chart points and rendered SVG.
PICTURE_DETAILS = build_schema(
    points=ArrayType(build_schema(panel=STRING, day=DATE, y=DOUBLE)),
    picture=BinaryType(),
)


def report_period(as_of: datetime) -> str:
    """Return the outbox period for a report that runs at ``as_of``."""
    return f"{start_of_day(as_of, 1):%Y%m%d}"


def run_feed_report(
    spark: SparkSession,
    feed: Source,
    as_of: datetime,
    output: str,
    channel: str | None = None,
    rule: str = "original",
) -> DataFrame:
    """Publish yesterday's feed KPIs and the weekly trend chart; return the KPIs with day-over-day changes."""
    kpis_df = checkpoint_dataframe(
        kpis.compute_feed_kpis(load_table(spark, feed, FEED), as_of)
    )
    changes_df = compute_day_over_day(kpis_df, rule).where(
        F.col("day") == to_calendar_date(instant(start_of_day(as_of, 1)))
    )

    outbox = Outbox(spark, output)
    period = report_period(as_of)
    outbox.publish_chart(charts.build_feed_trend(kpis_df), "feed", period)
    outbox.publish(
        digests.render_feed_digest(changes_df).select("body"), "feed", period, channel
    )
    return changes_df


def run_app_report(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    as_of: datetime,
    output: str,
    channel: str | None = None,
    user_table: str | None = None,
) -> DataFrame:
    """Publish app metrics for the week's last active day and the weekly trend chart; return the digest.

    If a ``user_table`` path is given, messenger users come from that table plus any messages not yet merged
    into it, instead of the full message history. The metrics are the same even if the table is stale.
    """
    feed = load_table(spark, feed, FEED)
    messages = load_table(spark, messages, MESSAGES)
    history = (
        UserTable.open(spark, user_table).sending_history(messages)
        if user_table
        else None
    )
    metrics_df = checkpoint_dataframe(
        audience.select_app_metrics(
            audience.compute_recent_app_totals(feed, messages, as_of, history=history)
        )
    )
    digest_df = digests.render_app_digest(metrics_df.orderBy(F.desc("day")).limit(1))

    outbox = Outbox(spark, output)
    period = report_period(as_of)
    outbox.publish_chart(charts.build_app_trend(metrics_df), "app", period)
    outbox.publish(digest_df.select("body"), "app", period, channel)
    return digest_df


def backfill_report(
    spark: SparkSession,
    report: str,
    feed: Source,
    messages: Source,
    job_runs: Source,
    output: str,
    channel: str | None = None,
    with_pictures: bool = False,
) -> None:
    """Publish the ``feed`` or ``app`` digest for every day in the scheduler's run history.

    Each day uses the digest from its latest attempt, built from the rows that had arrived by then. The
    output depends only on the inputs, so an interrupted backfill is safe to rerun.

    ``with_pictures`` stores the weekly trend chart in the digest row, as :data:`PICTURE_DETAILS`, so
    the text and image are always overwritten together.
    """
    if report not in REPORTS:
        raise ValueError(f"Unknown report {report!r}; choose from {REPORTS}")
    feed = load_table(spark, feed, FEED)
    latest_attempts_df = attempts.get_latest_attempts(
        attempts.get_job_attempts(load_table(spark, job_runs, JOB_RUNS), report)
    )
    if report == "feed":
        snapshots_df = checkpoint_dataframe(
            attempts.compute_feed_snapshots(
                feed, latest_attempts_df, CHART_DAYS if with_pictures else 2
            )
        )
        digests_df = attempts.build_final_feed_digests(latest_attempts_df, snapshots_df)
        points_df = charts.build_daily_trend(
            snapshots_df, charts.FEED_PANELS, ["report_day"]
        )
    else:
        messages = load_table(spark, messages, MESSAGES)
        snapshots_df = checkpoint_dataframe(
            attempts.compute_app_snapshots(
                feed, messages, latest_attempts_df, CHART_DAYS if with_pictures else 1
            )
        )
        digests_df = attempts.build_final_app_digests(latest_attempts_df, snapshots_df)
        points_df = charts.build_daily_trend(
            audience.select_app_metrics(snapshots_df, ["report_day"]),
            charts.APP_PANELS,
            ["report_day"],
        )
    output_df = (
        _with_chart_images(digests_df, points_df) if with_pictures else digests_df
    )
    Outbox(spark, output).publish_periods(output_df, report, channel)


def _with_chart_images(digests_df: DataFrame, points_df: DataFrame) -> DataFrame:
    points_df = points_df.withColumn("period", format_day_period(F.col("report_day")))
    sorted_points = F.sort_array(
        F.collect_list(F.struct("panel", to_calendar_date("x").alias("day"), "y"))
    )
    return (
        digests_df.join(
            points_df.groupBy("period").agg(sorted_points.alias("points")),
            "period",
            "left",
        )
        .join(draw(points_df, ["period"]), "period", "left")
        .withColumn("points", F.coalesce("points", F.array()))
        .withColumn("picture", F.coalesce("svg", render_empty_chart()).cast("binary"))
        .drop("svg")
    )
