"""The command line: one subcommand per job, for cron, a workflow tool or ``spark-submit``."""

import argparse
import inspect
import json
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from feedgauge.jobs import alerts, delivery, ingest, refresh, reports, user_table
from feedgauge.operators.changes import RULES
from feedgauge.plans import all_plans
from feedgauge.session import build_session
from feedgauge.sources.database import Database
from feedgauge.sources.schemas import (
    CATALOG,
    COLLECTOR_LINES,
    EVENT_DAY,
    FEED,
    MESSAGES,
    READINGS,
)
from feedgauge.sources.tables import Warehouse
from feedgauge.streaming import jobs as streams
from feedgauge.streaming.runner import Runner, read_parquet_stream

LOGS = {"feed": FEED, "message": MESSAGES}

# Each streaming job and the tables that it follows.
STREAMS = {
    "alerts": (streams.run_alerts, (FEED, MESSAGES)),
    "bucket-metrics": (streams.run_bucket_metrics, (FEED, MESSAGES)),
    "hourly-users": (streams.run_hourly_users, (FEED, MESSAGES)),
    "daily-kpis": (streams.run_daily_kpis, (FEED,)),
    "daily-audiences": (streams.run_daily_audiences, (FEED, MESSAGES)),
    "node-verdicts": (streams.run_node_verdicts, (READINGS,)),
    "silences": (streams.run_silence_notices, (READINGS,)),
    "ingest": (streams.run_ingest, (COLLECTOR_LINES,)),
}


def feed_report(spark: SparkSession, args: Namespace) -> None:
    """Publish the morning feed report."""
    feed = _create_warehouse(spark, args).feed
    reports.run_feed_report(
        spark, feed, args.as_of, args.output, args.channel, args.rule
    )


def app_report(spark: SparkSession, args: Namespace) -> None:
    """Publish the morning app report."""
    data = _create_warehouse(spark, args)
    reports.run_app_report(
        spark,
        data.feed,
        data.messages,
        args.as_of,
        args.output,
        args.channel,
        args.user_table,
    )


def alert(spark: SparkSession, args: Namespace) -> None:
    """Judge the latest closed quarter hour and publish its alerts."""
    data = _create_warehouse(spark, args)
    alerts.run_alerts(
        spark,
        data.feed,
        data.messages,
        args.as_of,
        args.output,
        args.channel,
        data.optional(CATALOG),
    )


def node_alerts(spark: SparkSession, args: Namespace) -> None:
    """Publish the alerts on the nodes' latest readings, or on all of them."""
    data = _create_warehouse(spark, args)
    if args.full:
        alerts.run_node_alerts(
            spark, data.readings, args.output, data.optional(CATALOG)
        )
    else:
        alerts.run_latest_node_alerts(
            spark, data.readings, args.as_of, args.output, data.optional(CATALOG)
        )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Publish what every recorded attempt of a job would have published."""
    data = _create_warehouse(spark, args)
    sources = (data.feed, data.messages, data.job_runs)
    if args.job == alerts.ALERT_KIND:
        options = {
            "catalog": data.optional(CATALOG),
            "gapless": args.gapless,
            "with_charts": True,
        }
        alerts.backfill_alerts(spark, *sources, args.output, args.channel, **options)
    else:
        reports.backfill_report(
            spark, args.job, *sources, args.output, args.channel, with_pictures=True
        )


def deliver(spark: SparkSession, args: Namespace) -> None:
    """Send the messages in the outbox that haven't gone out yet."""
    outcomes = delivery.deliver(
        spark, args.output, args.sender, args.since, args.connections
    )
    if failures := outcomes.dropna(subset="error").count():
        raise SystemExit(
            f"{failures} of the messages could not be sent; their receipts say why"
        )


def refresh_table(spark: SparkSession, args: Namespace) -> None:
    """Recompute the recent days of a stored metrics table."""
    data = _create_warehouse(spark, args)
    job = refresh.refresh_daily if args.table == "daily" else refresh.refresh_intraday
    job(spark, data.feed, data.messages, args.as_of, args.output, full=args.full)


def merge_users(spark: SparkSession, args: Namespace) -> None:
    """Merge new log rows into the per-user table."""
    data = _create_warehouse(spark, args)
    user_table.merge_user_activity(
        spark, data.feed, data.messages, args.output, args.since
    )


def ingest_lines(spark: SparkSession, args: Namespace) -> None:
    """Load collector lines into the two logs and the quarantine."""
    ingest.ingest_lines(
        spark, _create_warehouse(spark, args).collector_lines, args.output
    )


def extract(spark: SparkSession, args: Namespace) -> None:
    """Copy a log out of a SQL database."""
    database = Database(**json.loads(args.connection.read_text()))
    columns = dict(args.column)
    ingest.extract_log(
        spark,
        database,
        args.table,
        args.output,
        LOGS[args.log],
        columns,
        args.time_column,
        args.connections,
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that arrive in the warehouse's table folders."""
    data = _create_warehouse(spark, args)
    job, tables = STREAMS[args.job]
    extras = (
        {"catalog": data.optional(CATALOG), "with_charts": True}
        if job is streams.run_alerts
        else {}
    )
    if args.batch_bytes and len(tables) > 1:
        raise SystemExit(
            "--batch-bytes would let one log run ahead of the other; it is for jobs with one source"
        )
    sources = [
        read_parquet_stream(spark, data.path(table.name), table, args.batch_bytes)
        for table in tables
    ]
    job(*sources, Runner(args.output, args.every), **extras)
    if args.every:
        spark.streams.awaitAnyTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made plan and save its result in a new folder."""
    all_plans()[args.plan](spark, args.data, **dict(args.time)).write.parquet(
        args.output
    )


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.data, args.day_column)


def _named_time(text: str) -> tuple[str, datetime]:
    name, _, moment = text.partition("=")
    return name, datetime.fromisoformat(moment)


def build_parser() -> argparse.ArgumentParser:
    """The parser; each subcommand is named after the function that runs it."""
    parser = argparse.ArgumentParser(
        prog="feedgauge", description="Product metrics, reports and alerts on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, data: bool = True, as_of: bool = False, channel: bool = False
    ):
        sub = commands.add_parser(
            run.__name__.replace("_", "-"), help=inspect.getdoc(run)
        )
        sub.set_defaults(run=run)
        sub.add_argument("--output", required=True, help="folder to write to")
        if data:
            sub.add_argument(
                "--data",
                required=True,
                help="warehouse folder that holds the input tables",
            )
        if data and run is not query:
            sub.add_argument(
                "--day-column",
                default=EVENT_DAY,
                help="the tables' partition column of the event's day",
            )
        if as_of:
            now = datetime.now(UTC).replace(tzinfo=None)
            sub.add_argument(
                "--as-of",
                type=datetime.fromisoformat,
                default=now,
                help="run time (default: now, UTC)",
            )
        if channel:
            sub.add_argument("--channel", help="where the messages are to be delivered")
        return sub

    command(feed_report, as_of=True, channel=True).add_argument(
        "--rule", choices=RULES, default="original"
    )
    command(app_report, as_of=True, channel=True).add_argument(
        "--user-table", help="folder that merge-users keeps"
    )
    command(alert, as_of=True, channel=True)
    command(node_alerts, as_of=True).add_argument(
        "--full", action="store_true", help="replay all history"
    )
    command(merge_users).add_argument(
        "--since", type=datetime.fromisoformat, help="leave earlier weeks unread"
    )
    command(ingest_lines)

    sub = command(backfill, channel=True)
    sub.add_argument("job", choices=(*reports.REPORTS, alerts.ALERT_KIND))
    sub.add_argument(
        "--gapless",
        action="store_true",
        help="alert on empty buckets and on messenger users too",
    )

    sub = command(deliver, data=False)
    sub.add_argument(
        "--sender",
        type=pkgutil.resolve_name,
        required=True,
        help="module:function that sends a message",
    )
    sub.add_argument(
        "--since", type=date.fromisoformat, help="skip the periods before this day"
    )
    sub.add_argument("--connections", type=int, default=1)

    sub = command(refresh_table, as_of=True)
    sub.add_argument("table", choices=("daily", "intraday"))
    sub.add_argument("--full", action="store_true", help="load all history")

    sub = command(extract, data=False)
    sub.add_argument("log", choices=LOGS)
    sub.add_argument(
        "--connection",
        type=Path,
        required=True,
        help="JSON file with url, user, password and options",
    )
    sub.add_argument(
        "--table",
        required=True,
        help="table name, or a parenthesised query with an alias",
    )
    sub.add_argument(
        "--column",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "IN_DATABASE"),
    )
    sub.add_argument(
        "--time-column",
        default='"time"',
        help="SQL text of the column that divides the read",
    )
    sub.add_argument("--connections", type=int, default=8)

    sub = command(stream)
    sub.add_argument("job", choices=STREAMS)
    sub.add_argument(
        "--every",
        help="keep running with this interval, such as '1 minute' (default: catch up and stop)",
    )
    sub.add_argument(
        "--batch-bytes",
        type=int,
        help="work a backlog off in batches of about this size",
    )

    sub = command(query)
    sub.add_argument(
        "plan", choices=all_plans(), metavar="plan", help="one of: %(choices)s"
    )
    sub.add_argument(
        "--time",
        type=_named_time,
        action="append",
        default=[],
        help="such as cutoff=2025-03-31",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.run(build_session(master=args.master), args)
