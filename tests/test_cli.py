"""Tests that CLI commands dispatch to the right jobs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedgauge import cli
from feedgauge.jobs.delivery import get_pending_messages
from feedgauge.plans import all_plans
from feedgauge.sinks.outbox import Outbox
from feedgauge.sources import schemas
from tests.small_logs import AS_OF, FEED_ROWS, MESSAGE_ROWS
from tests.tables import QUARTER_HOUR, make_arrow_table, write_table

AS_OF_ARGS = ["--as-of", str(AS_OF)]


@pytest.fixture(scope="module")
def warehouse(tmp_path_factory):
    """Create a warehouse with no catalog, where the latest bucket and the latest reading trigger alerts."""
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    baseline_views = [
        {"user_id": 1, "action": "view", "time": AS_OF - QUARTER_HOUR * lag}
        for lag in range(1, 9)
    ]
    readings = [
        {
            "node_id": 1,
            "metric": "load",
            "ts": AS_OF - QUARTER_HOUR * lag,
            "value": min(lag, 1),
        }
        for lag in range(8)
    ]
    job_runs = [
        {"run_id": n, "job_name": job, "started_at": AS_OF}
        for n, job in enumerate(("alert", "app"))
    ]
    write_table(warehouse_dir, schemas.FEED, FEED_ROWS + baseline_views)
    write_table(warehouse_dir, schemas.MESSAGES, MESSAGE_ROWS)
    write_table(warehouse_dir, schemas.READINGS, readings)
    write_table(warehouse_dir, schemas.JOB_RUNS, job_runs)
    write_table(
        warehouse_dir, schemas.COLLECTOR_LINES, [{"line_id": 1, "received_at": AS_OF}]
    )
    return warehouse_dir


def run(spark, *argv) -> None:
    args = cli.build_parser().parse_args([str(arg) for arg in argv])
    args.run(spark, args)


@pytest.mark.parametrize(
    ("command", "kind"),
    [
        (["feed-report", *AS_OF_ARGS, "--rule", "symmetric"], "feed"),
        (["app-report", *AS_OF_ARGS], "app"),
        (["alert", *AS_OF_ARGS], "alert"),
        (["node-alerts", "--full"], "node_alert"),
        (["node-alerts", "--as-of", AS_OF + QUARTER_HOUR], "node_alert"),
        (["backfill", "app"], "app"),
        (["backfill", "alert"], "alert"),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else value,
)
def test_publishing_commands(spark, warehouse, tmp_path, command, kind):
    run(spark, *command, "--data", warehouse, "--output", tmp_path)
    assert {
        message.kind for message in Outbox(spark, str(tmp_path)).messages().collect()
    } == {kind}


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        (["refresh-table", "daily", *AS_OF_ARGS], "", 3),
        (["refresh-table", "daily", *AS_OF_ARGS, "--full"], "", 4),
        (["merge-users"], "copy_b/users", 6),
        (["ingest-lines"], "quarantine.parquet", 1),
        (["query", "feed_trend_series", "--time", f"as_of={AS_OF}"], "", 12),
    ],
)
def test_table_commands(spark, warehouse, tmp_path, command, table, rows):
    run(spark, *command, "--data", warehouse, "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out" / table)).count() == rows


def test_deliver_command_fails_until_all_messages_are_sent(spark, warehouse, tmp_path):
    run(spark, "node-alerts", "--full", "--data", warehouse, "--output", tmp_path)
    with pytest.raises(SystemExit, match="1 of the messages"):
        run(spark, "deliver", "--output", tmp_path, "--sender", "json:dumps")
    run(spark, "deliver", "--output", tmp_path, "--sender", "builtins:repr")
    assert get_pending_messages(spark, str(tmp_path)).isEmpty()


def test_stream_command_processes_available_data_and_stops(spark, tmp_path):
    source_dir = tmp_path / "feed_actions.parquet"
    source_dir.mkdir()
    pq.write_table(
        make_arrow_table(schemas.FEED, FEED_ROWS), source_dir / "first.parquet"
    )
    run(spark, "stream", "daily-kpis", "--data", tmp_path, "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out" / "daily_kpis")).count() == 6


def test_every_plan_is_listed_and_documented():
    plans = all_plans()
    assert {"feed_daily_report", "anomaly_replay", "user_churn_scores"} <= set(plans)
    assert all(plan.__doc__ for plan in plans.values())
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name for name in (*plans, *cli.STREAMS) if f"| `{name}` |" not in query_docs
    ] == []
