"""Test the streaming jobs. Each `deliver` call starts a new run, so every batch also exercises a restart."""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedgauge.jobs.alerts import run_alerts
from feedgauge.operators import bands
from feedgauge.operators.series import NODE_METRIC_KEYS
from feedgauge.session import STREAMING_SETTINGS
from feedgauge.sinks.outbox import Outbox
from feedgauge.sources.schemas import (
    CATALOG,
    COLLECTOR_LINES,
    FEED,
    LONG,
    MESSAGES,
    READINGS,
    TIMESTAMP_NTZ,
    Table,
    build_schema,
)
from feedgauge.streaming import jobs
from feedgauge.streaming.buckets import LatenessPolicy
from feedgauge.streaming.runner import Runner, read_parquet_stream
from tests.tables import make_arrow_table, assert_same_rows, at, make_df

# The streams run in America/New_York, where this hour is skipped by the DST transition.
START = at("2025-03-09 02:00")


def minute(offset: float):
    return START + timedelta(minutes=offset)


class StreamHarness:
    """Test harness that runs a streaming job with one input directory per table."""

    def __init__(self, spark, base_dir: Path, job: Callable, *tables: Table):
        self.job = job
        self.tables = tables
        self.runner = Runner(str(base_dir / "output"))
        self.inboxes = {
            table.name: base_dir / f"{table.name}.parquet" for table in tables
        }
        for input_dir in self.inboxes.values():
            input_dir.mkdir()
        self.sources = [
            read_parquet_stream(spark, str(self.inboxes[table.name]), table)
            for table in tables
        ]

    def drop(self, table: Table, rows: list[dict]) -> None:
        input_dir = self.inboxes[table.name]
        pq.write_table(make_arrow_table(table, rows), input_dir / "_incomplete")
        (input_dir / "_incomplete").rename(
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
        )

    def deliver(self, *rows_per_table: list[dict]):
        for table, rows in zip(self.tables, rows_per_table):
            self.drop(table, rows)
        return self.job(*self.sources, self.runner)


@pytest.fixture
def stream(spark, configure, tmp_path):
    configure("spark.sql.shuffle.partitions", 2)
    configure("spark.sql.session.timeZone", "America/New_York")
    return partial(StreamHarness, spark, tmp_path)


def make_event(
    user_id, event_minute: float, delay: float = 0, action: str = "view"
) -> dict:
    return {
        "user_id": user_id,
        "receiver_id": 0,
        "action": action,
        "time": minute(event_minute),
        "received_at": minute(event_minute + delay),
    }


def make_reading(
    node_id: int,
    event_minute: float,
    value: float | None = 1.0,
    arrival: float | None = None,
) -> dict:
    received_at = minute(event_minute if arrival is None else arrival)
    return {
        "node_id": node_id,
        "metric": "load",
        "ts": minute(event_minute),
        "value": value,
        "received_at": received_at,
    }


@pytest.mark.parametrize(
    "state_settings", [{}, STREAMING_SETTINGS], ids=["heap", "disk"]
)
def test_bucket_is_emitted_once_on_close(spark, stream, state_settings):
    harness = stream(jobs.run_bucket_metrics, FEED, MESSAGES)
    harness.runner = Runner(harness.runner.output, state_settings=state_settings)
    future_dated_event = make_event(8, 600, delay=-590)
    harness.deliver(
        [
            make_event(1, 0),
            make_event(None, 1),
            future_dated_event,
            make_event(5, 44.99),
        ],
        [make_event(9, 2), make_event(9, 16)],
    )
    assert harness.runner.read(spark, jobs.BUCKET_METRICS).isEmpty()

    at_lateness_limit = make_event(1, 14.99, delay=30, action="like")
    past_lateness_limit = make_event(3, 14.99, delay=30.01)
    harness.deliver([at_lateness_limit, past_lateness_limit, make_event(5, 45)])
    first_bucket = (minute(0), 1, 1, 2, 0.5, 1)
    assert_same_rows(harness.runner.read(spark, jobs.BUCKET_METRICS), [first_bucket])

    harness.deliver([make_event(4, 1, delay=60)], [make_event(9, 75)])
    assert_same_rows(
        harness.runner.read(spark, jobs.BUCKET_METRICS),
        [first_bucket, (minute(30), 1, 0, 1, 0.0, 0)],
    )


def test_lateness_slack_accepts_events_from_lagging_source(spark, stream):
    harness = stream(
        partial(
            jobs.run_bucket_metrics,
            lateness=LatenessPolicy(slack=timedelta(minutes=10)),
        ),
        FEED,
        MESSAGES,
    )
    harness.deliver([make_event(1, 0), make_event(1, 54)])
    harness.deliver([make_event(1, 55)], [make_event(9, 5)])
    assert_same_rows(
        harness.runner.read(spark, jobs.BUCKET_METRICS).select("ts", "sent"),
        [(minute(0), 1)],
    )


def test_hourly_users_are_counted_across_both_logs(spark, stream):
    harness = stream(jobs.run_hourly_users, FEED, MESSAGES)
    harness.deliver(
        [make_event(1, 0), make_event(2, 20)], [make_event(1, 20), make_event(3, 20)]
    )
    harness.deliver([make_event(1, 105), make_event(None, 500)])
    windows = [(-45, 1, 1), (-30, 4, 3), (-15, 4, 3), (0, 4, 3), (15, 3, 3)]
    assert_same_rows(
        harness.runner.read(spark, jobs.HOURLY_USERS),
        [(minute(start), *counts) for start, *counts in windows],
    )


@pytest.mark.parametrize("rows_per_call", [3, 10_000])
def test_verdicts_match_batch_replay_of_accepted_readings_and_state_is_bounded(
    spark, stream, configure, rows_per_call
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_call)
    values = [10, 12, 11, 13, 12, 14, 11, 40, 12, None, 11, 13, 12, 12, 14, 11, 2, 12]
    accepted = [
        make_reading(node_id, 15 * n, value)
        for n, value in enumerate(values)
        for node_id in (-1, 0, 1, 2**62 + 1)
    ]
    correction = make_reading(0, 15, 99, arrival=20)
    late_reading = make_reading(1, 50, 99, arrival=140)

    harness = stream(jobs.run_node_verdicts, READINGS)
    harness.deliver([correction, *reversed(accepted[:12]), accepted[0]])
    harness.deliver([*accepted[8:40]])
    harness.deliver([late_reading, *accepted[40:]])

    verdicts = harness.runner.read(spark, jobs.NODE_VERDICTS)
    assert_same_rows(
        verdicts,
        bands.replay(make_df(spark, READINGS, accepted), NODE_METRIC_KEYS).select(
            verdicts.columns
        ),
    )
    assert verdicts.where("is_alert").count() == 8
    state = spark.read.format("statestore").load(
        f"{harness.runner.output}/progress/{jobs.NODE_VERDICTS.name}"
    )
    assert (
        sum(len(row.value.groupState.ts) for row in state.collect())
        == 4 * bands.DEFAULT_DETECTOR.memory
    )


def test_single_node_metrics_are_balanced_across_partitions_with_rocksdb_state(
    spark, stream
):
    harness = stream(jobs.run_node_verdicts, READINGS)
    query = harness.deliver(
        [{**make_reading(1, 0), "metric": f"gauge {n}"} for n in range(100)]
    )
    state = spark.read.format("statestore").load(
        f"{harness.runner.output}/progress/{jobs.NODE_VERDICTS.name}"
    )
    assert [
        30 < row["count"] < 70
        for row in state.groupBy("partition_id").count().collect()
    ] == [True, True]
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )


@pytest.mark.parametrize("job", [jobs.run_daily_kpis, jobs.run_daily_audiences])
def test_sparse_user_ids_use_one_state_row_per_shard(stream, job):
    tables = [FEED] if job is jobs.run_daily_kpis else [FEED, MESSAGES]
    query = stream(partial(job, shards=4), *tables).deliver(
        [make_event(n * 2**50, 0) for n in range(500)]
    )
    assert (
        max(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        == 4
    )


def test_alert_is_published_exactly_once_when_batch_is_replayed(
    spark, stream, monkeypatch
):
    catalog = make_df(
        spark, CATALOG, [{"metric": "views", "display_name": "Posts viewed"}]
    )
    harness = stream(partial(jobs.run_alerts, catalog=catalog), FEED, MESSAGES)
    harness.deliver([make_event(1, 15 * n) for n in range(7)])

    original_publish = Outbox.publish_periods

    def publish_and_fail(*args):
        original_publish(*args)
        raise OSError("stopped before progress was saved")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped before progress"
    ):
        patch.setattr(Outbox, "publish_periods", publish_and_fail)
        harness.deliver([*[make_event(1, 105)] * 3, make_event(1, 150)])
    harness.deliver()

    (message,) = Outbox(spark, harness.runner.output).messages().collect()
    assert (message.kind, message.period, message.format, message.silent) == (
        "alert",
        "202503090345",
        "html",
        True,
    )
    assert "Posts viewed" in message.body and "+200.00%" in message.body


def test_streaming_alert_message_and_chart_match_scheduled_job(spark, stream, tmp_path):
    historical_events = [make_event(1, -26 * 60 - 1), make_event(1, -26 * 60)]
    rows = [
        *historical_events,
        *(make_event(1, 15 * n) for n in range(7)),
        *[make_event(1, 105)] * 3,
        make_event(1, 120),
        make_event(1, 165),
    ]
    harness = stream(partial(jobs.run_alerts, with_charts=True), FEED, MESSAGES)
    harness.deliver(rows[:8])
    harness.deliver(rows[8:])

    streaming_outbox = Outbox(spark, harness.runner.output)
    scheduled_outbox = Outbox(spark, str(tmp_path / "scheduled"))
    run_alerts(
        spark,
        make_df(spark, FEED, rows),
        make_df(spark, MESSAGES, []),
        minute(120),
        scheduled_outbox.folder,
    )
    assert scheduled_outbox.charts().count() == 3 * 9
    assert_same_rows(streaming_outbox.charts(), scheduled_outbox.charts())
    assert_same_rows(streaming_outbox.messages(), scheduled_outbox.messages())


def test_silence_notice_requires_over_one_hour_without_heartbeat(spark, stream):
    harness = stream(jobs.run_silence_notices, READINGS)

    def read_notices():
        details_schema = build_schema(
            node_id=LONG, last_seen=TIMESTAMP_NTZ, overdue_at=TIMESTAMP_NTZ
        )
        return (
            Outbox(spark, harness.runner.output)
            .messages(details_schema)
            .select(details_schema.names)
        )

    harness.deliver(
        [
            make_reading(1, 0),
            make_reading(2, 0),
            make_reading(3, 0),
            make_reading(1, 60),
        ]
    )
    assert read_notices().isEmpty()
    harness.deliver([make_reading(2, 60), make_reading(1, 60.001)])
    assert_same_rows(read_notices(), [(3, minute(0), minute(60))])
    harness.deliver([make_reading(3, 61), make_reading(1, 121), make_reading(1, 121)])
    expected = [
        (3, minute(0), minute(60)),
        (2, minute(60), minute(120)),
        (1, minute(60.001), minute(120.001)),
    ]
    assert_same_rows(read_notices(), expected)


def test_heartbeat_timeout_has_microsecond_precision(spark, stream):
    def make_heartbeat(node_id: int, micros: int) -> dict:
        return {
            **make_reading(node_id, 0),
            "received_at": START + timedelta(microseconds=micros),
        }

    harness = stream(jobs.run_silence_notices, READINGS)
    hour_micros = 3600 * 10**6
    harness.deliver(
        [
            make_heartbeat(1, 0),
            make_heartbeat(2, 499),
            make_heartbeat(3, 500),
            make_heartbeat(4, hour_micros + 500),
        ]
    )
    harness.deliver([make_heartbeat(3, hour_micros + 500)])
    notices = Outbox(spark, harness.runner.output).messages(build_schema(node_id=LONG))
    assert_same_rows(notices.select("node_id"), [(1,), (2,)])


def test_heartbeat_sessions_are_merged_before_shuffle(stream, capsys):
    stream(jobs.run_silence_notices, READINGS).deliver([make_reading(1, 0)]).explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "MergingSessions" in pre_shuffle_plan


NINTH = date(2025, 3, 9)
TENTH = date(2025, 3, 10)
NEXT_DAY = 24 * 60


def test_late_events_update_only_affected_daily_kpis(spark, stream):
    harness = stream(jobs.run_daily_kpis, FEED)
    harness.deliver(
        [
            make_event(1, 0),
            make_event(1, 0),
            make_event(None, NEXT_DAY, action="like"),
            {**make_event(5, 0), "time": None},
        ]
    )
    unaffected_files = list(
        Path(harness.runner.path(jobs.DAILY_KPIS), f"day={TENTH}").iterdir()
    )
    harness.deliver(
        [make_event(1, 5, delay=9999, action="like"), make_event(2, 5, delay=9999)]
    )
    assert_same_rows(
        harness.runner.read(spark, jobs.DAILY_KPIS),
        [(NINTH, 2, 3, 1, 0.333), (TENTH, 0, 0, 1, None)],
    )
    assert all(path.exists() for path in unaffected_files)


def test_batch_size_limit_splits_backlog_into_micro_batches(spark, stream):
    harness = stream(jobs.run_daily_kpis, FEED)
    harness.sources = [
        read_parquet_stream(spark, str(harness.inboxes[FEED.name]), FEED, batch_bytes=1)
    ]
    harness.drop(FEED, [make_event(1, 0)])
    assert (
        len(harness.deliver([make_event(1, 1), make_event(2, 1)]).recentProgress) == 2
    )
    assert_same_rows(
        harness.runner.read(spark, jobs.DAILY_KPIS), [(NINTH, 2, 3, 0, 0.0)]
    )


def test_stream_with_trigger_interval_keeps_running(spark, stream):
    harness = stream(jobs.run_daily_kpis, FEED)
    harness.runner = Runner(harness.runner.output, interval="200 milliseconds")
    query = harness.deliver([make_event(1, 0)])
    try:
        query.processAllAvailable()
        harness.drop(FEED, [make_event(2, 0)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        harness.runner.read(spark, jobs.DAILY_KPIS), [(NINTH, 2, 2, 0, 0.0)]
    )


def test_first_message_reclassifies_user_on_all_active_days(spark, stream):
    harness = stream(jobs.run_daily_audiences, FEED, MESSAGES)
    feed_events = [
        make_event(user_id, event_minute)
        for user_id in (-1, 1023, 2**63 - 1, None)
        for event_minute in (0, 0, NEXT_DAY)
    ]
    harness.deliver(feed_events, [make_event(7, 0), make_event(None, 0)])
    assert_same_rows(
        harness.runner.read(spark, jobs.DAILY_AUDIENCES), [(NINTH, 0, 3), (TENTH, 0, 3)]
    )
    harness.deliver(
        [make_event(7, -NEXT_DAY), make_event(1023, 5)],
        [{**make_event(-1, 0), "time": None}],
    )
    expected = [(date(2025, 3, 8), 1, 0), (NINTH, 1, 2), (TENTH, 1, 2)]
    assert_same_rows(harness.runner.read(spark, jobs.DAILY_AUDIENCES), expected)
