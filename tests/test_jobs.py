"""Tests for the outputs of the scheduled jobs, their idempotency and their recovery from failures."""

from datetime import date, timedelta
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from feedgauge.jobs import alerts, refresh, reports
from feedgauge.jobs.user_table import (
    UserTable,
    build_user_activity,
    merge_user_activity,
)
from feedgauge.operators import digests
from feedgauge.sinks.outbox import Outbox
from feedgauge.sources.schemas import CATALOG, FEED, JOB_RUNS, MESSAGES, READINGS
from feedgauge.sources.tables import SchemaError
from tests.small_logs import AS_OF, FEED_ROWS, MESSAGE_ROWS
from tests.tables import (
    QUARTER_HOUR,
    assert_same_rows,
    at,
    make_df,
    collect_sorted_rows,
    write_table,
)

DAY = timedelta(days=1)
LAST_BUCKET = at("2024-03-10 10:45")
VIEWS_CATALOG_ENTRY = {
    "metric": "views",
    "display_name": "Views <all> & more",
    "channel": "product",
    "dashboard_url": "https://example.invalid/?a=1&b=2",
}


def snapshot_files(folder: Path) -> dict[Path, int]:
    mtimes = {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}
    assert mtimes
    return mtimes


def views(*counts: int, delay: timedelta = timedelta(0)) -> list[dict]:
    """Build view events for one user, with one count per consecutive bucket, ending at the last closed bucket."""
    times = [
        LAST_BUCKET - QUARTER_HOUR * lag
        for lag, count in enumerate(reversed(counts))
        for _ in range(count)
    ]
    return [
        {"user_id": 1, "action": "view", "time": time, "received_at": time + delay}
        for time in times
    ]


def attempts(spark, job_name: str, *start_times: str):
    rows = [
        {"run_id": n, "job_name": job_name, "started_at": at(start)}
        for n, start in enumerate(start_times)
    ]
    return make_df(spark, JOB_RUNS, rows)


@pytest.fixture
def outbox(spark, tmp_path):
    return Outbox(spark, str(tmp_path / "out"))


@pytest.fixture(scope="module")
def feed(spark):
    return make_df(spark, FEED, FEED_ROWS)


@pytest.fixture(scope="module")
def messages(spark):
    return make_df(spark, MESSAGES, MESSAGE_ROWS)


@pytest.fixture(scope="module")
def no_messages(spark):
    return make_df(spark, MESSAGES, [])


def test_feed_report_publishes_one_silent_digest_with_chart(spark, tmp_path, outbox):
    reports.run_feed_report(
        spark, write_table(tmp_path, FEED, FEED_ROWS), AS_OF, outbox.folder, "team"
    )
    body = (
        "Feed report for <b>2024-03-09</b>\n\n"
        "Active users: <b>4</b> (up 50.00%)\n"
        "Likes: <b>2</b> (up 50.00%)\n"
        "Views: <b>3</b> (up 33.33%)\n"
        "Click-through rate: <b>0.667</b> (up 25.04%)"
    )
    assert_same_rows(
        outbox.messages(), [("feed", "20240309", None, "team", body, "html", True)]
    )
    dau_points = (
        outbox.chart("feed", "20240309").where("panel = 'dau'").select("x", "y")
    )
    assert_same_rows(
        dau_points,
        [(at("2024-03-03"), 1.0), (at("2024-03-08"), 2.0), (at("2024-03-09"), 4.0)],
    )
    assert outbox.charts().count() == 12


def test_app_report_publishes_one_digest_with_chart(spark, feed, messages, outbox):
    reports.run_app_report(spark, feed, messages, AS_OF, outbox.folder)
    (message,) = outbox.messages().collect()
    assert (message.kind, message.period, message.channel) == (
        "app",
        "20240309",
        "default",
    )
    bold_values = [part.partition("</b>")[0] for part in message.body.split("<b>")[1:]]
    assert bold_values == ["2024-03-09", "2", "2", "2", "1.667", "1.25", "1.5"]
    assert outbox.chart("app", "20240309").count() == 18


def test_rerun_overwrites_only_its_own_period(spark, feed, messages, outbox):
    reports.run_feed_report(spark, feed, AS_OF - DAY, outbox.folder)
    reports.run_app_report(spark, feed, messages, AS_OF, outbox.folder)
    files_before = snapshot_files(Path(outbox.folder))

    reports.run_feed_report(spark, feed, AS_OF, outbox.folder, "first try")
    reports.run_feed_report(
        spark, feed, AS_OF + timedelta(minutes=5), outbox.folder, "retry"
    )
    assert_same_rows(
        outbox.messages().select("kind", "period", "channel"),
        [
            ("feed", "20240308", "default"),
            ("app", "20240309", "default"),
            ("feed", "20240309", "retry"),
        ],
    )
    assert outbox.chart("feed", "20240309").count() == 12
    assert files_before.items() <= snapshot_files(Path(outbox.folder)).items()


def test_failed_rerun_preserves_published_digest_and_chart(spark, feed, outbox):
    reports.run_feed_report(spark, feed, AS_OF, outbox.folder)
    before = collect_sorted_rows(outbox.messages()), collect_sorted_rows(
        outbox.charts()
    )
    failing_df = spark.range(8).select(
        F.when(F.col("id") == 7, F.raise_error("lost")).otherwise("new").alias("body")
    )
    with pytest.raises(Exception, match="lost"):
        outbox.publish(failing_df, "feed", "20240309", None)
    with pytest.raises(Exception, match="lost"):
        outbox.publish_chart(failing_df.toDF("panel"), "feed", "20240309")
    assert (
        collect_sorted_rows(outbox.messages()),
        collect_sorted_rows(outbox.charts()),
    ) == before


def test_day_without_feed_rows_publishes_no_digest(spark, feed, outbox):
    assert reports.run_feed_report(
        spark, feed, at("2024-03-06 11:00"), outbox.folder
    ).isEmpty()
    assert outbox.messages().isEmpty()


def test_jobs_reject_invalid_arguments(spark, feed, messages, outbox):
    with pytest.raises(SchemaError, match="lacks action"):
        reports.run_feed_report(spark, messages, AS_OF, outbox.folder)
    with pytest.raises(ValueError, match="Unknown report"):
        reports.backfill_report(
            spark, "weekly", feed, messages, attempts(spark, "weekly"), outbox.folder
        )
    with pytest.raises(ValueError, match="Not a kind and a period"):
        outbox.publish_chart(outbox.charts(), "feed", "../..")


def test_digest_accepts_custom_template(spark):
    metrics = spark.createDataFrame(
        [(date(2024, 3, 9), *range(6))], ["day", *digests.APP_METRICS]
    )
    assert (
        digests.render_app_digest(metrics, "{feed_only} on {day}").first().body
        == "1 on 2024-03-09"
    )


def test_backfilled_digests_use_data_as_of_last_attempt(spark, messages, outbox):
    late_rows = [
        {
            "user_id": user,
            "action": "view",
            "time": at("2024-03-09 12:00"),
            "received_at": at(arrival),
        }
        for user, arrival in [(8, "2024-03-10 11:05"), (9, "2024-03-10 11:06")]
    ]
    feed = make_df(spark, FEED, FEED_ROWS + late_rows)
    all_starts = ["2024-03-06 11:00", "2024-03-10 11:00", "2024-03-10 11:05"]
    for starts in (all_starts[:2], all_starts):
        reports.backfill_report(
            spark,
            "feed",
            feed,
            messages,
            attempts(spark, "feed", *starts),
            outbox.folder,
        )
    published = outbox.messages(reports.BACKFILL_DETAILS).select(
        "period", "run_id", "attempts", "users"
    )
    assert_same_rows(published, [("20240305", 0, 1, 0), ("20240309", 2, 2, 5)])


def test_each_backfilled_digest_has_its_own_svg_chart(spark, feed, messages, outbox):
    runs = attempts(
        spark, "feed", "2024-01-01 11:00", "2024-03-04 11:00", "2024-03-10 11:00"
    )
    reports.backfill_report(
        spark, "feed", feed, messages, runs, outbox.folder, with_pictures=True
    )
    empty, early, late = (
        outbox.messages(reports.PICTURE_DETAILS).orderBy("period").collect()
    )
    assert empty.points == [] and ElementTree.fromstring(
        bytes(empty.picture)
    ).tag.endswith("svg")
    assert [
        (point.day.day, point.y) for point in late.points if point.panel == "dau"
    ] == [(3, 1), (8, 2), (9, 4)]
    for digest, first_day in [(early, b"2024-03-02"), (late, b"2024-03-03")]:
        panels = ElementTree.fromstring(bytes(digest.picture)).findall("{*}g")
        assert len(panels) == digest.picture.count(first_day) == 4


def test_alert_is_labelled_routed_and_charted(spark, no_messages, outbox):
    feed = make_df(spark, FEED, views(10, 12, 11, 13, 12, 14, 11, 40))
    catalog = make_df(spark, CATALOG, [VIEWS_CATALOG_ENTRY])
    alerts.run_alerts(spark, feed, no_messages, AS_OF, outbox.folder, catalog=catalog)
    body = (
        "<b>Views &lt;all&gt; &amp; more</b> at 2024-03-10 10:45\n"
        "Value: <b>40</b>\n"
        "Change from the previous value: <b>+263.64%</b>\n"
        '<a href="https://example.invalid/?a=1&amp;b=2">Open the dashboard</a>'
    )
    assert_same_rows(
        outbox.messages(),
        [("alert", "202403101045", "views", "product", body, "html", True)],
    )
    point_counts = (
        outbox.chart("alert", "202403101045").groupBy("panel", "series").count()
    )
    assert_same_rows(
        point_counts, [("views", "metric", 8), ("views", "up", 8), ("views", "down", 8)]
    )


def test_retry_retracts_alert_invalidated_by_late_data(spark, no_messages, outbox):
    alerts.run_alerts(
        spark,
        make_df(spark, FEED, views(*[9] * 7, 1)),
        no_messages,
        AS_OF,
        outbox.folder,
        "ops",
    )
    assert_same_rows(outbox.messages().select("metric", "channel"), [("views", "ops")])
    alerts.run_alerts(
        spark,
        make_df(spark, FEED, views(*[9] * 8)),
        no_messages,
        AS_OF,
        outbox.folder,
        "ops",
    )
    assert outbox.messages().isEmpty() and outbox.charts().isEmpty()


def test_alert_is_deduplicated_across_retries_stale_buckets_and_restarts(
    spark, no_messages, outbox
):
    feed = make_df(
        spark, FEED, views(*[9] * 7, 30) + views(5, delay=timedelta(minutes=17))
    )
    all_starts = [
        "2024-03-10 10:45:30",
        "2024-03-10 11:00:30",
        "2024-03-10 11:05:30",
        "2024-03-10 11:15:30",
    ]
    for starts in (all_starts[:2], all_starts):
        raised = alerts.backfill_alerts(
            spark, feed, no_messages, attempts(spark, "alert", *starts), outbox.folder
        )
    assert_same_rows(raised, [("views", LAST_BUCKET, 30.0, 9.0, 9.0, 1, 3)])
    assert_same_rows(
        outbox.messages().select("kind", "period", "metric"),
        [("alert", "202403101045", "views")],
    )


def test_backfilled_alert_chart_uses_data_as_of_its_attempt(spark, no_messages, outbox):
    feed = make_df(
        spark, FEED, views(*[9] * 7, 30) + views(5, 5, delay=timedelta(minutes=33))
    )
    runs = attempts(spark, "alert", "2024-03-10 11:00:30", "2024-03-10 11:20:30")
    for _ in range(2):
        alerts.backfill_alerts(
            spark, feed, no_messages, runs, outbox.folder, with_charts=True
        )
    series = (
        outbox.chart("alert", "202403101045").where("series = 'metric'").orderBy("x")
    )
    assert [(point.panel, point.y) for point in series.collect()] == [
        ("views", 9)
    ] * 7 + [("views", 30)]


def test_full_outage_and_sender_drop_each_alert_once_with_chart(spark, outbox):
    messages = [
        {
            "user_id": user if lag else 1,
            "receiver_id": 9,
            "time": LAST_BUCKET - QUARTER_HOUR * lag,
        }
        for lag in range(8)
        for user in range(4)
    ]
    logs = make_df(spark, FEED, views(*[9] * 7, 0)), make_df(spark, MESSAGES, messages)
    runs = attempts(spark, "alert", "2024-03-10 11:00:30", "2024-03-10 11:05:30")
    for _ in range(2):
        alerts.backfill_alerts(
            spark, *logs, runs, outbox.folder, gapless=True, with_charts=True
        )
    alert_metrics = ("dau", "views", "senders")
    assert_same_rows(
        outbox.messages().select("period", "metric"),
        [("202403101045", name) for name in alert_metrics],
    )
    point_counts = (
        outbox.charts().where("series = 'metric'").groupBy("panel").agg(F.count("y"))
    )
    assert_same_rows(point_counts, [(name, 96 + 44) for name in alert_metrics])


def test_node_alerts_are_published_once_even_without_catalog_entry(spark, outbox):
    rows = [
        {
            "node_id": 7,
            "metric": "queue",
            "ts": LAST_BUCKET - QUARTER_HOUR * lag,
            "value": 0.0 if lag else 2.34567,
        }
        for lag in range(8)
    ]
    for _ in range(2):
        alerts.run_node_alerts(
            spark,
            make_df(spark, READINGS, rows),
            outbox.folder,
            make_df(spark, CATALOG, [VIEWS_CATALOG_ENTRY]),
        )
    body = (
        "<b>queue</b>, node_id 7 at 2024-03-10 10:45\n"
        "Value: <b>2.346</b>\n"
        "Change from the previous value: <b>n/a</b>"
    )
    assert_same_rows(
        outbox.messages().select("channel", "body", "format", "silent"),
        [("default", body, "html", True)],
    )


def test_scheduled_node_runs_add_only_new_alerts(spark, outbox):
    rows = [
        {
            "node_id": node,
            "metric": "queue",
            "ts": LAST_BUCKET - QUARTER_HOUR * lag,
            "value": min(lag, 1),
            **arrival,
        }
        for node, arrival in [(1, {}), (2, {"received_at": AS_OF + QUARTER_HOUR})]
        for lag in range(8)
    ]
    for run_count, as_of in enumerate([AS_OF, AS_OF + QUARTER_HOUR], start=1):
        assert (
            alerts.run_latest_node_alerts(
                spark, make_df(spark, READINGS, rows), as_of, outbox.folder
            ).count()
            == run_count
        )
        assert_same_rows(
            outbox.messages().select("kind", "period"),
            [("node_alert", "202403101045")] * run_count,
        )


def make_late_views(*times: str) -> list[dict]:
    return [
        {"user_id": 9, "action": "view", "time": at(time), "received_at": AS_OF}
        for time in times
    ]


def test_intraday_refresh_picks_up_late_data_only_within_two_day_lookback(
    spark, messages, tmp_path
):
    feed = make_df(
        spark, FEED, FEED_ROWS + make_late_views("2024-03-08 09:00", "2024-03-09 10:00")
    )
    refresh.refresh_intraday(
        spark, feed, messages, AS_OF - DAY, str(tmp_path), full=True
    )
    files_before = snapshot_files(tmp_path / "date=2024-03-08")
    for _ in range(2):
        refresh.refresh_intraday(spark, feed, messages, AS_OF, str(tmp_path))
        table = refresh.read_intraday(spark, str(tmp_path)).where(
            "date >= '2024-03-08'"
        )
        assert_same_rows(
            table.groupBy(F.day("date"), "refreshed_at").sum("views"),
            [(8, AS_OF - DAY, 2), (9, AS_OF, 4), (10, AS_OF, 1)],
        )
    assert snapshot_files(tmp_path / "date=2024-03-08") == files_before


def test_daily_refresh_picks_up_late_data_only_within_seven_day_lookback(
    spark, messages, tmp_path
):
    feed = make_df(
        spark, FEED, FEED_ROWS + make_late_views("2024-03-02 09:00", "2024-03-08 09:00")
    )
    refresh.refresh_daily(spark, feed, messages, AS_OF - DAY, str(tmp_path), full=True)
    files_before = snapshot_files(tmp_path / "day=2024-03-02")
    for _ in range(2):
        refresh.refresh_daily(spark, feed, messages, AS_OF, str(tmp_path))
        assert_same_rows(
            refresh.read_daily(spark, str(tmp_path)).select(
                F.day("day"), "dau", "ctr", "feed_only", "user_ratio"
            ),
            [
                (2, 1, 0.0, 0, None),
                (3, 1, 0.0, 0, None),
                (8, 3, 0.333, 2, 3.0),
                (9, 4, 0.667, 2, 2.0),
            ],
        )
    assert snapshot_files(tmp_path / "day=2024-03-02") == files_before


def test_user_table_merge_is_idempotent_and_atomic(spark, feed, messages, tmp_path):
    folder = str(tmp_path / "users")
    cutoff = at("2024-03-08 09:05")
    activity = build_user_activity(feed, messages)
    early_batch = activity.where(f"received_at <= '{cutoff}'")
    for _ in range(2):
        UserTable.open(spark, folder).merge(early_batch, "early")
    before = collect_sorted_rows(UserTable.open(spark, folder).read())
    assert [row[:3] for row in before] == [(1, 3, 1), (2, 1, 0), (5, 0, 1)]

    failing_df = activity.withColumn(
        "last_time",
        F.coalesce(F.assert_true(F.col("user_id") != 6, "lost"), "last_time"),
    )
    with pytest.raises(Exception, match="lost"):
        UserTable.open(spark, folder).merge(failing_df.repartition(2), "late")
    assert collect_sorted_rows(UserTable.open(spark, folder).read()) == before

    resumed = UserTable.open(spark, folder)
    resumed.merge(activity.where(f"received_at > '{cutoff}'"), "late")
    assert_same_rows(
        resumed.read(),
        merge_user_activity(spark, feed, messages, str(tmp_path / "in one go")),
    )


def test_batches_with_tied_or_out_of_order_arrivals_match_full_load(
    spark, no_messages, tmp_path
):
    arrivals = [(1, AS_OF), (2, AS_OF), (1, AS_OF), (3, AS_OF - 30 * DAY)]
    rows = [
        {"user_id": user, "time": LAST_BUCKET, "received_at": arrival}
        for user, arrival in arrivals
    ]
    batch_table = UserTable.open(spark, str(tmp_path / "by id"))
    incremental_path = str(tmp_path / "growing")
    for index in (3, 0, 2, 0, 1):
        batch_table.merge(
            build_user_activity(make_df(spark, FEED, [rows[index]]), no_messages),
            f"file {index}",
        )
    for num_rows in (1, 4, 4):
        incremental_df = merge_user_activity(
            spark, make_df(spark, FEED, rows[:num_rows]), no_messages, incremental_path
        )
    for table in (batch_table.read(), incremental_df):
        assert_same_rows(
            table.select("user_id", "feed_events"), [(1, 2), (2, 1), (3, 1)]
        )
    assert UserTable.open(spark, incremental_path).version == 3
    with pytest.raises(ValueError, match="had 3 rows"):
        merge_user_activity(
            spark, make_df(spark, FEED, rows[:1]), no_messages, incremental_path
        )


@pytest.mark.parametrize("merged_through", ["2024-01-01", "2024-03-09", "2024-03-11"])
def test_app_report_is_independent_of_user_table_watermark(
    spark, feed, outbox, tmp_path, merged_through
):
    late_row = {
        "user_id": 4,
        "time": at("2024-01-05"),
        "received_at": at("2024-03-09 12:00"),
    }
    post_run_row = {"user_id": 2, "time": AS_OF}
    messages = make_df(spark, MESSAGES, [*MESSAGE_ROWS, late_row, post_run_row])
    folder = str(tmp_path / "users")
    merge_user_activity(
        spark,
        *(log.where(f"received_at <= '{merged_through}'") for log in (feed, messages)),
        folder,
    )

    retained_messages = messages.where(
        f"received_at > '{merged_through}' OR time >= '2024-03-03'"
    )
    digest = reports.run_app_report(
        spark, feed, retained_messages, AS_OF, outbox.folder, user_table=folder
    )
    assert_same_rows(
        digest, reports.run_app_report(spark, feed, messages, AS_OF, outbox.folder)
    )
    assert digest.first().shared == 3
