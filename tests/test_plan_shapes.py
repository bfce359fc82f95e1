"""Tests for the physical plan properties that determine scalability: scans, pruning, shuffles and skew."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from feedgauge.functions.clock import to_calendar_date
from feedgauge.jobs.alerts import backfill_alerts
from feedgauge.operators import (
    attribution,
    distributions,
    intraday,
    kpis,
    monitoring,
    quality,
    retention,
    sessions,
)
from feedgauge.operators.skew import BROADCAST_ROWS, broadcast_if_small, join_lookups
from feedgauge.plans import alerts, daily, engagement, estimates, logs, nodes
from feedgauge.plans.dates import ALERT_TIME
from feedgauge.sources.schemas import FEED, MESSAGES, READINGS
from feedgauge.sources.tables import Warehouse, to_feed_actions
from tests.tables import assert_same_rows

# Expected number of table scans for each plan that runs as a single query.
EXPECTED_SCAN_COUNTS = {
    daily.feed_kpis_daily: 1,
    daily.day_over_day_original: 1,
    daily.ctr_change_breakdown: 1,
    daily.audience_overlap_daily: 2,
    daily.service_ratios_daily: 2,
    daily.report_restatements: 1,
    alerts.anomaly_replay: 2,
    alerts.gap_filled_anomalies: 2,
    alerts.seasonal_band_anomalies: 2,
    alerts.sliced_anomaly_replay: 2,
    alerts.intraday_pace: 2,
    nodes.series_iqr_bands: 1,
    nodes.alert_episodes: 1,
    engagement.rolling_active_users: 1,
    engagement.retention_cohorts: 2,
    engagement.weekly_audience_flow: 2,
    engagement.kpis_without_outlier_users: 1,
    engagement.top_accounts_daily: 2,
    engagement.feed_sessions: 1,
    engagement.like_attribution: 1,
    logs.log_silence_gaps: 2,
    estimates.heavy_accounts_approx: 2,
}


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final adaptive physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


@pytest.mark.parametrize("plan", EXPECTED_SCAN_COUNTS, ids=lambda plan: plan.__name__)
def test_plans_have_expected_scan_count_and_run_parallel_in_jvm(
    spark, configure, awkward_folder, plan
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan_text = get_executed_plan(plan(spark, awkward_folder))
    assert plan_text.count("FileScan") == EXPECTED_SCAN_COUNTS[plan]
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|SinglePartition|Python|Pandas|Arrow", plan_text
    )


def test_predicate_pushdown_and_column_pruning_apply_to_both_logs(
    spark, configure, awkward_folder
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    warehouse = Warehouse(spark, awkward_folder)
    plan_text = get_executed_plan(
        intraday.compute_recent_bucket_metrics(
            warehouse.feed, warehouse.messages, ALERT_TIME
        )
    )
    assert (
        plan_text.count(
            "GreaterThanOrEqual(time,2025-04-05T00:00), LessThan(time,2025-04-06T11:00)"
        )
        == 2
    )
    assert not re.search("ReadSchema: .*(country|received_at)", plan_text)


@pytest.fixture(scope="module")
def by_day(spark, awkward_folder, tmp_path_factory) -> Warehouse:
    """Build tables partitioned by ``dt``, each with a corrupt out-of-range partition so that unpruned reads fail."""
    source = Warehouse(spark, awkward_folder)
    target = Warehouse(spark, str(tmp_path_factory.mktemp("by_day")), "dt")
    for table, ts_col in [(FEED, "time"), (MESSAGES, "time"), (READINGS, "ts")]:
        source.read(table).withColumn("dt", to_calendar_date(ts_col)).write.partitionBy(
            "dt"
        ).parquet(target.path(table.name))
        corrupt_partition = Path(
            target.path(table.name),
            "dt=2025-04-30" if table is READINGS else "dt=2025-01-01",
        )
        corrupt_partition.mkdir()
        (corrupt_partition / "broken.parquet").write_text("not Parquet")
    return target


def test_scheduled_runs_prune_date_partitions(spark, by_day, awkward_folder, tmp_path):
    unpartitioned = Warehouse(spark, awkward_folder)
    for operator in (monitoring.latest_node_verdicts, monitoring.alerting_node_bands):
        assert_same_rows(
            operator(by_day.readings, ALERT_TIME),
            operator(unpartitioned.readings, ALERT_TIME),
        )
    plan_text = get_executed_plan(
        monitoring.latest_node_verdicts(by_day.readings, ALERT_TIME)
    )
    assert re.search(r"PartitionFilters: \[.*dt#\d+ >= 2025-04-05", plan_text)

    runs = unpartitioned.job_runs.where("date(started_at) = '2025-04-06'")
    backfills = (
        backfill_alerts(spark, data.feed, data.messages, runs, str(tmp_path))
        for data in (by_day, unpartitioned)
    )
    assert_same_rows(*backfills)


def test_partition_pruning_uses_mapped_partition_column(spark, by_day):
    clicks = spark.read.parquet(by_day.path(FEED.name)).withColumnRenamed(
        "time", "clicked_at"
    )
    feed = to_feed_actions(clicks, {"time": "clicked_at", "event_day": "dt"})
    assert re.search(
        r"PartitionFilters: \[.*dt#\d+ >= 2025-03-30",
        get_executed_plan(kpis.compute_feed_kpis(feed, ALERT_TIME)),
    )


@pytest.mark.parametrize(
    "plan", [engagement.top_accounts_daily, nodes.series_latest_verdicts]
)
def test_partial_top_n_is_applied_before_shuffle(spark, awkward_folder, plan):
    assert re.search(
        "WindowGroupLimit .*Partial", get_executed_plan(plan(spark, awkward_folder))
    )


def measure_shuffle_sizes(df: DataFrame) -> list[list[int]]:
    """Run the query and return the partition sizes, in bytes, of each shuffle."""
    df.collect()
    sizes = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "ShuffleQueryStage":
            sizes.append(list(node.mapStats().get().bytesByPartitionId()))
        children = node.children()
        is_stage = node.nodeName().endswith("QueryStage")
        stack += (
            [node.plan()]
            if is_stage
            else [children.apply(n) for n in range(children.size())]
        )
    return sizes


def measure_max_skew(df: DataFrame) -> float:
    """Return the highest max-to-mean partition size ratio among shuffles larger than 100 kB."""
    return max(
        max(sizes) * len(sizes) / sum(sizes)
        for sizes in measure_shuffle_sizes(df)
        if sum(sizes) > 100_000
    )


def test_sessionization_partition_count_scales_with_input_size(spark, configure):
    configure("spark.sql.shuffle.partitions", 1)
    feed = spark.range(1_200_000).selectExpr(
        "id % 100 AS user_id",
        "'view' AS action",
        "TIMESTAMP_NTZ '2025-01-01' + id % 3 * INTERVAL 1 HOUR AS time",
    )
    user_sessions = sessions.feed_sessions(feed).select("user_id", "events")
    assert max(map(len, measure_shuffle_sizes(user_sessions))) == 3
    assert_same_rows(user_sessions, [(user, 4000) for user in range(100)] * 3)


def test_kpi_cube_partition_count_scales_with_input_size(spark, configure):
    configure("spark.sql.shuffle.partitions", 1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    feed = spark.range(1_200_000).selectExpr(
        "id % 1000 AS user_id",
        "if(id % 5 = 0, 'like', 'view') AS action",
        "TIMESTAMP_NTZ '2025-01-01' AS time",
        "if(id < 300000, 'ios', 'android') AS os",
        "'Ostrand' AS country",
    )
    cube = kpis.build_kpi_cube(
        feed, spark.range(1000).selectExpr("id AS user_id", "'organic' AS acquired_via")
    )
    assert max(map(len, measure_shuffle_sizes(cube))) == 3
    assert {(row.os, row.dau, row.views, row.likes) for row in cube.collect()} == {
        ("ios", 1000, 240_000, 60_000),
        ("android", 1000, 720_000, 180_000),
        (None, 1000, 960_000, 240_000),
    }


SKEW_SCENARIOS = {
    "one user on one post": ("7", "7", "id * 8"),
    "one bucket": ("id", "id", "id % 900"),
    "copies of one row": ("7", "7", "0"),
}


@pytest.mark.parametrize("hot", SKEW_SCENARIOS)
@pytest.mark.parametrize(
    "operator",
    [
        kpis.daily_feed_kpis,
        intraday.running_pace,
        sessions.feed_sessions,
        attribution.like_attribution,
        retention.rolling_active_users,
        distributions.activity_quantiles,
        quality.cleaned_feed,
    ],
)
def test_hot_key_does_not_cause_partition_skew(spark, hot, operator):
    user_expr, post_expr, seconds_expr = SKEW_SCENARIOS[hot]
    feed = spark.range(150_000).selectExpr(
        f"if(id % 3 = 0, {user_expr}, hash(id) % 9000) AS user_id",
        f"if(id % 3 = 0, {post_expr}, hash(id, 1) % 9000) AS post_id",
        "if(id % 5 = 0, 'like', 'view') AS action",
        f"TIMESTAMP_NTZ '2025-01-01' + if(id % 3 = 0, {seconds_expr}, id * 8) * INTERVAL 1 SECOND AS time",
    )
    assert measure_max_skew(operator(feed.withColumn("received_at", feed.time))) < 1.3


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(("broadcast_rows", "broadcasts"), [(0, 0), (4000, 1)])
def test_join_lookups_matches_plain_join_and_reduces_skew(
    spark, configure, how, broadcast_rows, broadcasts
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    facts = spark.range(90_000).selectExpr(
        "xxhash64(id) AS payload",
        "if(id % 3 = 0, 7, nullif(id % 5000, 0)) AS account",
        "if(id % 3 = 1, 8, id % 7000) AS post",
    )
    accounts = spark.range(4000).selectExpr("int(id) AS account", "-id AS age")
    posts = spark.range(6000).selectExpr("id AS post", "-id AS appeal")

    plain_join = facts.join(accounts, "account", how).join(posts, "post", how)
    lookup_join = join_lookups(
        facts,
        (accounts, ["account"]),
        (posts, ["post"]),
        how=how,
        broadcast_rows=broadcast_rows,
    )
    assert_same_rows(lookup_join, plain_join)
    assert measure_max_skew(lookup_join) < 1.5 < 2.5 < measure_max_skew(plain_join)
    assert get_executed_plan(lookup_join).count("BroadcastHashJoin") == broadcasts


@pytest.mark.parametrize("size", [BROADCAST_ROWS, BROADCAST_ROWS + 1])
def test_broadcasts_only_tables_within_row_threshold(spark, configure, size):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined = spark.range(10).join(broadcast_if_small(spark.range(size)), "id")
    assert ("Broadcast" in get_executed_plan(joined)) == (size <= BROADCAST_ROWS)


def make_log_df(spark, num_rows: int, key_expr: str) -> DataFrame:
    """Build a log usable as feed or messages. Rows with equal ``key_expr`` (SQL over ``id``) are duplicates."""
    return spark.range(num_rows).selectExpr(
        f"nullif({key_expr}, 0) AS user_id",
        "7 AS receiver_id",
        "'view' AS action",
        "TIMESTAMP_NTZ '2025-01-01' AS time",
        f"TIMESTAMP_NTZ '2025-01-01' + ({key_expr}) % 60 * INTERVAL 1 SECOND AS received_at",
    )


def test_duplicate_detection_partition_count_scales_with_input_size(spark, configure):
    configure("spark.sql.shuffle.partitions", 1)
    report = quality.compute_log_quality(
        make_log_df(spark, 1_200_000, "id % 1100000"), make_log_df(spark, 0, "id")
    ).drop("arrival_day")
    assert max(map(len, measure_shuffle_sizes(report))) == 3
    assert_same_rows(report, [("feed", 1_200_000, 2, 0, 0, 0, 0, 100_000)])


def test_heavily_duplicated_row_is_counted_exactly_without_skew(spark):
    log = make_log_df(spark, 150_000, "if(id % 3 = 0, 0, id)")
    report = quality.compute_log_quality(log, log).drop("arrival_day")
    assert measure_max_skew(report) < 1.1
    assert_same_rows(
        report,
        [(name, 150_000, 50_000, 0, 0, 0, 0, 49_999) for name in ("feed", "message")],
    )


def test_deduplication_and_day_ordering_share_one_shuffle_and_sort(
    spark, awkward_folder
):
    cleaned = quality.cleaned_feed(Warehouse(spark, awkward_folder).feed, dated=True)
    plan_text = get_executed_plan(cleaned.sortWithinPartitions("event_day"))
    assert (plan_text.count("Exchange"), plan_text.count("Sort [")) == (1, 1)


def test_like_attribution_uses_one_large_shuffle_that_scales_with_input_size(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", 2)
    feed = spark.range(1_200_000).selectExpr(
        "id div 2 % 1000 AS user_id",
        "id div 2000 AS post_id",
        "if(id % 2 = 0, 'view', 'like') AS action",
        "TIMESTAMP_NTZ '2025-01-01' + id % 2 * INTERVAL 5 SECOND AS time",
    )
    likes = attribution.like_attribution(feed).drop("day")
    assert [
        len(sizes) for sizes in measure_shuffle_sizes(likes) if sum(sizes) > 100_000
    ] == [3]
    assert_same_rows(likes, [(600_000, 600_000, 0, 5.0)])


def test_alert_episodes_use_one_shuffle_end_to_end(spark, awkward_folder):
    plan_text = get_executed_plan(nodes.alert_episodes(spark, awkward_folder))
    assert (plan_text.count("Exchange"), plan_text.count("Sort [")) == (1, 2)


def make_readings_df(
    spark, num_rows: int, node_expr: str, bucket_expr: str
) -> DataFrame:
    """Build readings whose node and 15-minute bucket are SQL over ``id``, which also sets value and arrival time."""
    return spark.range(num_rows).selectExpr(
        f"{node_expr} AS node_id",
        f"if(({node_expr}) % 2 = 0, 'load', 'queue') AS metric",
        f"TIMESTAMP_NTZ '2025-01-01' + ({bucket_expr}) * INTERVAL 15 MINUTE AS ts",
        "double(id) AS value",
        "TIMESTAMP_NTZ '2025-01-01' + id * INTERVAL 1 SECOND AS received_at",
    )


def test_node_verdicts_partition_count_scales_with_input_size(spark, configure):
    configure("spark.sql.shuffle.partitions", 2)
    verdicts = monitoring.node_verdicts(
        make_readings_df(spark, 400_000, "id % 100", "id div 100 % 10")
    )
    assert list(map(len, measure_shuffle_sizes(verdicts))) == [3]


def test_heavily_corrected_readings_are_deduplicated_without_skew(spark):
    readings = make_readings_df(
        spark, 180_000, "if(id % 3 = 0, -1, id div 30)", "id % 5"
    )
    verdicts = monitoring.node_verdicts(readings).select("node_id", "value", "is_alert")
    assert measure_max_skew(verdicts) < 1.3
    assert_same_rows(
        verdicts.where("node_id = -1"),
        [(-1, 180_000.0 - 3 * n, False) for n in range(1, 6)],
    )
