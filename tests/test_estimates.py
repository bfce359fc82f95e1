"""Tests that sketch-based estimates stay within their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedgauge.operators import sketches
from feedgauge.plans import estimates
from feedgauge.plans.common_sql import LOGS_UNION
from feedgauge.plans.daily_sql import AUDIENCE_OVERLAP
from feedgauge.sources.tables import Warehouse
from tests.tables import collect_sorted_rows, run_sql, get_sample_dir


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_folder):
    return get_sample_dir("sf0.1") if request.param == "sample" else awkward_folder


def test_stored_sketches_approximate_rolling_active_users(spark, folder, tmp_path):
    exact_query = """
        WITH visits AS (
            SELECT time::DATE AS day, country, user_id, count(*) AS events FROM feed_actions
            WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL)
        SELECT d.day, d.country, sum(events) FILTER (v.day = d.day)::BIGINT,
            count(DISTINCT user_id) FILTER (v.day = d.day), count(DISTINCT user_id) FILTER (v.day > d.day - 7),
            count(DISTINCT user_id)
        FROM (SELECT DISTINCT day, country FROM visits) d
        JOIN visits v ON v.country IS NOT DISTINCT FROM d.country AND v.day BETWEEN d.day - 29 AND d.day
        GROUP BY 1, 2"""
    estimated_rows = collect_sorted_rows(
        estimates.active_user_summaries(spark, folder, str(tmp_path))
    )
    for row, exact_row in zip(
        estimated_rows, collect_sorted_rows(run_sql(folder, exact_query)), strict=True
    ):
        assert row[:3] == exact_row[:3]
        assert row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)
    assert (
        spark.read.parquet(str(tmp_path)).agg(F.max(F.length("users"))).first()[0]
        < 20_000
    )


def test_audience_overlap_estimates_are_within_tolerance(spark, folder):
    ((num_senders,),) = collect_sorted_rows(
        run_sql(folder, "SELECT count(DISTINCT user_id) FROM message_actions")
    )
    exact_rows = collect_sorted_rows(
        run_sql(folder, f"SELECT * FROM ({AUDIENCE_OVERLAP}) WHERE dau > 0")
    )
    estimated_rows = collect_sorted_rows(
        estimates.audience_overlap_approx(spark, folder).drop("events")
    )
    for (day, dau, *split), (exact_day, exact_dau, *exact_split) in zip(
        estimated_rows, exact_rows, strict=True
    ):
        assert day == exact_day and sum(split) == dau and min(split) >= 0
        assert dau == pytest.approx(exact_dau, rel=0.03, abs=2)
        assert split == pytest.approx(
            exact_split, abs=max(2, 0.03 * (num_senders + exact_split[1]))
        )


def test_without_messages_every_user_is_feed_only(spark, awkward_folder):
    warehouse = Warehouse(spark, awkward_folder)
    days = sketches.estimate_audience_overlap(
        warehouse.feed, warehouse.messages.limit(0)
    ).collect()
    assert days and all((day.shared, day.feed_only) == (0, day.dau) for day in days)


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact_query = f"""
        SELECT log_name, received_at::DATE, list_sort(list((epoch_us(received_at) - epoch_us(time)) / 1e6))
        FROM {LOGS_UNION} WHERE time IS NOT NULL GROUP BY ALL"""
    estimated_rows = collect_sorted_rows(
        estimates.arrival_delay_quantiles(spark, folder)
    )
    for row, (log_name, day, delays) in zip(
        estimated_rows, collect_sorted_rows(run_sql(folder, exact_query)), strict=True
    ):
        assert row[:4] == (log_name, day, len(delays), delays[-1])
        tolerance = 0.002 * len(delays) + 1
        for value, probability in zip(
            row[4:], sketches.DELAY_QUANTILES.values(), strict=True
        ):
            min_rank = np.searchsorted(delays, value) + 1
            max_rank = np.searchsorted(delays, value, side="right")
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * len(delays)
                <= max_rank + tolerance
            )


def assert_heavy_hitters(
    estimated_counts: dict[int, int], exact_counts: dict[int, int]
) -> None:
    total = sum(exact_counts.values())
    assert {
        user for user, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimated_counts)
    for user, estimate in estimated_counts.items():
        assert (
            exact_counts[user] >= 0.001 * total
            and abs(estimate - exact_counts[user]) <= 0.001 * total
        )


def test_heavy_hitter_estimates_are_within_tolerance(spark, folder):
    estimated_rows = estimates.heavy_accounts_approx(spark, folder).collect()
    exact_query = f"SELECT log_name, user_id, count(*) FROM {LOGS_UNION} WHERE user_id IS NOT NULL GROUP BY ALL"
    exact_rows = collect_sorted_rows(run_sql(folder, exact_query))
    for log in ("feed", "message"):
        exact_counts = {
            user: count for log_name, user, count in exact_rows if log_name == log
        }
        assert_heavy_hitters(
            {row.user_id: row.events for row in estimated_rows if row.log_name == log},
            exact_counts,
        )
        assert {row.total for row in estimated_rows if row.log_name == log} == {
            sum(exact_counts.values())
        }


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    user_id_expr = "CASE WHEN id % 10 = 0 THEN -1 - id % 500 WHEN id % 10 = 1 THEN -1 - id % 1010 ELSE id END AS user_id"
    events_df = spark.range(500_000).selectExpr(user_id_expr)
    estimated_counts = {
        row.user_id: row.events
        for row in sketches.find_heavy_hitters(events_df).collect()
    }
    assert len(estimated_counts) == 50
    assert_heavy_hitters(
        estimated_counts,
        dict(collect_sorted_rows(events_df.groupBy("user_id").count())),
    )
