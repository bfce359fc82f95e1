"""Tests for daily and intraday metrics against hand-computed values."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from feedgauge.operators import audience, intraday, kpis
from feedgauge.operators.changes import decompose_ctr_change, compute_day_over_day
from feedgauge.operators.periods import filter_trailing_days
from feedgauge.sources.schemas import FEED, MESSAGES
from tests.small_logs import AS_OF, FEED_ROWS, MESSAGE_ROWS
from tests.tables import assert_same_rows, at, make_df

THIRD = date(2024, 3, 3)
EIGHTH = date(2024, 3, 8)
NINTH = date(2024, 3, 9)


@pytest.fixture(scope="module")
def feed(spark):
    return make_df(spark, FEED, FEED_ROWS).select(*FEED.required)


@pytest.fixture(scope="module")
def messages(spark):
    return make_df(spark, MESSAGES, MESSAGE_ROWS).select(*MESSAGES.required)


def test_feed_kpis_for_trailing_week_and_single_days(feed):
    expected = [(THIRD, 1, 1, 0, 0.0), (EIGHTH, 2, 2, 1, 0.5), (NINTH, 4, 3, 2, 0.667)]
    assert_same_rows(kpis.compute_feed_kpis(feed, AS_OF), expected)
    assert_same_rows(kpis.compute_feed_kpis_for_day(feed, AS_OF), expected[2:])
    assert_same_rows(
        kpis.compute_feed_kpis_for_day(feed, AS_OF, days_ago=2), expected[1:2]
    )
    assert_same_rows(kpis.compute_feed_kpis_for_day(feed, AS_OF, days_ago=3), [])


def test_audience_membership_uses_full_history(feed, messages):
    assert_same_rows(
        audience.count_shared_audience(feed, messages, AS_OF),
        [(THIRD, 1), (EIGHTH, 1), (NINTH, 2)],
    )
    assert_same_rows(
        audience.count_feed_only_audience(feed, messages, AS_OF),
        [(EIGHTH, 1), (NINTH, 2)],
    )


def test_audience_membership_ignores_messages_after_run_time(feed, messages):
    assert_same_rows(
        audience.count_shared_audience(feed, messages, at("2024-03-10 10:50"), days=1),
        [(NINTH, 1)],
    )


def test_user_and_event_ratios_between_services(feed, messages):
    assert_same_rows(
        audience.user_ratio(feed, messages, AS_OF),
        [(THIRD, None), (EIGHTH, 2.0), (NINTH, 2.0)],
    )
    assert_same_rows(
        audience.compute_event_ratio(feed, messages, AS_OF),
        [(THIRD, None), (EIGHTH, 3.0), (NINTH, 1.667)],
    )


def test_events_per_user(feed, messages):
    per_user, per_sender = (
        audience.compute_events_per_user(filter_trailing_days(log, AS_OF))
        for log in (feed, messages)
    )
    assert_same_rows(
        per_user.select("day", "ratio"), [(THIRD, 1.0), (EIGHTH, 1.5), (NINTH, 1.25)]
    )
    assert_same_rows(per_sender.select("day", "ratio"), [(EIGHTH, 1.0), (NINTH, 1.5)])


def test_app_metrics_are_aligned_by_day(feed, messages):
    assert_same_rows(
        audience.select_app_metrics(
            audience.compute_recent_app_totals(feed, messages, AS_OF)
        ),
        [
            (THIRD, 1, None, None, None, 1.0, None),
            (EIGHTH, 1, 1, 2.0, 3.0, 1.5, 1.0),
            (NINTH, 2, 2, 2.0, 1.667, 1.25, 1.5),
        ],
    )


def test_recent_metrics_include_only_closed_buckets_with_feed_rows(feed, messages):
    assert_same_rows(
        intraday.compute_recent_bucket_metrics(feed, messages, AS_OF),
        [
            (at("2024-03-09 10:00"), NINTH, "10:00", 1, 1, 1, 1.0, 1),
            (at("2024-03-09 10:15"), NINTH, "10:15", 2, 0, 2, 0.0, 0),
            (at("2024-03-09 10:45"), NINTH, "10:45", 1, 1, 0, None, 1),
            (at("2024-03-10 10:45"), date(2024, 3, 10), "10:45", 1, 0, 1, 0.0, 1),
        ],
    )


def test_bucket_width_is_configurable(feed, messages):
    hourly = intraday.compute_recent_bucket_metrics(
        feed, messages, AS_OF, width=timedelta(hours=1)
    )
    assert_same_rows(
        hourly.select(F.day("date"), "hm", "dau", "sent"),
        [(9, "10:00", 4, 3), (10, "10:00", 1, 1)],
    )


# Each case: metric, current value, previous day's value, and the expected (status, percentage) per rule.
CHANGE_CASES = [
    ("views", 100, 89, {"original": ("up", 11.0), "symmetric": ("up", 12.36)}),
    ("views", 1000, 891, {"original": ("flat", None), "symmetric": ("up", 12.23)}),
    ("views", 110, 100, {"original": ("flat", None), "symmetric": ("flat", None)}),
    ("likes", 100, 200, {"original": ("flat", None), "symmetric": ("down", 50.0)}),
    ("dau", 0, 10, {"original": (None, None), "symmetric": ("down", 100.0)}),
    ("dau", 10, 0, {"original": ("up", 100.0), "symmetric": (None, None)}),
    ("ctr", 0.25, 0.2, {"original": ("up", 20.0), "symmetric": ("up", 25.0)}),
    ("ctr", 0.25, 0.224, {"original": ("flat", None), "symmetric": ("up", 11.61)}),
    ("ctr", 0.25, 0.276, {"original": ("down", 10.4), "symmetric": ("flat", None)}),
    ("ctr", 0.009, 0.02, {"original": (None, None), "symmetric": ("down", 55.0)}),
    ("ctr", 0.33, 0.3, {"original": ("flat", None), "symmetric": ("flat", None)}),
]


@pytest.mark.parametrize("rule", ["original", "symmetric"])
def test_change_labels(spark, rule):
    rows = [
        (case, metric, day, *[float(value)] * 4)
        for case, (metric, current, previous, _) in enumerate(CHANGE_CASES)
        for day, value in ((NINTH, current), (EIGHTH, previous))
    ]
    daily = spark.createDataFrame(rows, ["case", "tested", "day", *kpis.FEED_METRICS])
    labels = (
        compute_day_over_day(daily, rule, keys=["case", "tested"])
        .where("metric = tested")
        .where(F.col("day") == NINTH)
    )
    expected = [
        (case, *outcomes[rule]) for case, (*_, outcomes) in enumerate(CHANGE_CASES)
    ]
    assert_same_rows(labels.select("case", "status", "pct"), expected)


def test_previous_value_is_null_after_date_gap(feed):
    changes = compute_day_over_day(kpis.compute_feed_kpis(feed, AS_OF)).where(
        "metric = 'dau'"
    )
    assert_same_rows(
        changes.select("day", "previous"), [(THIRD, None), (EIGHTH, None), (NINTH, 2.0)]
    )


def test_unknown_rule_is_rejected(feed):
    with pytest.raises(ValueError, match="Unknown rule"):
        compute_day_over_day(kpis.daily_feed_kpis(feed), "lenient")


def test_traffic_shift_to_high_ctr_slice_is_mix_effect(spark):
    traffic = [
        (8, "ios", 10, 5),
        (8, "web", 30, 3),
        (9, "ios", 30, 15),
        (9, "web", 10, 1),
    ]
    rows = [
        {"os": os, "action": action, "time": at(f"2024-03-0{day}")}
        for day, os, views, likes in traffic
        for action in ["view"] * views + ["like"] * likes
    ]
    effects = decompose_ctr_change(make_df(spark, FEED, rows), ["os"]).select(
        "day", "slice", "mix_effect", "rate_effect"
    )
    assert_same_rows(effects, [(NINTH, "ios", 0.1, 0.0), (NINTH, "web", 0.1, 0.0)])
