"""Tests that as-of matching gives the same results for skewed and non-skewed keys."""

from datetime import date

import pytest

from feedgauge.operators.attribution import like_attribution, compute_reply_times
from feedgauge.operators.skew import HOT_KEY_ROWS
from feedgauge.sources.schemas import FEED, MESSAGES
from tests.tables import assert_same_rows, at, make_df

KEY_ROW_COUNTS = [2, HOT_KEY_ROWS + 1]


def make_event(
    action: str | None, time: str | None, user: int | None = 1, post: int | None = 1
) -> dict:
    return {
        "action": action,
        "time": time and at(time),
        "user_id": user,
        "post_id": post,
    }


def make_message(time: str, sender: int | None, receiver: int | None) -> dict:
    return {"time": at(time), "user_id": sender, "receiver_id": receiver}


@pytest.mark.parametrize("copies", KEY_ROW_COUNTS)
def test_like_matches_latest_view_within_30_minutes_inclusive(spark, copies):
    rows = [
        make_event("view", "2025-03-01 23:40"),
        *[
            make_event("view", "2025-03-01 23:50"),
            make_event("like", "2025-03-02 00:20"),
        ]
        * copies,
        make_event("like", "2025-03-02 00:20:00.000001"),
        make_event("like", "2025-03-03 10:00"),
        make_event("view", "2025-03-03 10:00"),
        make_event("like", "2025-03-03 10:00", post=2),
        make_event("view", "2025-03-03 10:00:01", post=2),
        make_event("like", "2025-03-03 10:00:04", post=2),
        make_event("like", None),
        make_event(None, "2025-03-04 10:00"),
        make_event("view", "2025-03-04 10:00"),
    ]
    assert_same_rows(
        like_attribution(make_df(spark, FEED, rows)),
        [
            (date(2025, 3, 2), copies + 1, copies, 1, 1800.0),
            (date(2025, 3, 3), 3, 2, 1, 1.5),
        ],
    )


@pytest.mark.parametrize("copies", KEY_ROW_COUNTS)
def test_likes_with_null_keys_are_counted_as_unmatched(spark, copies):
    null_keys = [(None, None), (None, 1), (1, None)]
    rows = [
        make_event(action, "2025-03-01 10:00", *key)
        for key in null_keys
        for action in ("view", "like")
    ] * copies
    assert_same_rows(
        like_attribution(make_df(spark, FEED, rows)),
        [(date(2025, 3, 1), 3 * copies, 0, 3 * copies, None)],
    )


def test_empty_feed_returns_no_rows(spark):
    assert like_attribution(make_df(spark, FEED, [])).isEmpty()


@pytest.mark.parametrize("copies", KEY_ROW_COUNTS)
def test_reply_must_be_strictly_later_and_within_24_hours(spark, copies):
    rows = [
        *[make_message("2025-03-01 10:00", 1, 2)] * copies,
        make_message("2025-03-01 10:00", 2, 1),
        make_message("2025-03-02 10:00", 2, 1),
        make_message("2025-03-03 10:00:00.000001", 1, 2),
        make_message("2025-03-03 11:00", None, 1),
    ]
    assert_same_rows(
        compute_reply_times(make_df(spark, MESSAGES, rows)).drop("answered_share"),
        [
            (date(2025, 3, 1), copies + 1, copies, 86_400.0),
            (date(2025, 3, 2), 1, 0, None),
            (date(2025, 3, 3), 1, 0, None),
        ],
    )
