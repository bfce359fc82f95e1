"""Tests for outbox delivery, using a fake sender that writes each message to a file."""

import json
import uuid
from dataclasses import asdict
from datetime import date, timedelta
from pathlib import Path

import pytest

from feedgauge.jobs import alerts, delivery, reports
from feedgauge.sources.schemas import FEED, MESSAGES, READINGS
from tests.small_logs import AS_OF, FEED_ROWS
from tests.tables import QUARTER_HOUR, assert_same_rows, make_df


class FakeChatService:
    """Fake chat service that stores messages as JSON files in a directory."""

    def __init__(self, folder: Path):
        folder.mkdir()
        self.folder = folder

    def sender(self, unreachable: str | None = None):
        folder = self.folder

        def send(message: delivery.Message) -> None:
            if message.channel == unreachable:
                raise ConnectionError("no answer")
            (folder / uuid.uuid4().hex).write_text(json.dumps(asdict(message)))

        return send

    def received(self) -> list[dict]:
        messages = [json.loads(path.read_text()) for path in self.folder.iterdir()]
        return sorted(messages, key=lambda message: message["body"])


@pytest.fixture
def chat(tmp_path):
    return FakeChatService(tmp_path / "chat")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_each_message_is_delivered_with_its_own_chart(spark, chat, output):
    baseline_views = [
        {"user_id": 1, "action": "view", "time": AS_OF - QUARTER_HOUR * lag}
        for lag in range(2, 10)
    ]
    feed_df = make_df(
        spark,
        FEED,
        [
            *FEED_ROWS,
            *baseline_views,
            {"user_id": 2, "action": "view", "time": AS_OF - QUARTER_HOUR},
        ],
    )
    reports.run_feed_report(spark, feed_df, AS_OF, output, "team")
    alerts.run_alerts(
        spark, feed_df, make_df(spark, MESSAGES, []), AS_OF, output, "ops"
    )

    delivery.deliver(spark, output, chat.sender(), connections=2)
    dau_alert, views_alert, digest = chat.received()
    assert (digest["channel"], digest["format"], digest["silent"]) == (
        "team",
        "html",
        True,
    )
    assert [
        message["svg"].count("<g ") for message in (dau_alert, views_alert, digest)
    ] == [1, 1, 4]
    assert ">dau</text>" in dau_alert["svg"] and ">views</text>" in views_alert["svg"]


def test_retries_only_failed_messages(spark, chat, output):
    feed_df = make_df(spark, FEED, FEED_ROWS)
    reports.run_feed_report(spark, feed_df, AS_OF - timedelta(days=1), output, "down")
    reports.run_feed_report(spark, feed_df, AS_OF, output, "up")

    first_attempt_df = delivery.deliver(spark, output, chat.sender(unreachable="down"))
    assert_same_rows(
        first_attempt_df.select("channel", "error"),
        [("down", "ConnectionError: no answer"), ("up", None)],
    )
    assert delivery.get_pending_messages(
        spark, output, since=date(2024, 3, 9)
    ).isEmpty()

    reports.run_feed_report(spark, feed_df.limit(8), AS_OF, output, "up")
    retry_df = delivery.deliver(spark, output, chat.sender())
    assert_same_rows(retry_df.select("period", "error"), [("20240308", None)])
    assert [message["channel"] for message in chat.received()] == ["down", "up"]
    assert delivery.receipts(spark, output).count() == 3


def test_alerts_for_different_nodes_are_delivered_separately(spark, chat, output):
    def make_anomalous_readings(node: int) -> list[dict]:
        return [
            {
                "node_id": node,
                "metric": "load",
                "ts": AS_OF - QUARTER_HOUR * n,
                "value": min(n, 1),
            }
            for n in range(8)
        ]

    assert delivery.deliver(spark, output, chat.sender()).isEmpty()
    for readings in (
        make_anomalous_readings(1),
        make_anomalous_readings(1) + make_anomalous_readings(2),
    ):
        alerts.run_node_alerts(spark, make_df(spark, READINGS, readings), output)
        assert delivery.deliver(spark, output, chat.sender()).count() == 1
    assert [message["svg"] for message in chat.received()] == [None, None]
