"""Tests for collector line validation at ingestion. All payloads are synthetic, many deliberately malformed."""

import json
import random
import re
from datetime import date, datetime

import pytest
from feedgauge.operators.kpis import compute_feed_kpis_for_day
from feedgauge.sources.collector import parse_lines
from feedgauge.sources.schemas import COLLECTOR_LINES, FEED
from tests.tables import assert_same_rows, at, make_df

TIME_FIELD = '"time":"2025-03-03 10:00:00"'
ARRIVAL = at("2025-03-04 08:00")

CASES = [
    ("feed", f"{{{TIME_FIELD}}}", "ok"),
    ("feed", f' \n{{{TIME_FIELD},"receiver_id":"ignored","seal":1}}\t', "ok"),
    ("feed", f'{{{TIME_FIELD},"user_id":"-9223372036854775808"}}', "ok"),
    ("Feed", f"{{{TIME_FIELD}}}", "bad_topic"),
    (None, None, "bad_topic"),
    ("feed", None, "bad_json"),
    ("feed", f"[{{{TIME_FIELD}}}]", "bad_json"),
    ("feed", f"{{{TIME_FIELD}}}{{{TIME_FIELD}}}", "bad_json"),
    ("feed", f'{{{TIME_FIELD}}},{{"seal":"0"}}]}}', "bad_json"),
    ("feed", f"{{{TIME_FIELD},}}", "bad_json"),
    ("feed", f"{{{TIME_FIELD},'user_id':1}}", "bad_json"),
    ("feed", f'{{{TIME_FIELD},"user_id":NaN}}', "bad_json"),
    ("feed", f'{{{TIME_FIELD},"user_id":01}}', "bad_json"),
    ("feed", f'{{"action":"\\x",{TIME_FIELD}}}', "bad_json"),
    ("feed", f'{{"client":{{{TIME_FIELD}}}}}', "bad_time"),
    ("feed", '{"time":1741770000,"user_id":"x"}', "bad_time"),
    ("feed", '{"time":"2025-03-03T10:00:00"}', "bad_time"),
    ("feed", '{"time":"2025-03-03 10:00:00\\n"}', "bad_time"),
    ("feed", '{"time":"2025-03-03 24:00:00"}', "bad_time"),
    ("feed", '{"time":"2025-03-03 23:59:60"}', "bad_time"),
    ("feed", f'{{{TIME_FIELD},"user_id":1e2}}', "bad_id"),
    ("feed", f'{{{TIME_FIELD},"user_id":" 1"}}', "bad_id"),
    ("feed", f'{{{TIME_FIELD},"user_id":"+1"}}', "bad_id"),
    ("feed", f'{{{TIME_FIELD},"user_id":"١"}}', "bad_id"),
    ("feed", f'{{{TIME_FIELD},"user_id":"null"}}', "bad_id"),
    ("message", f'{{{TIME_FIELD},"receiver_id":9223372036854775808}}', "bad_id"),
]


def make_lines_df(spark, topic_payloads, first_id=0):
    rows = [
        {"line_id": line_id, "topic": topic, "payload": payload, "received_at": ARRIVAL}
        for line_id, (topic, payload, *_) in enumerate(topic_payloads, first_id)
    ]
    return make_df(spark, COLLECTOR_LINES, rows)


def test_parse_lines_assigns_first_matching_status(spark):
    parsed_rows = parse_lines(make_lines_df(spark, CASES)).orderBy("line_id").collect()
    assert [
        (topic, payload, row.status)
        for (topic, payload, _), row in zip(CASES, parsed_rows)
    ] == CASES


def reference_parse_payload(payload: str) -> tuple:
    try:
        event = json.loads(payload)
    except ValueError:
        event = None
    if not isinstance(event, dict):
        return "bad_json", None, None, None
    try:
        time = datetime.strptime(event.get("time"), "%Y-%m-%d %H:%M:%S")
    except (TypeError, ValueError):
        time = None
    if time is None or time.isoformat(sep=" ") != event["time"]:
        return "bad_time", None, None, None
    ids = [event.get("user_id"), event.get("receiver_id")]
    if not all(
        x is None or (re.fullmatch(r"-?[0-9]+", str(x)) and -(2**63) <= int(x) < 2**63)
        for x in ids
    ):
        return "bad_id", None, None, None
    return "ok", *(None if x is None else int(x) for x in ids), time


def test_parse_lines_matches_reference_parser_on_fuzzed_payloads(spark):
    rng = random.Random(7)
    valid_payload = f'{{"user_id":12,"receiver_id":"34",{TIME_FIELD},"client":{{"os":"a\\"b\\u00e9","tags":[1.5,null,{{}}]}}}}'

    def fuzz_payload() -> str:
        text = valid_payload
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(text) + 1)
            text = (
                text[:start]
                + rng.choice(["", *'{}[]":,\\ \t-.e0179'])
                + text[start + rng.choice([0, 1, 1, 5]) :]
            )
        return text

    payloads = [fuzz_payload() for _ in range(20_000)]
    parsed_df = parse_lines(
        make_lines_df(spark, [("message", payload) for payload in payloads])
    )
    expected = [
        (line_id, *reference_parse_payload(payload))
        for line_id, payload in enumerate(payloads)
    ]
    assert {status for _, status, *_ in expected} == {
        "ok",
        "bad_json",
        "bad_time",
        "bad_id",
    }
    assert_same_rows(
        parsed_df.select("line_id", "status", "user_id", "receiver_id", "time"),
        expected,
    )


VIEW_LINE = ("feed", f'{{{TIME_FIELD},"user_id":1,"action":"view"}}')
MESSAGE_LINE = ("message", f'{{{TIME_FIELD},"user_id":1,"receiver_id":2}}')
MALFORMED_LINE = ("feed", '{"user_id":')
