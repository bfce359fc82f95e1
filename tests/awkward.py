"""A small synthetic warehouse focused on edge cases: ties, boundaries, nulls and extreme ids."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from feedgauge.functions.clock import floor_time
from feedgauge.sources import schemas
from feedgauge.sources.schemas import LONG, STRING, TIMESTAMP_NTZ, Table, build_schema
from tests.tables import QUARTER_HOUR, at, write_table

ONE_MICROSECOND = timedelta(microseconds=1)
USER_IDS = [None, -(2**63), 2**63 - 1, -5, 0, *range(1, 20), *[7] * 12]
CLICKSTREAM = Table(
    "events", build_schema(user_id=LONG, ts=TIMESTAMP_NTZ, event_type=STRING)
)

# Events cluster around midnights, job run times, cutoffs, and New York's daylight saving time gap.
BASE_TIMESTAMPS = [
    at(text)
    for text in (
        "1970-01-01 00:00",
        "2025-03-03 00:00",
        "2025-03-09 02:30",
        "2025-03-24 00:00",
        *(f"2025-03-{day} 11:00" for day in (29, 30, 31)),
        *(f"2025-04-0{day} 11:00" for day in (1, 2, 3, 4, 5, 6, 6)),
        "2025-04-05 00:00",
        "2025-04-06 00:00",
        "2025-04-07 00:00",
    )
]
TIME_OFFSETS = [timedelta(0)] * 4 + [
    ONE_MICROSECOND,
    -ONE_MICROSECOND,
    timedelta(minutes=7),
    timedelta(seconds=200.5),
]
DELAYS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 0, 0, 7, 7, 15, 30, 45, 24 * 60, 5 * 24 * 60, -120)
]

# Synthetic payloads, intentionally malformed.
PAYLOADS = [
    None,
    "",
    "null",
    '[{"time":"2025-03-09 02:30:00"}]',
    '{"time":"2025-03-09 02:30:00"} trailing',
    '{"time":"2025-03-09 02:30:00"',
    '{"time":"2025-02-29 10:00:00","user_id":1}',
    '{"time":"2025-3-9 02:30:00","user_id":1}',
    '{"time":"2025-03-09 02:30:00","user_id":"-007","receiver_id":2,"action":" Vi\\u00e9w"}',
    '{"time":"1400-01-01 00:00:00","user_id":null,"action":[1,{"a":true}]}',
    '{"time":"9999-12-31 23:59:59","user_id":9223372036854775807,"receiver_id":1.0}',
    '{"time":"2025-03-09 02:30:00","user_id":9223372036854775808}',
]


def write_edge_case_warehouse(warehouse_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    feed = _with_duplicates(rng, [_random_feed_row(rng) for _ in range(4000)])
    view_spike = [
        {"user_id": user_id, "action": "view", "time": at("2025-04-06 10:50")}
        for user_id in range(200)
    ]
    messages = [
        {**_random_event(rng), "receiver_id": rng.choice([*USER_IDS, 99])}
        for _ in range(1200)
    ]
    collector_lines = [
        {
            "line_id": line_id,
            "topic": topic,
            "payload": payload,
            "received_at": _random_timestamp(rng),
        }
        for line_id, (topic, payload) in enumerate(
            (t, p) for t in ("feed", "message", "", None) for p in PAYLOADS
        )
    ]
    clicks = [
        {
            **row,
            "ts": row["time"],
            "event_type": rng.choice(["click", "like", "view", None]),
        }
        for row in feed
    ]

    write_table(warehouse_dir, schemas.FEED, feed + view_spike)
    write_table(warehouse_dir, schemas.MESSAGES, _with_duplicates(rng, messages))
    write_table(
        warehouse_dir,
        schemas.USERS,
        [_random_user(rng, user_id) for user_id in range(-5, 15)],
    )
    write_table(
        warehouse_dir, schemas.COLLECTOR_LINES, _with_duplicates(rng, collector_lines)
    )
    write_table(
        warehouse_dir,
        schemas.READINGS,
        _with_duplicates(rng, _random_readings(rng)) + _constant_readings_with_spikes(),
    )
    write_table(warehouse_dir, schemas.CATALOG, _catalog_rows())
    write_table(
        warehouse_dir,
        schemas.JOB_RUNS,
        [_random_job_run(rng, run_id) for run_id in range(300)],
    )
    write_table(
        warehouse_dir,
        schemas.INCIDENTS,
        [_random_incident(rng, incident_id) for incident_id in range(20)],
    )
    write_table(warehouse_dir, CLICKSTREAM, clicks)

    outcomes = ["delivered", "Delivered", "delivered ", "timeout", None]
    outbox_messages = [
        {
            **_random_notification(rng),
            "message_id": n,
            "created_at": _random_timestamp(rng),
        }
        for n in range(300)
    ]
    receipts = [
        {
            **_random_notification(rng),
            "receipt_id": n,
            "outcome": rng.choice(outcomes),
            "delivered_at": _random_timestamp(rng),
        }
        for n in range(900)
    ]
    write_table(warehouse_dir, schemas.OUTBOX_MESSAGES, outbox_messages)
    write_table(
        warehouse_dir, schemas.DELIVERY_RECEIPTS, _with_duplicates(rng, receipts)
    )


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _random_timestamp(rng: random.Random) -> datetime:
    return (
        rng.choice(BASE_TIMESTAMPS)
        + QUARTER_HOUR * rng.randint(-9, 9)
        + rng.choice(TIME_OFFSETS)
    )


def _random_event(rng: random.Random) -> dict:
    event_time = _random_timestamp(rng)
    return {
        "user_id": rng.choice(USER_IDS),
        "time": None if rng.random() < 0.02 else event_time,
        "os": rng.choice(["ios", "ios", "ios", "", None]),
        "country": rng.choice(["Aé", "Aé", "Aé", "Aé", None]),
        "received_at": max(
            event_time + rng.choice(DELAYS) + rng.choice(TIME_OFFSETS), at("2025-03-02")
        ),
    }


def _random_feed_row(rng: random.Random) -> dict:
    action = rng.choice(
        [*["view"] * 6, *["like"] * 3, " VIEW ", "\tlike", "LİKE", "", None]
    )
    post_id = rng.choice([None, -1, *range(12), *[3] * 8])
    return {
        **_random_event(rng),
        "action": action,
        "post_id": post_id,
        "app_version": rng.choice(["1", "2", None]),
    }


def _random_user(rng: random.Random, user_id: int) -> dict:
    return {
        "user_id": user_id,
        "registered_at": rng.choice([None, _random_timestamp(rng)]),
        "acquired_via": rng.choice(["ads", "Ads", "", None]),
        "age": rng.choice([None, -1, 30, 999]),
    }


def _random_readings(rng: random.Random) -> list[dict]:
    rows = []
    for node_id in (-(2**63), -1, 0, 40):
        for metric in ("queue", "latency", "errors", "load", "unlisted"):
            baseline = rng.choice([0, 10])
            ts = at("2025-04-04 22:00")
            for _ in range(rng.choice([1, 5, 6, 60, 120])):
                ts += QUARTER_HOUR * rng.choice([1] * 12 + [4, 5])
                baseline += 20 * (rng.random() < 0.02)
                for delay_minutes in rng.choice([[15]] * 8 + [[15, 22], [90], [22]]):
                    typical_values = [baseline + rng.choice([0, 0, 0, 0.1, 1, 2])] * 80
                    value = rng.choice(
                        [*typical_values, None, math.nan, math.inf, -math.inf, -1, 500]
                    )
                    received_at = ts + timedelta(minutes=delay_minutes)
                    rows.append(
                        dict(
                            node_id=node_id,
                            metric=metric,
                            ts=ts,
                            value=value,
                            received_at=received_at,
                        )
                    )
    return rows


def _constant_readings_with_spikes() -> list[dict]:
    """Return constant readings for several nodes, two of which spike in the last closed bucket."""
    return [
        {
            "node_id": node_id,
            "metric": "<fan>",
            "ts": at("2025-04-06 10:45") - QUARTER_HOUR * lag,
            "value": value,
        }
        for node_id, last_value in enumerate(
            [1.0, 1.0, 1.0, 1.0, 1 + 1e-10, math.nan, None, -1.0, 1e12], start=100
        )
        for lag, value in enumerate([last_value, *[1.0] * 7])
    ]


def _catalog_rows() -> list[dict]:
    return [
        {
            "metric": "views",
            "display_name": "Views <all>",
            "dashboard_url": "https://example.invalid/?a=1&b=2",
        },
        {
            "metric": "queue",
            "channel": "ops",
            "fence_width": math.nan,
            "window_rows": 1,
        },
        {"metric": "latency", "fence_width": 0.5, "window_rows": 8},
        {"metric": "errors", "fence_width": -1.0, "window_rows": 0},
        {"metric": "load", "fence_width": math.inf, "window_rows": 2**31 - 1},
    ]


def _random_job_run(rng: random.Random, run_id: int) -> dict:
    job_name = rng.choice(["alert", "alert", "alert", "feed", "app", "Feed"])
    started_at = _random_timestamp(rng)
    scheduled_at = max(floor_time(started_at), at("2025-03-02 22:07"))
    return {
        "run_id": run_id,
        "job_name": job_name,
        "scheduled_at": scheduled_at,
        "started_at": started_at,
    }


def _random_notification(rng: random.Random) -> dict:
    return {
        "kind": rng.choice(["alert", "feed", None]),
        "period": rng.choice(["202503090215", "202504052345", "20250405", None]),
        "metric": rng.choice(["load", "", None]),
        "node_id": rng.choice([2**63 - 1, None]),
        "channel": rng.choice(["é", "e\u0301", "", None]),
    }


def _random_incident(rng: random.Random, incident_id: int) -> dict:
    start = _random_timestamp(rng)
    end = rng.choice(
        [
            None,
            start,
            start - timedelta(minutes=3),
            start + QUARTER_HOUR,
            start + 5 * QUARTER_HOUR + ONE_MICROSECOND,
        ]
    )
    return {
        "incident_id": incident_id,
        "kind": rng.choice(["outage", None]),
        "started_at": start,
        "ended_at": end,
    }
