"""Approximate metrics computed from mergeable sketches, without shuffling per-user rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.clock import (
    DAY,
    to_calendar_date,
    micros_between,
    truncate_to_slot,
)
from feedgauge.operators.activity import has_user
from feedgauge.operators.periods import aggregate_by_day
from feedgauge.operators.retention import AUDIENCE_WINDOW_DAYS

# A HyperLogLog sketch of 2**14 registers takes 8 KB and has a standard error of 0.8%.
SKETCH_BITS = 14
# Overlap combines three estimates, so it uses larger sketches with half the standard error.
OVERLAP_SKETCH_BITS = 16

DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def build_user_sketches(
    feed: DataFrame, keys: Sequence[str] = (), bits: int = SKETCH_BITS
) -> DataFrame:
    """Return ``keys, day, events, users``: the exact count of rows with a user, and an HLL sketch of their ids."""
    aggregates = [
        F.count("*").alias("events"),
        F.hll_sketch_agg("user_id", bits).alias("users"),
    ]
    return aggregate_by_day(feed.where(has_user()), keys, *aggregates)


def estimate_rolling_audiences(
    daily_sketches: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Estimate active users from :func:`build_user_sketches` output, returning ``day, keys, events, dau, wau, mau``."""
    age = F.col("age")

    def estimate_active_users(window_days: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < window_days, F.col("users")))
        )

    day_offsets = F.sequence(F.lit(0), F.lit(max(AUDIENCE_WINDOW_DAYS.values()) - 1))
    return (
        daily_sketches.withColumn("age", F.explode(day_offsets))
        .groupBy(F.date_add("day", "age").alias("day"), *keys)
        .agg(
            F.sum(F.when(age == 0, F.col("events"))).alias("events"),
            *(
                estimate_active_users(window_days).alias(name)
                for name, window_days in AUDIENCE_WINDOW_DAYS.items()
            ),
        )
        .dropna(subset="events")
    )


def estimate_audience_overlap(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Estimate the overlap between daily feed users and message senders by inclusion-exclusion on HLL sketches.

    Returns ``day, events, dau, shared, feed_only``, where ``feed_only`` counts users outside the set of all senders.
    """
    sender_sketch = messages.agg(
        F.hll_sketch_agg("user_id", OVERLAP_SKETCH_BITS)
    ).scalar()
    daily_sketches = build_user_sketches(feed, bits=OVERLAP_SKETCH_BITS).withColumn(
        "senders", sender_sketch
    )
    dau = F.hll_sketch_estimate("users")
    raw_feed_only = F.hll_sketch_estimate(
        F.hll_union("users", "senders")
    ) - F.hll_sketch_estimate("senders")
    feed_only = F.greatest(F.lit(0), F.least(raw_feed_only, dau))
    return daily_sketches.select(
        "day",
        "events",
        dau.alias("dau"),
        (dau - feed_only).alias("shared"),
        feed_only.alias("feed_only"),
    )


def estimate_delay_quantiles(
    events: DataFrame, keys: Sequence[str] = (), rank_error: float = 0.0005
) -> DataFrame:
    """Estimate ingestion delay quantiles, in seconds, per arrival day.

    Each quantile is an observed delay with a relative rank error of at most ``rank_error``.
    """
    delay_seconds = micros_between("time", "received_at") / 1e6
    probabilities = list(DELAY_QUANTILES.values())
    accuracy = math.ceil(1 / rank_error)
    daily_delays = (
        events.dropna(subset="time")
        .select(
            *keys,
            truncate_to_slot("received_at", DAY).alias("arrival_day"),
            delay_seconds.alias("delay"),
        )
        .groupBy(*keys, "arrival_day")
        .agg(
            F.count("*").alias("row_count"),
            F.max("delay").alias("max_seconds"),
            F.percentile_approx("delay", probabilities, accuracy).alias("quantiles"),
        )
    )
    quantiles = {name: F.col("quantiles")[i] for i, name in enumerate(DELAY_QUANTILES)}
    return daily_delays.withColumns(
        {"arrival_day": to_calendar_date("arrival_day"), **quantiles}
    ).drop("quantiles")


def find_heavy_hitters(
    events: DataFrame, keys: Sequence[str] = (), min_share: float = 0.002
) -> DataFrame:
    """Return ``keys, user_id, events, total`` for accounts with at least ``min_share`` of the rows that have a user.

    Accounts below half that share are never reported. A frequent-items sketch with ``m`` counters has an error of
    at most ``3.5 / m`` of the total, so ``20 / min_share`` counters keep estimates for both groups well clear of
    the cutoff at ``0.75 * min_share``.
    """
    num_candidates = math.ceil(2 / min_share)
    num_counters = math.ceil(20 / min_share)
    top_users = F.call_function(
        "approx_top_k", F.col("user_id"), F.lit(num_candidates), F.lit(num_counters)
    )
    return (
        events.where(has_user())
        .groupBy(*keys)
        .agg(top_users.alias("leaders"), F.count("*").alias("total"))
        .select(*keys, F.inline("leaders").alias("user_id", "events"), "total")
        .where(F.col("events") >= 0.75 * min_share * F.col("total"))
    )
