"""Tests for the time, numeric and text column expressions."""

import math
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from feedgauge.functions import clock, numbers, text
from tests.tables import at


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_safe_ratio_rounds_half_even_and_returns_null_for_zero_divisor(spark):
    pairs = [(1, 16), (3, 16), (2, 3), (1, 0), (0, 0)]
    ratios = evaluate(
        spark, *(numbers.safe_ratio(F.lit(a), F.lit(b)) for a, b in pairs)
    )
    assert ratios == [0.062, 0.188, 0.667, None, None]


def test_rounding_does_not_produce_negative_zero(spark):
    assert evaluate(
        spark, text.format_signed_percent(numbers.round_half_even(F.lit(-0.001), 2))
    ) == ["+0.00%"]


def test_non_finite_values_become_null(spark):
    values = [1.5, -1.0, math.nan, math.inf, -math.inf]
    assert evaluate(
        spark, *(numbers.finite_or_null(F.lit(value)) for value in values)
    ) == [1.5, -1.0, None, None, None]


@pytest.mark.parametrize("size", [None, 4])
def test_quantiles_interpolate(spark, size):
    values = F.lit([1.0, 2.0, 4.0, 8.0])
    assert evaluate(
        spark, *(numbers.sorted_quantile(values, q, size) for q in (0, 0.25, 0.75, 1))
    ) == [1, 1.75, 5, 8]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
@pytest.mark.parametrize("width", [clock.BUCKET, clock.DAY, clock.WEEK])
def test_slots_ignore_session_time_zone(spark, configure, zone, width):
    configure("spark.sql.session.timeZone", zone)
    timestamps = [
        at("2025-03-09 02:44:59.999999"),
        at("2025-03-10 00:00"),
        at("1969-12-31 23:59:59.5"),
    ]
    starts = evaluate(
        spark,
        *(
            clock.slot_start(clock.to_slot_index(clock.instant(ts), width), width)
            for ts in timestamps
        ),
    )
    assert starts == [clock.floor_time(ts, width) for ts in timestamps]
    assert all(
        timedelta(0) <= ts - start < width for ts, start in zip(timestamps, starts)
    )


@pytest.mark.parametrize(
    "width",
    [clock.BUCKET, clock.DAY, clock.WEEK, timedelta(minutes=11, microseconds=1)],
)
def test_truncate_to_slot_matches_floor_time(spark, configure, width):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    timestamps = [
        at("0001-01-01"),
        at("1969-12-31 23:59:59.5"),
        at("2025-03-10"),
        at("9999-12-31 23:59:59.999999"),
    ]
    times_df = spark.range(1).select(
        F.explode(F.array(F.lit(None), *map(clock.instant, timestamps))).alias("time")
    )
    starts = [
        start
        for (start,) in times_df.select(
            clock.truncate_to_slot("time", width).cast("string")
        ).collect()
    ]
    assert list(map(at, starts)) == [clock.floor_time(ts, width) for ts in timestamps]


def test_weeks_start_on_monday():
    assert clock.floor_time(at("2025-03-09 23:59"), clock.WEEK) == at("2025-03-03")


def test_event_time_round_trips_in_dst_gap(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    ts = at("2025-03-09 02:30:00.000001")
    round_tripped = clock.from_event_time(clock.to_event_time(clock.instant(ts)))
    assert evaluate(
        spark, round_tripped, text.format_timestamp_minutes(round_tripped)
    ) == [ts, "2025-03-09 02:30"]


def test_instant_rejects_time_zone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        clock.instant(datetime(2025, 1, 1, tzinfo=UTC))


def test_format_decimal_omits_exponent_and_trailing_zeros(spark):
    values = [10_000_000, 100.0, 0, 0.25, 10.105, -3.5, None]
    formatted = evaluate(
        spark, *(text.format_decimal(F.lit(value)) for value in values)
    )
    assert formatted == ["10000000", "100", "0", "0.25", "10.105", "-3.5", None]


def test_template_renders_null_as_na_and_rejects_unknown_fields(spark):
    body = text.render_template(
        "{a} is 5% of {b}", a=text.escape_html(F.lit('<x> & "y"')), b=F.lit(None)
    )
    assert evaluate(spark, body) == ["&lt;x&gt; &amp; &quot;y&quot; is 5% of n/a"]
    with pytest.raises(ValueError, match="Unknown template field"):
        text.render_template("{typo}", a=F.lit(1))
