"""Time-range filters for event logs, and aggregations by day or slot.

Apply the filters to each log before bucketing or joining; Spark cannot push them down through either. Its Parquet
reader skips no data for a predicate on a ``timestamp_ntz``, although the plan lists it as a pushed filter, so each
predicate is also applied to the log's day column, if present.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.clock import (
    BUCKET,
    DAY,
    MICROSECOND,
    to_calendar_date,
    floor_time,
    instant,
    to_slot_index,
    truncate_to_slot,
)
from feedgauge.operators.skew import join_lookups
from feedgauge.sources.schemas import DAY_COLUMNS


def filter_time_range(
    events: DataFrame,
    start: datetime | None,
    end: datetime | None,
    column: str = "time",
) -> DataFrame:
    """Return rows in ``[start, end)``; ``None`` leaves that side unbounded."""
    day_column = DAY_COLUMNS.get(column)
    if start is not None:
        events = events.where(F.col(column) >= instant(start))
        if day_column in events.columns:
            events = events.where(F.col(day_column) >= to_calendar_date(instant(start)))
    if end is not None:
        events = events.where(F.col(column) < instant(end))
        if day_column in events.columns:
            events = events.where(
                F.col(day_column) <= to_calendar_date(instant(end - MICROSECOND))
            )
    return events


def start_of_day(as_of: datetime, days_ago: int = 0) -> datetime:
    """Return the start of the day ``days_ago`` days before ``as_of``."""
    return floor_time(as_of, DAY) - DAY * days_ago


def filter_day(events: DataFrame, as_of: datetime, days_ago: int = 1) -> DataFrame:
    """Return rows from one calendar day, yesterday by default."""
    return filter_time_range(
        events, start_of_day(as_of, days_ago), start_of_day(as_of, days_ago - 1)
    )


def filter_trailing_days(
    events: DataFrame, as_of: datetime, days: int | None = 7
) -> DataFrame:
    """Return rows from the last ``days`` complete days, or from all complete days if ``None``."""
    return filter_time_range(
        events, None if days is None else start_of_day(as_of, days), start_of_day(as_of)
    )


def filter_since_day(
    events: DataFrame, as_of: datetime, days_ago: int | None = 1, column: str = "time"
) -> DataFrame:
    """Return rows since the start of the day ``days_ago`` days before ``as_of``, or all history if ``None``."""
    start = None if days_ago is None else start_of_day(as_of, days_ago)
    return filter_time_range(events, start, None, column)


def filter_closed_buckets(
    events: DataFrame, as_of: datetime, width: timedelta = BUCKET, column: str = "time"
) -> DataFrame:
    """Return rows before the bucket that is still open at ``as_of``."""
    return filter_time_range(events, None, floor_time(as_of, width), column)


def filter_received_by(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return rows received at or before ``as_of``, so that past runs are reproducible."""
    return filter_time_range(events, None, as_of + MICROSECOND, "received_at")


def aggregate_by_day(
    events: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate timestamped events by key and calendar day, returning ``keys, day`` and the aggregates."""
    return _aggregate_by_period(
        events, keys, truncate_to_slot("time", DAY).alias("day"), aggregates
    ).withColumn("day", to_calendar_date("day"))


def aggregate_by_slot(
    events: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    width: timedelta = BUCKET
) -> DataFrame:
    """Aggregate timestamped events by key and slot, returning ``keys, ts``, the aggregates and ``slot``."""
    slots = _aggregate_by_period(
        events, keys, truncate_to_slot("time", width).alias("ts"), aggregates
    )
    return slots.withColumn("slot", to_slot_index("ts", width))


def join_on_day(
    events: DataFrame, daily_lookup: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Inner join events to the materialized table ``daily_lookup`` on calendar day and ``keys``."""
    daily_lookup = daily_lookup.withColumn(
        "midnight", F.col("day").cast("timestamp_ntz")
    )
    return join_lookups(
        events.withColumn("midnight", truncate_to_slot("time", DAY)),
        (daily_lookup, ["midnight", *keys]),
    ).drop("midnight")


def _aggregate_by_period(
    events: DataFrame,
    keys: Sequence[str],
    period_start: Column,
    aggregates: Sequence[Column],
) -> DataFrame:
    return (
        events.groupBy(*keys, period_start).agg(*aggregates)
        if aggregates
        else events.select(*keys, period_start).distinct()
    )
