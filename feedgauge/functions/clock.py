"""Timestamp arithmetic on ``timestamp_ntz`` columns, independent of the session time zone.

A *slot* is a fixed-width time window, identified by its start timestamp or its index; indexes make it easy
to find adjacent slots. A *bucket* is the 15-minute slot used by the intraday metrics.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
BUCKET = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
BUCKETS_PER_HOUR = HOUR // BUCKET
BUCKETS_PER_DAY = DAY // BUCKET
BUCKETS_PER_WEEK = WEEK // BUCKET

# A Monday midnight before any real timestamp, so slot indexes are never negative and weeks start on Monday.
_ORIGIN = datetime.min
_UNIX_EPOCH = datetime(1970, 1, 1)


def _as_timestamp_ntz(column: Column | str) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("timestamp_ntz")


def instant(moment: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    if moment.tzinfo is not None:
        raise ValueError(f"Give times on the logs' own clock, without a zone: {moment}")
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def floor_time(moment: datetime, width: timedelta = BUCKET) -> datetime:
    """Return the start of the slot containing ``moment``."""
    return _ORIGIN + width * get_slot_index(moment, width)


def get_slot_index(moment: datetime, width: timedelta = BUCKET) -> int:
    """Return the index of the slot containing ``moment``, consistent with :func:`to_slot_index`."""
    return (moment - _ORIGIN) // width


def integer_divide(dividend: Column, divisor: Column | int | timedelta) -> Column:
    """Perform exact integer division of an integer or interval column, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def to_calendar_date(ts: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return _as_timestamp_ntz(ts).cast("date")


def truncate_to_slot(ts: Column | str, width: timedelta = BUCKET) -> Column:
    """Truncate a timestamp to the start of its slot, for use as a grouping or join key on raw events.

    This uses integer arithmetic, whereas :func:`to_calendar_date` and :func:`to_slot_index` use calendar
    conversions that cost more than reading the column. As with any Spark time window, rows with a null
    timestamp are dropped, and only one is allowed per ``select`` or ``groupBy``.
    """
    offset = (_ORIGIN - _UNIX_EPOCH) % width
    return F.window(
        _as_timestamp_ntz(ts), format_duration(width), startTime=format_duration(offset)
    ).start


def to_slot_index(ts: Column | str, width: timedelta = BUCKET) -> Column:
    """Return the index of the slot containing a timestamp. Slots are start-inclusive and end-exclusive."""
    return integer_divide(_as_timestamp_ntz(ts) - instant(_ORIGIN), width)


def slot_start(slot_index: Column, width: timedelta = BUCKET) -> Column:
    """Return the start timestamp of a slot."""
    return instant(_ORIGIN) + F.lit(width) * slot_index


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return integer_divide(
        _as_timestamp_ntz(end) - _as_timestamp_ntz(start), MICROSECOND
    )


def epoch_micros(ts: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(instant(_UNIX_EPOCH), ts)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``; the inverse of :func:`epoch_micros`."""
    return instant(_UNIX_EPOCH) + F.lit(MICROSECOND) * micros


def to_event_time(ts: Column | str) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC and return a zoned timestamp, the only type that watermarks accept."""
    return F.timestamp_micros(epoch_micros(ts))


def from_event_time(event_time: Column | str) -> Column:
    """Convert an event time back to ``timestamp_ntz``; the inverse of :func:`to_event_time`."""
    return from_epoch_micros(F.unix_micros(event_time))


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{duration // MICROSECOND} microseconds"
