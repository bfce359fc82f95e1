"""Period partition keys and the default delivery channel for outbox messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgauge.functions.text import format_timestamp_minutes

DEFAULT_CHANNEL = "default"


def format_day_period(day: Column) -> Column:
    """Format a date as a daily digest period, ``yyyyMMdd``."""
    return F.date_format(day, "yyyyMMdd")


def format_bucket_period(ts: Column) -> Column:
    """Format a bucket timestamp as an alert period, ``yyyyMMddHHmm``."""
    return F.translate(format_timestamp_minutes(ts), "- :", "")
