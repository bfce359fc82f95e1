"""Find the periods covered by the logs, where an empty bucket means zero events rather than missing data.

Device clock skew can shift event times by years, so coverage is based on arrival dates.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.clock import DAY, WEEK, get_slot_index, truncate_to_slot

# Half-open interval: [start, end).
Period = tuple[datetime, datetime]


def find_covered_periods(*logs: DataFrame, max_gap: timedelta = WEEK) -> list[Period]:
    """Merge days with arrivals into sorted whole-day periods, allowing gaps of up to ``max_gap`` within a period.

    Logs without a ``received_at`` column fall back to ``time`` as the arrival time.
    """
    arrivals = (
        log.select("received_at" if "received_at" in log.columns else "time").toDF("at")
        for log in logs
    )
    days = (
        reduce(DataFrame.union, arrivals).select(truncate_to_slot("at", DAY)).distinct()
    )
    periods: list[Period] = []
    for (day,) in sorted(days.collect()):
        start = periods.pop()[0] if periods and day - periods[-1][1] <= max_gap else day
        periods.append((start, day + DAY))
    return periods


def with_covered_slots(df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Explode each row into one row per ``slot`` in ``periods``, adding the ``period`` index."""
    bounds = F.lit(
        [[get_slot_index(start), get_slot_index(end) - 1] for start, end in periods]
    ).cast("array<array<long>>")
    period_rows = df.select("*", F.posexplode(bounds).alias("period", "bounds"))
    return period_rows.withColumn(
        "slot", F.explode(F.sequence(F.get("bounds", 0), F.get("bounds", 1)))
    ).drop("bounds")
