"""Data quality checks and cleaning that keep logging faults from being mistaken for changes in behaviour."""

import string
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.clock import (
    BUCKET,
    to_calendar_date,
    get_slot_index,
    slot_start,
)
from feedgauge.functions.numbers import total
from feedgauge.operators.activity import is_like, is_view
from feedgauge.operators.kpis import feed_count_aggs, with_ctr
from feedgauge.operators.periods import (
    aggregate_by_day,
    aggregate_by_slot,
    filter_time_range,
)
from feedgauge.operators.skew import has_hot_key
from feedgauge.operators.task_sizes import compute_num_partitions
from feedgauge.sources.schemas import EVENT_DAY

# Columns that identify a feed event. Deduplication sorts the log, which is fastest with time as the leading key.
EVENT_DEDUP_KEYS = ("time", "user_id", "post_id", "action")


def compute_log_quality(
    feed: DataFrame, messages: DataFrame, late_after: timedelta = BUCKET
) -> DataFrame:
    """Count incomplete, invalid, future-dated, late and exact duplicate rows per log and arrival day."""
    is_invalid_action = ~(is_view() | is_like()).eqNullSafe(True)
    return _compute_quality_metrics(
        feed, "feed", is_invalid_action, late_after
    ).unionByName(
        _compute_quality_metrics(
            messages, "message", F.col("receiver_id").isNull(), late_after
        )
    )


def _compute_quality_metrics(
    events: DataFrame, log_name: str, is_invalid: Column, late_after: timedelta
) -> DataFrame:
    event_time = F.col("time")
    received_at = F.col("received_at")
    checks = {
        "null_user": F.col("user_id").isNull(),
        "null_time": event_time.isNull(),
        "odd_rows": is_invalid,
        "future_rows": event_time > received_at,
        "late_rows": received_at - event_time > F.lit(late_after),
    }
    return (
        _deduplicate_with_counts(events)
        .groupBy(
            F.lit(log_name).alias("log_name"),
            to_calendar_date(received_at).alias("arrival_day"),
        )
        .agg(
            F.sum("copies").alias("row_count"),
            *(
                total("copies", condition).alias(name)
                for name, condition in checks.items()
            ),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
        )
    )


def _deduplicate_with_counts(events: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``.

    Nearly all rows are distinct, so map-side aggregation would hold a whole input split in memory without reducing
    the shuffle. Rows are therefore repartitioned first. Only hot keys, which would cause skew, are pre-aggregated.
    """
    # Duplicates share their arrival time, so checking that column alone usually rules out hot keys.
    is_hot = has_hot_key(
        events.where(has_hot_key(events, ["received_at"])), events.columns
    )
    copy_count = F.count("*").alias("copies")
    non_hot_counts = (
        events.where(~is_hot)
        .repartition(compute_num_partitions(events), *events.columns)
        .groupBy(events.columns)
        .agg(copy_count)
    )
    return non_hot_counts.unionByName(
        events.where(is_hot).groupBy(events.columns).agg(copy_count)
    )


def find_activity_gaps(
    events: DataFrame, keys: Sequence[str], start: datetime, end: datetime
) -> DataFrame:
    """Return ``keys, gap_start, gap_end, buckets`` for each run of consecutive buckets in which a key has no rows.

    Only keys with at least one row in the period are checked. Leading and trailing gaps are included.
    """
    active_slots = aggregate_by_slot(filter_time_range(events, start, end), keys)
    key_window = Window.partitionBy(*keys).orderBy("slot")
    lagged_slots = active_slots.withColumns(
        {
            "previous": F.lag("slot", 1, get_slot_index(start) - 1).over(key_window),
            "is_last": F.lead("slot").over(key_window).isNull(),
        }
    )

    def build_gap(first_slot: Column, stop_slot: Column) -> Column:
        return F.struct(first_slot.alias("first"), stop_slot.cast("long").alias("stop"))

    preceding_gap = build_gap(F.col("previous") + 1, F.col("slot"))
    trailing_gap = F.when(
        F.col("is_last"), build_gap(F.col("slot") + 1, F.lit(get_slot_index(end)))
    )
    first_slot = F.col("first")
    stop_slot = F.col("stop")
    return (
        lagged_slots.select(*keys, F.inline(F.array(preceding_gap, trailing_gap)))
        .where(first_slot < stop_slot)
        .select(
            *keys,
            slot_start(first_slot).alias("gap_start"),
            slot_start(stop_slot).alias("gap_end"),
            (stop_slot - first_slot).alias("buckets"),
        )
    )


def cleaned_feed(feed: DataFrame, dated: bool = False) -> DataFrame:
    """Deduplicate feed events, keeping the earliest received row and its occurrence count in ``copies``.

    Actions are trimmed and lowercased (ASCII only; accented letters are unchanged). Rows with a null time are dropped.

    The log is shuffled once, into time ranges of roughly equal row count, and deduplicated within each partition.
    ``dated`` adds ``event_day``, so the result can be written partitioned by day without another shuffle or sort.
    """
    normalized_action = F.translate(
        F.trim("action"), string.ascii_uppercase, string.ascii_lowercase
    )
    action = F.when(is_view() | is_like(), F.col("action")).otherwise(normalized_action)
    attribute_columns = [
        name for name in feed.columns if name not in (*EVENT_DEDUP_KEYS, "received_at")
    ]
    # User attributes repeat with the user id, so keeping these columns adjacent improves shuffle compression.
    events = feed.dropna(subset="time").select(
        F.lit(1).alias("copies"),
        "user_id",
        *attribute_columns,
        action.alias("action"),
        "post_id",
        "time",
        "received_at",
    )

    # Pre-aggregate only hot keys, to avoid skew. Checking the time column alone usually rules them out.
    is_hot = has_hot_key(events.where(has_hot_key(events, ["time"])), EVENT_DEDUP_KEYS)
    partitioned_events = (
        events.where(~is_hot)
        .unionByName(_deduplicate_by_keys(events.where(is_hot), EVENT_DEDUP_KEYS))
        .repartitionByRange(compute_num_partitions(feed), *EVENT_DEDUP_KEYS)
        .select(*EVENT_DEDUP_KEYS, "received_at", *attribute_columns, "copies")
    )
    if dated:
        return _deduplicate_by_keys(
            partitioned_events.withColumn(EVENT_DAY, to_calendar_date("time")),
            [EVENT_DAY, *EVENT_DEDUP_KEYS],
        )
    return _deduplicate_by_keys(partitioned_events, EVENT_DEDUP_KEYS)


def _deduplicate_by_keys(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the earliest received row for each key and sum ``copies`` across its duplicates."""
    attribute_columns = [
        name for name in events.columns if name not in (*keys, "received_at", "copies")
    ]
    return (
        events.groupBy(*keys)
        .agg(
            F.min(F.struct("received_at", *attribute_columns)).alias("first"),
            F.sum("copies").alias("copies"),
        )
        .select(*keys, "first.*", "copies")
        .select(events.columns)
    )


def compute_cleaned_kpis(cleaned_events: DataFrame) -> DataFrame:
    """Compute daily KPIs for a cleaned feed, including counts of ``events`` and ``removed`` duplicates."""
    count_aggs = [
        F.count("*").alias("events"),
        F.sum(F.col("copies") - 1).alias("removed"),
    ]
    return with_ctr(
        aggregate_by_day(cleaned_events, [], *count_aggs, *feed_count_aggs())
    )
