"""As-of matching of events: likes to preceding views, and messages to subsequent replies."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    to_calendar_date,
    epoch_micros,
    from_epoch_micros,
    integer_divide,
)
from feedgauge.functions.numbers import total
from feedgauge.operators.activity import is_like, is_view
from feedgauge.operators.skew import has_hot_key
from feedgauge.operators.task_sizes import compute_num_partitions
from feedgauge.workspace import checkpoint_dataframe

_MICROS_PER_SECOND = 1_000_000
_MIN_BLOCK_DURATION = 2 * HOUR

# Each task sorts two events per message and also holds the histogram of reply delays.
REPLY_MESSAGES_PER_TASK = 125_000


def compute_asof_delays(
    events: DataFrame,
    keys: Sequence[str],
    within: timedelta,
    simultaneous: bool,
    tasks: int | None = None,
) -> DataFrame:
    """Compute each probe's delay in microseconds since its key's latest reference event; null beyond ``within``.

    ``events`` has ``keys``, a timestamp ``at`` in microseconds, and ``is_mark``, which flags reference events; the
    other rows are probes. Returns ``at, probes, wait``, where each row represents ``probes`` events with the same
    key and timestamp. ``simultaneous`` allows matches on equal timestamps.

    To avoid a pairwise join, events are shuffled once and sorted by key in ``tasks`` partitions (derived from the
    row count by default). Only hot keys are pre-aggregated and split into time blocks first, to mitigate skew.
    """
    event_time = F.col("at")
    probe_count = F.col("probes")
    delay = F.col("wait")
    is_hot_key = has_hot_key(events, keys)
    # From here on, reference events are identified by probes == 0.
    non_skewed = events.where(~is_hot_key).select(
        F.lit(0).alias("block"),
        F.when(F.col("is_mark"), 0).otherwise(1).alias("probes"),
        *keys,
        "at",
    )
    block_window = Window.partitionBy(*keys, "block").orderBy(event_time)
    preceding_window = block_window.rangeBetween(
        Window.unboundedPreceding, 0 if simultaneous else -1
    )
    return (
        non_skewed.unionByName(
            _build_timeline_blocks(events.where(is_hot_key), keys, within)
        )
        .repartition(tasks or compute_num_partitions(events), *keys, "block")
        .withColumn(
            "wait",
            event_time
            - F.max(F.when(probe_count == 0, event_time)).over(preceding_window),
        )
        .where(probe_count > 0)
        .select(
            "at", "probes", F.when(delay <= within // MICROSECOND, delay).alias("wait")
        )
    )


def _build_timeline_blocks(
    events: DataFrame, keys: Sequence[str], within: timedelta
) -> DataFrame:
    """Split events into time blocks (``keys, block, probes, at``), merging those of equal key, timestamp and type.

    Each block also gets the previous block's last reference event if in range; no match can be older than that.
    """
    tolerance = within // MICROSECOND
    block_width = max(within, _MIN_BLOCK_DURATION) // MICROSECOND
    event_time = F.col("at")
    is_reference = F.col("is_mark")
    block_offset = F.col("carried")
    overlaps_next_block = is_reference & (
        F.pmod(event_time, block_width) + tolerance >= block_width
    )
    block_offsets = F.when(overlaps_next_block, F.lit([0, 1])).otherwise(F.lit([0]))
    block_start = (
        event_time
        - F.pmod(event_time, block_width)
        + block_offset.cast("long") * block_width
    )
    return (
        events.withColumn("carried", F.explode(block_offsets))
        .groupBy(
            *keys,
            block_start.alias("block"),
            F.when(block_offset == 0, event_time).alias("instant"),
            "is_mark",
        )
        .agg(
            F.when(is_reference, 0).otherwise(F.count("*")).alias("probes"),
            F.max("at").alias("at"),
        )
        .drop("instant", "is_mark")
    )


def like_attribution(
    feed: DataFrame, within: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute the daily count and mean delay of likes attributed to the same user's view of the same post."""
    has_join_keys = F.col("user_id").isNotNull() & F.col("post_id").isNotNull()
    events = (
        feed.dropna(subset="time")
        .where(is_like() | (is_view() & has_join_keys))
        .select(
            "user_id",
            "post_id",
            epoch_micros("time").alias("at"),
            is_view().alias("is_mark"),
        )
    )
    delays = compute_asof_delays(
        events,
        ["user_id", "post_id"],
        within,
        simultaneous=True,
        tasks=compute_num_partitions(feed),
    )
    matched_count = total("probes", F.col("wait").isNotNull())
    total_delay_seconds = F.sum(F.col("wait") / _MICROS_PER_SECOND * F.col("probes"))
    return delays.groupBy(
        to_calendar_date(from_epoch_micros(F.col("at"))).alias("day")
    ).agg(
        F.sum("probes").alias("likes"),
        matched_count.alias("matched"),
        (F.sum("probes") - matched_count).alias("unmatched"),
        F.try_divide(total_delay_seconds, matched_count).alias("mean_seconds"),
    )


def compute_reply_times(messages: DataFrame, within: timedelta = DAY) -> DataFrame:
    """Compute the daily count of messages that their receiver later replied to, and the median reply time."""
    sender = F.col("user_id")
    receiver = F.col("receiver_id")
    message_event = F.struct(
        sender.alias("asker"), receiver.alias("asked"), F.lit(False).alias("is_mark")
    )
    reply_event = F.struct(
        receiver.alias("asker"), sender.alias("asked"), F.lit(True).alias("is_mark")
    )

    # Negate timestamps so the backward as-of match finds the next reply.
    events = (
        messages.dropna(subset="time")
        .where(sender != receiver)
        .select(
            (-epoch_micros("time")).alias("at"),
            F.inline(F.array(message_event, reply_event)),
        )
    )
    num_partitions = compute_num_partitions(messages, REPLY_MESSAGES_PER_TASK)
    histogram = checkpoint_dataframe(
        compute_asof_delays(
            events, ["asker", "asked"], within, simultaneous=False, tasks=num_partitions
        )
        .groupBy(to_calendar_date(from_epoch_micros(-F.col("at"))).alias("day"), "wait")
        .agg(F.sum("probes").alias("messages"))
    )
    answered_count = total("messages", F.col("wait").isNotNull())
    daily_totals = histogram.groupBy("day").agg(
        F.sum("messages").alias("messages"),
        answered_count.alias("answered"),
        F.try_divide(answered_count, F.sum("messages")).alias("answered_share"),
    )
    return daily_totals.join(
        _compute_median_seconds(histogram.dropna(subset="wait")), "day", "left"
    )


def _compute_median_seconds(histogram: DataFrame) -> DataFrame:
    """Compute the exact daily median delay by finding the median's one-second bins, then ranking within them."""
    delays = histogram.withColumn(
        "second", integer_divide(F.col("wait"), _MICROS_PER_SECOND)
    )
    frequency = F.col("messages")
    preceding_count = F.col("before")
    rank = F.col("rank")
    contains_rank = (preceding_count <= rank) & (rank < preceding_count + frequency)

    day_window = Window.partitionBy("day")
    median_ranks = F.array(
        integer_divide(F.col("answered") - 1, 2), integer_divide(F.col("answered"), 2)
    )
    median_bins = (
        delays.groupBy("day", "second")
        .agg(F.sum(frequency).alias("messages"))
        .withColumns(
            {
                "before": F.sum(frequency).over(day_window.orderBy("second"))
                - frequency,
                "answered": F.sum(frequency).over(day_window),
            }
        )
        .withColumn("rank", F.explode(F.array_distinct(median_ranks)))
        .where(contains_rank)
        .select("day", "second", "rank", "before")
    )
    bin_window = Window.partitionBy("day", "second", "rank").orderBy("wait")
    return (
        delays.join(median_bins, ["day", "second"])
        .withColumn(
            "before", preceding_count + F.sum(frequency).over(bin_window) - frequency
        )
        .where(contains_rank)
        .groupBy("day")
        .agg((F.avg("wait") / _MICROS_PER_SECOND).alias("median_seconds"))
    )
