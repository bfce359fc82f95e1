"""Identify first contacts between users and detect bursts that may indicate spam."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.clock import HOUR, MICROSECOND, to_slot_index
from feedgauge.functions.numbers import total
from feedgauge.operators.sessions import sessionize


def find_first_contacts(messages: DataFrame) -> DataFrame:
    """Return ``user_id, time, answered`` per user pair: the first sender, the send time and whether they got a reply.

    If both users' first messages have the same timestamp, the smaller id is treated as the initiator.
    """
    sender = F.col("user_id")
    receiver = F.col("receiver_id")
    user_pairs = (
        messages.dropna(subset="time")
        .where(sender != receiver)
        .groupBy(
            F.least(sender, receiver).alias("one"),
            F.greatest(sender, receiver).alias("other"),
        )
        .agg(
            F.min("time").alias("time"),
            F.min(F.when(sender < receiver, F.col("time"))).alias("one_began"),
            (F.min(sender) < F.max(sender)).alias("answered"),
        )
    )
    initiator = F.when(F.col("one_began") == F.col("time"), F.col("one")).otherwise(
        F.col("other")
    )
    return user_pairs.select(initiator.alias("user_id"), "time", "answered")


def detect_contact_bursts(
    messages: DataFrame, min_contacts: int = 3, width: timedelta = HOUR
) -> DataFrame:
    """Find senders with at least ``min_contacts`` first contacts in any sliding window of length ``width``.

    Overlapping windows are merged into one burst. Returns ``user_id, ts, contacts, answered`` for each burst's peak
    window (the earliest if tied), which starts at ``ts``. First contacts are used because message volume alone would
    flag active conversations and the support account. Expect false positives in the first days of the log, when
    existing contacts also appear to be new.
    """
    burst_windows = _compute_sliding_counts(find_first_contacts(messages), width).where(
        F.col("contacts") >= min_contacts
    )
    peak_candidate = F.struct(
        (-F.col("contacts")).alias("order"), "ts", "contacts", "answered"
    )
    bursts = sessionize(
        burst_windows,
        ["user_id"],
        "ts",
        width - MICROSECOND,
        {"peak": (F.min, peak_candidate)},
    )
    return bursts.select("user_id", "peak.ts", "peak.contacts", "peak.answered")


def _compute_sliding_counts(contacts: DataFrame, width: timedelta) -> DataFrame:
    """Count ``contacts`` and ``answered`` in ``[ts, ts + width)`` for each sender and contact time ``ts``.

    Rows are partitioned by sender and slot. Each count is the slot total plus a running sum that subtracts the
    slot's contacts as they leave the window and adds the next slot's contacts, shifted back by ``width``.
    """
    count_aggs = {"contacts": F.count("*"), "answered": F.count_if("answered")}
    counts_by_time = contacts.groupBy("user_id", "time").agg(
        *(count.alias(name) for name, count in count_aggs.items())
    )
    is_unshifted = F.col("own")
    slot_window = Window.partitionBy("user_id", to_slot_index("ts", width))
    preceding_window = slot_window.orderBy("ts", F.desc("own")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sliding_sum(count: Column) -> Column:
        return total(count, is_unshifted).over(slot_window) + F.zeroifnull(
            F.sum(F.when(is_unshifted, -count).otherwise(count)).over(preceding_window)
        )

    return (
        counts_by_time.withColumn("own", F.explode(F.lit([True, False])))
        .withColumn(
            "ts",
            F.when(is_unshifted, F.col("time")).otherwise(F.col("time") - F.lit(width)),
        )
        .withColumns({name: sliding_sum(F.col(name)) for name in count_aggs})
        .where(is_unshifted)
    )
