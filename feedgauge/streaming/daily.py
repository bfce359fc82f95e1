"""Streaming daily metrics. Late data is always accepted, so there is no watermark and state is never evicted.

State is sharded by a hash of the user ID and stores the IDs seen so far. Choose ``shards`` so that each shard has
at most a few hundred thousand users, and keep it fixed for the life of the stream. Both streams emit absolute
totals, so replaying a batch is safe.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedgauge.functions.clock import to_calendar_date
from feedgauge.operators.activity import has_user, sum_columns, view_and_like_aggs
from feedgauge.operators.kpis import with_ctr

# Each audience shard costs one Python call per batch, so audiences use fewer shards.
COUNT_SHARDS = 4096
AUDIENCE_SHARDS = 1024

# Users who have sent a message are stored under a sentinel day that cannot collide with a real date.
_MEMBERSHIP_SENTINEL = int(np.iinfo(np.int32).min)


def stream_shard_counts(feed: DataFrame, shards: int = COUNT_SHARDS) -> DataFrame:
    """Return ``day, shard, dau, views, likes``. Hot users are partially aggregated in the JVM before the shuffle."""
    dau = F.size(F.collect_set("user_id")).cast("long").alias("dau")
    return (
        _with_event_day(feed)
        .groupBy("day", _shard_column(shards))
        .agg(dau, *view_and_like_aggs())
    )


def aggregate_shard_kpis(shard_counts: DataFrame) -> DataFrame:
    """Roll up all output of :func:`stream_shard_counts` into ``day, dau, views, likes, ctr``.

    Counts never decrease, so each shard's maximum is its latest value.
    """
    count_columns = ("dau", "views", "likes")
    latest_counts = shard_counts.groupBy("day", "shard").agg(
        *(F.max(name).alias(name) for name in count_columns)
    )
    return with_ctr(latest_counts.groupBy("day").agg(*sum_columns(*count_columns)))


def stream_daily_audiences(
    feed: DataFrame, messages: DataFrame, shards: int = AUDIENCE_SHARDS
) -> DataFrame:
    """Return ``day, shared, feed_only``. A user's first message reclassifies all their active days as ``shared``."""
    visits = _with_event_day(feed).select("user_id", F.unix_date("day").alias("day"))
    senders = messages.select("user_id", F.lit(_MEMBERSHIP_SENTINEL).alias("day"))
    user_days = _deduplicate_within_batches(
        visits.unionByName(senders).where(has_user())
    ).select("*", _shard_column(shards))
    deltas = user_days.groupBy("shard").applyInPandasWithState(
        _update_audience_state,
        "day int, shared long, feed_only long",
        "days array<int>, users array<binary>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return deltas.groupBy(F.date_from_unix_date("day").alias("day")).agg(
        *sum_columns("shared", "feed_only")
    )


def _shard_column(shards: int) -> Column:
    return F.pmod(F.xxhash64("user_id"), shards).alias("shard")


def _with_event_day(feed: DataFrame) -> DataFrame:
    return feed.dropna(subset="time").withColumn("day", to_calendar_date("time"))


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Unlike aggregations, stateful operators have no map-side combine, so every row of a hot user
    would otherwise be shuffled to a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            distinct_rows = table.group_by(
                table.column_names, use_threads=False
            ).aggregate([])
            yield from distinct_rows.to_batches()

    return df.mapInArrow(deduplicate, df.schema.toNullable())


def _update_audience_state(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new visits and message senders into a shard's state, and emit per-day audience deltas."""
    days, serialized_ids = (
        state.get if state.exists else ([_MEMBERSHIP_SENTINEL], [b""])
    )
    users_by_day = {
        day: np.frombuffer(ids, np.int64) for day, ids in zip(days, serialized_ids)
    }
    previous_counts = _count_daily_audiences(users_by_day)
    for batch in batches:
        ids = batch["user_id"].to_numpy()
        for day, row_indices in batch.groupby("day").indices.items():
            users_by_day[int(day)] = np.union1d(
                users_by_day.get(day, ids[:0]), ids[row_indices]
            )
    state.update((list(users_by_day), [ids.tobytes() for ids in users_by_day.values()]))

    deltas = _count_daily_audiences(users_by_day)
    deltas[: len(previous_counts)] -= previous_counts
    deltas_pdf = pd.DataFrame(
        {"day": list(users_by_day), "shared": deltas[:, 0], "feed_only": deltas[:, 1]}
    )
    yield deltas_pdf[deltas.any(axis=1) & (deltas_pdf["day"] != _MEMBERSHIP_SENTINEL)]


def _count_daily_audiences(users_by_day: dict[int, np.ndarray]) -> np.ndarray:
    """Count each day's shared and feed-only users, in the insertion order of ``users_by_day``."""
    user_counts = np.array([len(ids) for ids in users_by_day.values()])
    is_sender = np.isin(
        np.concatenate(list(users_by_day.values())), users_by_day[_MEMBERSHIP_SENTINEL]
    )
    shared = np.bincount(
        np.repeat(np.arange(len(users_by_day)), user_counts)[is_sender],
        minlength=len(users_by_day),
    )
    return np.column_stack([shared, user_counts - shared])
