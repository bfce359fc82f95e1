"""An incrementally updated table of per-user activity, so that reports don't need to rescan history."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from feedgauge.functions.clock import (
    WEEK,
    to_calendar_date,
    floor_time,
    truncate_to_slot,
)
from feedgauge.operators.activity import union_logs, sum_columns
from feedgauge.operators.periods import filter_time_range
from feedgauge.sinks.tables import read_table_or_empty
from feedgauge.sources.schemas import (
    FEED,
    LONG,
    MESSAGES,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from feedgauge.sources.tables import Source, load_table
from feedgauge.workspace import drop_materialized, exists, materialize

_COUNT_COLUMNS = ("feed_events", "messages")
_TIME_COLUMNS = ("first_time", "last_time", "first_sent")
_USER_SCHEMA = build_schema(
    user_id=LONG,
    **dict.fromkeys(_COUNT_COLUMNS, LONG),
    **dict.fromkeys(_TIME_COLUMNS, TIMESTAMP_NTZ),
    segment=STRING,
    shares=ArrayType(
        build_schema(batch_id=STRING, **dict.fromkeys(_COUNT_COLUMNS, LONG))
    ),
)
_LEDGER_SCHEMA = build_schema(
    version=LONG, batch_id=STRING, rows=LONG, last_arrival=TIMESTAMP_NTZ
)
_TABLE_COPIES = ("copy_a", "copy_b")


class MergedBatchStats(NamedTuple):
    """The log row count and latest arrival time of a merged batch."""

    rows: int
    last_arrival: datetime | None


@dataclass
class UserTable:
    """A table with one row per user, plus a ``ledger`` of the batches merged into it.

    The folder holds two copies. A merge reads the active copy and overwrites the other, which becomes active
    once its ledger is fully written. Rows and ledger are therefore committed atomically, and a failed merge
    leaves the table unchanged.
    """

    spark: SparkSession
    folder: str
    version: int = 0
    ledger: dict[str, MergedBatchStats] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "UserTable":
        """Open the latest committed version of the table."""
        candidates = [cls(spark, folder)]
        for copy in _TABLE_COPIES:
            if exists(spark, f"{folder}/{copy}/ledger/_SUCCESS"):
                entries = read_table_or_empty(
                    spark, f"{folder}/{copy}/ledger", _LEDGER_SCHEMA
                ).collect()
                ledger = {
                    entry.batch_id: MergedBatchStats(entry.rows, entry.last_arrival)
                    for entry in entries
                }
                candidates.append(cls(spark, folder, entries[0].version, ledger))
        return max(candidates, key=lambda table: table.version)

    def read(self) -> DataFrame:
        """Return ``user_id, feed_events, messages, first_time, last_time, first_sent, segment`` for each user."""
        return self._users().drop("shares")

    def sending_history(self, messages: DataFrame) -> DataFrame:
        """Return ``user_id, time`` for each merged sender's first message and all messages since the watermark.

        The watermark is the latest arrival time of any merged batch.
        """
        first_messages = (
            self.read().select("user_id", F.col("first_sent").alias("time")).dropna()
        )
        watermark = max(
            (stats.last_arrival for stats in self.ledger.values()), default=None
        )
        return first_messages.unionByName(
            filter_time_range(messages, watermark, None, "received_at").select(
                "user_id", "time"
            )
        )

    def merge(self, batch: DataFrame, batch_id: str) -> None:
        """Upsert the users in a batch produced by :func:`build_user_activity`.

        Batches may have arbitrary boundaries and arrive in any order. Replaying a batch under the same id is
        idempotent. A replay with more rows replaces the earlier version; one with fewer raises ``ValueError``.
        """
        self._merge(
            batch,
            batch_id,
            MergedBatchStats(*batch.agg(*_batch_stats_aggregations()).first()),
        )

    def merge_weeks(self, activity: DataFrame) -> None:
        """Merge :func:`build_user_activity` output as one batch per arrival week, oldest first.

        The input must cover whole weeks. Each batch id is the date of that week's Monday.
        """
        week = truncate_to_slot("received_at", WEEK).alias("week")
        per_week = activity.groupBy(week, "user_id").agg(
            *_user_aggregations(), F.max("received_at").alias("received_at")
        )
        batches = materialize(
            per_week.withColumn("week", to_calendar_date("week")), partitions=["week"]
        )
        for week_start, *stats in sorted(
            batches.groupBy("week").agg(*_batch_stats_aggregations()).collect()
        ):
            self._merge(
                batches.where(F.col("week") == str(week_start)),
                str(week_start),
                MergedBatchStats(*stats),
            )
        drop_materialized(batches)

    def _merge(self, batch: DataFrame, batch_id: str, stats: MergedBatchStats) -> None:
        previous_stats = self.ledger.get(batch_id, MergedBatchStats(0, None))
        if stats.rows < previous_stats.rows:
            raise ValueError(
                f"Batch {batch_id} had {previous_stats.rows} rows when it was merged, and now has {stats.rows}"
            )
        if stats == previous_stats:
            return

        # Store counts per batch so that a replay can replace them. Min/max timestamps are safe to merge again.
        batch_counts = F.array(
            F.struct(F.lit(batch_id).alias("batch_id"), *_COUNT_COLUMNS)
        )
        other_batch_counts = F.filter(
            "shares", lambda entry: entry["batch_id"] != batch_id
        )
        updates = (
            batch.groupBy("user_id")
            .agg(*_user_aggregations())
            .select("user_id", *_TIME_COLUMNS, batch_counts.alias("shares"))
        )
        segment = (
            F.when(F.col("messages") == 0, "feed_only")
            .when(F.col("feed_events") == 0, "messenger_only")
            .otherwise("both")
        )
        merged = (
            updates.union(
                self._users().select("user_id", *_TIME_COLUMNS, other_batch_counts)
            )
            .groupBy("user_id")
            .agg(
                *_time_aggregations(),
                F.flatten(F.collect_list("shares")).alias("shares"),
            )
            .withColumns(
                {name: _array_sum(F.col("shares")[name]) for name in _COUNT_COLUMNS}
            )
            .withColumn("segment", segment)
        )
        version = self.version + 1
        ledger = {**self.ledger, batch_id: stats}
        entries = [
            {"version": version, "batch_id": entry_id, **entry._asdict()}
            for entry_id, entry in ledger.items()
        ]
        ledger_table = pa.Table.from_pylist(entries, to_arrow_schema(_LEDGER_SCHEMA))
        ledger_df = self.spark.createDataFrame(ledger_table, _LEDGER_SCHEMA)
        merged.select(_USER_SCHEMA.names).write.mode("overwrite").parquet(
            f"{self._copy(version)}/users"
        )
        ledger_df.coalesce(1).write.mode("overwrite").parquet(
            f"{self._copy(version)}/ledger"
        )
        self.version, self.ledger = version, ledger

    def _users(self) -> DataFrame:
        users = read_table_or_empty(
            self.spark, f"{self._copy(self.version)}/users", _USER_SCHEMA
        )
        return users if self.version else users.limit(0)

    def _copy(self, version: int) -> str:
        return f"{self.folder}/{_TABLE_COPIES[version % len(_TABLE_COPIES)]}"


def build_user_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Map log rows to the user table's columns plus ``received_at``, dropping rows with a null user or time."""
    events = union_logs(feed, messages, "user_id", "time", "received_at").dropna(
        subset=["user_id", "time"]
    )
    is_feed_event = (F.col("log_name") == "feed").cast("long")
    return events.select(
        "user_id",
        is_feed_event.alias("feed_events"),
        (1 - is_feed_event).alias("messages"),
        F.col("time").alias("first_time"),
        F.col("time").alias("last_time"),
        F.when(is_feed_event == 0, F.col("time")).alias("first_sent"),
        "received_at",
    )


def merge_user_activity(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    output: str,
    since: datetime | None = None,
) -> DataFrame:
    """Merge every arrival week that is new or has additional rows, and return the stored table.

    The logs are scanned once regardless of how many weeks are pending, and an interrupted run resumes after its
    last committed week. Weeks before the one containing ``since`` are treated as final and are not read.
    """
    start = None if since is None else floor_time(since, WEEK)
    logs = load_table(spark, feed, FEED), load_table(spark, messages, MESSAGES)
    table = UserTable.open(spark, output)
    table.merge_weeks(
        build_user_activity(
            *(filter_time_range(log, start, None, "received_at") for log in logs)
        )
    )
    return table.read()


def _time_aggregations() -> Sequence[Column]:
    return [
        agg_func(name).alias(name)
        for agg_func, name in zip((F.min, F.max, F.min), _TIME_COLUMNS)
    ]


def _user_aggregations() -> Sequence[Column]:
    return [*sum_columns(*_COUNT_COLUMNS), *_time_aggregations()]


def _batch_stats_aggregations() -> Sequence[Column]:
    return [
        F.zeroifnull(F.sum(F.col("feed_events") + F.col("messages"))),
        F.max("received_at"),
    ]


def _array_sum(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("long"), lambda total, count: total + count
    )
