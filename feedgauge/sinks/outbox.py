"""Outbox tables that stage messages and chart points for a downstream delivery or BI tool.

Both tables are partitioned by ``kind`` (the job that wrote the rows) and ``period`` (the day or bucket
they cover). All publish methods are idempotent.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgauge.functions.addressing import DEFAULT_CHANNEL
from feedgauge.sinks.tables import (
    append_new_rows,
    read_table_or_empty,
    replace_partitions,
)
from feedgauge.sources.schemas import (
    BOOLEAN,
    DOUBLE,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from feedgauge.workspace import exists

PARTITION_COLUMNS = ("kind", "period")

MESSAGE_SCHEMA = build_schema(
    kind=STRING,
    period=STRING,
    metric=STRING,
    channel=STRING,
    body=STRING,
    format=STRING,
    silent=BOOLEAN,
)
CHART_SCHEMA = build_schema(
    kind=STRING, period=STRING, panel=STRING, series=STRING, x=TIMESTAMP_NTZ, y=DOUBLE
)


def with_delivery_metadata(
    messages: DataFrame, kind: str, channel: str | None = None
) -> DataFrame:
    """Add the columns needed to deliver each ``body`` as a silent HTML message, preserving other columns.

    ``channel`` overrides an existing channel column. If neither is provided, the default channel is used.
    """
    metadata_columns = {
        "kind": F.lit(kind),
        "format": F.lit("html"),
        "silent": F.lit(True),
    }
    if channel or "channel" not in messages.columns:
        metadata_columns["channel"] = F.lit(channel or DEFAULT_CHANNEL)
    if "metric" not in messages.columns:
        metadata_columns["metric"] = F.lit(None).cast("string")
    return messages.withColumns(metadata_columns)


@dataclass(frozen=True)
class Outbox:
    """The ``outbox``, ``charts`` and ``receipts`` tables in one output folder."""

    spark: SparkSession
    folder: str

    @property
    def messages_path(self) -> str:
        return f"{self.folder}/outbox"

    @property
    def charts_path(self) -> str:
        return f"{self.folder}/charts"

    @property
    def receipts_path(self) -> str:
        return f"{self.folder}/receipts"

    def publish(
        self, messages: DataFrame, kind: str, period: str, channel: str | None
    ) -> None:
        """Overwrite one period with ``messages``. An empty DataFrame clears the period."""
        _overwrite_period(
            with_delivery_metadata(messages, kind, channel),
            self.messages_path,
            kind,
            period,
        )

    def publish_periods(
        self,
        messages: DataFrame,
        kind: str,
        channel: str | None = None,
        *,
        large: bool = False,
    ) -> None:
        """Overwrite every period present in ``messages``. Set ``large`` if a period's size is unbounded."""
        replace_partitions(
            with_delivery_metadata(messages, kind, channel),
            self.messages_path,
            PARTITION_COLUMNS,
            large=large,
        )

    def publish_unseen(
        self, messages: DataFrame, kind: str, keys: Sequence[str]
    ) -> None:
        """Append messages to their periods, skipping those whose ``keys`` already exist."""
        outbox_df = with_delivery_metadata(messages, kind).drop("kind")
        append_new_rows(outbox_df, f"{self.messages_path}/kind={kind}", keys, "period")

    def publish_chart(self, points: DataFrame, kind: str, period: str) -> None:
        """Overwrite one period's chart with ``points`` (``panel, series, x, y``)."""
        _overwrite_period(points, self.charts_path, kind, period)

    def publish_charts(self, points: DataFrame, kind: str) -> None:
        """Overwrite the chart for every period present in ``points``."""
        replace_partitions(
            points.withColumn("kind", F.lit(kind)), self.charts_path, PARTITION_COLUMNS
        )

    def messages(self, extra_schema: StructType | None = None) -> DataFrame:
        """Read all messages. ``extra_schema`` adds columns, which are null where a job did not write them."""
        schema = StructType([*MESSAGE_SCHEMA, *(extra_schema or [])])
        return read_table_or_empty(self.spark, self.messages_path, schema)

    def charts(self, extra_schema: StructType | None = None) -> DataFrame:
        """Read all chart points. ``extra_schema`` works as in :meth:`messages`."""
        return read_table_or_empty(
            self.spark,
            self.charts_path,
            StructType([*CHART_SCHEMA, *(extra_schema or [])]),
        )

    def chart(self, kind: str, period: str | None) -> DataFrame:
        """Read the chart points for one period."""
        return self.charts().where(
            (F.col("kind") == kind) & (F.col("period") == period)
        )


def _overwrite_period(df: DataFrame, path: str, kind: str, period: str) -> None:
    """Overwrite one period's partition. New rows are staged first, so a failed run leaves the old ones intact."""
    if not (kind.isidentifier() and period.isdigit()):
        raise ValueError(f"Not a kind and a period: {kind!r}, {period!r}")
    partition_path = f"{path}/kind={kind}/period={period}"
    if exists(df.sparkSession, partition_path) and df.isEmpty():
        df.drop(*PARTITION_COLUMNS).limit(0).write.mode("overwrite").parquet(
            partition_path
        )
    else:
        partition_df = df.withColumns({"kind": F.lit(kind), "period": F.lit(period)})
        replace_partitions(partition_df, path, PARTITION_COLUMNS, large=True)
