"""Deliver outbox messages and their rendered charts through a sender callback.

Every attempt writes a receipt. A message with a successful receipt is never resent, even after its job has been
rerun, and a failed message is retried on the next delivery run.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgauge.jobs.alerts import ALERT_KIND
from feedgauge.jobs.reports import PICTURE_DETAILS
from feedgauge.operators.drawings import draw
from feedgauge.sinks.outbox import PARTITION_COLUMNS, Outbox
from feedgauge.sinks.tables import read_table_or_empty
from feedgauge.sources.schemas import LONG, STRING, TIMESTAMP_NTZ, build_schema
from feedgauge.workspace import materialize

RECEIPT_SCHEMA = build_schema(
    message_id=STRING, kind=STRING, period=STRING, channel=STRING, error=STRING
)

# Key columns that distinguish messages with the same kind, period and metric.
_SUBJECT_SCHEMA = build_schema(node_id=LONG, ts=TIMESTAMP_NTZ, last_seen=TIMESTAMP_NTZ)


@dataclass(frozen=True)
class Message:
    """Payload passed to the sender callback. ``svg`` is the message's chart, if any."""

    message_id: str
    channel: str
    body: str
    format: str
    silent: bool
    svg: str | None


def receipts(spark: SparkSession, output: str) -> DataFrame:
    """Read the receipts table, with one row per delivery attempt; ``error`` is null on success."""
    return read_table_or_empty(
        spark, Outbox(spark, output).receipts_path, RECEIPT_SCHEMA
    )


def get_pending_messages(
    spark: SparkSession, output: str, since: date | None = None
) -> DataFrame:
    """Return the undelivered messages. ``since`` prunes earlier period partitions."""
    period_filter = (
        F.lit(True) if since is None else F.col("period") >= f"{since:%Y%m%d}"
    )
    message_id = F.sha2(
        F.to_json(F.struct(*PARTITION_COLUMNS, "metric", *_SUBJECT_SCHEMA.names)), 256
    )
    extra_schema = StructType([*_SUBJECT_SCHEMA, PICTURE_DETAILS["picture"]])
    messages_df = (
        Outbox(spark, output)
        .messages(extra_schema)
        .where(period_filter)
        .withColumn("message_id", message_id)
    )
    delivered_df = receipts(spark, output).where(
        period_filter & F.col("error").isNull()
    )
    return messages_df.join(delivered_df, "message_id", "left_anti")


def deliver(
    spark: SparkSession,
    output: str,
    send: Callable[[Message], object],
    since: date | None = None,
    connections: int = 1,
) -> DataFrame:
    """Send pending messages from ``connections`` tasks, oldest first within each, and return the new receipts.

    ``send`` runs on the executors and raises an exception to report a failure. A task that fails before its
    receipts are saved resends its messages; receivers can deduplicate on ``message_id``.
    """

    def try_send(message: Message) -> str | None:
        try:
            send(message)
        except Exception as error:
            return f"{type(error).__name__}: {error}"
        return None

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            messages = batch.select(
                [field.name for field in fields(Message)]
            ).to_pylist()
            errors = pa.array(
                [try_send(Message(**message)) for message in messages], pa.string()
            )
            yield batch.append_column("error", errors).select(RECEIPT_SCHEMA.names)

    outbox = Outbox(spark, output)
    pending_df = _with_charts(
        materialize(get_pending_messages(spark, output, since)), outbox.charts()
    )
    partitioned_df = pending_df.repartition(
        connections, "message_id"
    ).sortWithinPartitions("period", "message_id")
    receipts_df = materialize(partitioned_df.mapInArrow(send_partition, RECEIPT_SCHEMA))
    receipts_df.write.mode("append").partitionBy("kind").parquet(outbox.receipts_path)
    return receipts_df


def _with_charts(messages_df: DataFrame, points_df: DataFrame) -> DataFrame:
    """Add ``svg`` from the stored image, or else render the period's panels (digest) or the metric's panel (alert)."""

    def with_panel_key(df: DataFrame, column: str) -> DataFrame:
        return df.withColumn(
            "own_panel",
            F.when(F.col("kind") == ALERT_KIND, F.col(column)).otherwise(""),
        )

    join_keys = [*PARTITION_COLUMNS, "own_panel"]
    messages_df = with_panel_key(messages_df, "metric")
    matched_points_df = with_panel_key(points_df, "panel").join(
        messages_df.select(join_keys).distinct(), join_keys, "left_semi"
    )
    joined_df = messages_df.join(draw(matched_points_df, join_keys), join_keys, "left")
    return joined_df.withColumn(
        "svg", F.coalesce(F.col("picture").cast("string"), "svg")
    )
