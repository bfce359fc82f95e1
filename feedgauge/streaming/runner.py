"""Read incoming files as streams and write streams to tables with checkpointing."""

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedgauge.session import STREAMING_SETTINGS, overridden
from feedgauge.sinks.tables import read_table_or_empty, replace_partitions
from feedgauge.sources.schemas import Table


def read_parquet_stream(
    spark: SparkSession, folder: str, table: Table, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``folder`` using the table's declared schema.

    ``batch_bytes`` processes a backlog in batches of about that size, oldest file first. Leave it unset for
    logs that share a watermark, or the smaller log would advance it and close the other's windows early.
    """
    rate_limit_options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return (
        spark.readStream.schema(table.schema)
        .options(**rate_limit_options)
        .parquet(folder, recursiveFileLookup=True)
    )


@dataclass(frozen=True)
class Runner:
    """Runs streaming queries, storing their tables and checkpoints under ``output``.

    With a trigger ``interval`` such as ``"1 minute"``, a query keeps running. Without one, it processes all
    available data and stops before the call returns, which suits scheduled jobs. Either way, a restart
    resumes from the checkpoint. State is stored in RocksDB unless ``state_settings`` overrides that.
    """

    output: str
    interval: str | None = None
    state_settings: Mapping[str, str] = field(default_factory=STREAMING_SETTINGS.copy)

    def path(self, table: Table) -> str:
        return f"{self.output}/{table.name}"

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the current contents of a stream's output table."""
        return read_table_or_empty(spark, self.path(table), table.schema)

    def append(self, stream: DataFrame, table: Table) -> StreamingQuery:
        """Append each row exactly once to a table."""
        writer = stream.writeStream.format("parquet").option("path", self.path(table))
        return self._start(stream.sparkSession, writer, table.name)

    def upsert_days(self, stream: DataFrame, table: Table) -> StreamingQuery:
        """Upsert a daily aggregate into a table by overwriting the ``day`` partitions that each batch updates."""
        overwrite_days = partial(
            replace_partitions, path=self.path(table), partitions=["day"]
        )
        return self.each_batch(stream, table.name, overwrite_days, "update")

    def each_batch(
        self,
        stream: DataFrame,
        name: str,
        write_batch: Callable[[DataFrame], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Pass each batch to ``write_batch``, which must be idempotent: a batch may be replayed after a failure."""
        writer = stream.writeStream.outputMode(output_mode).foreachBatch(
            lambda batch, _: write_batch(batch)
        )
        return self._start(stream.sparkSession, writer, name)

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, name: str
    ) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{self.output}/progress/{name}")
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with ExitStack() as stack:
            for setting, value in self.state_settings.items():
                stack.enter_context(overridden(spark, setting, value))
            query = writer.trigger(**trigger).start()
        if not self.interval:
            query.awaitTermination()
        return query
