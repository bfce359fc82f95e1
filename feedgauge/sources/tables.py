"""Conform files or DataFrames to the declared schemas: select, rename and cast once, at the source."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from feedgauge.sources import schemas
from feedgauge.sources.schemas import DAY_COLUMNS, Table
from feedgauge.workspace import exists

Source = str | DataFrame


class SchemaError(ValueError):
    """Raised when a source's columns do not match its table definition."""


def conform_to_schema(
    source: DataFrame, table: Table, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename and cast the columns of ``source`` to match the schema of ``table``.

    ``column_mapping`` maps declared names to source names where they differ. A missing required or
    mapped column raises :class:`SchemaError`, since reading it as nulls would report zeros.
    Map ``event_day`` or ``arrival_day`` to specify the source's partition column, such as ``dt``.
    """
    column_mapping = dict(column_mapping or {})
    day_to_time = {
        day: time for time, day in DAY_COLUMNS.items() if time in table.schema.names
    }
    fields = [*table.schema, *(StructField(day, schemas.DATE) for day in day_to_time)]
    if undeclared := sorted(set(column_mapping) - {field.name for field in fields}):
        raise SchemaError(
            f"{table.name} declares no column named {', '.join(undeclared)}"
        )

    source_names = {
        field.name: column_mapping.get(field.name, field.name) for field in fields
    }
    available = {name.lower() for name in source.columns}
    required = {source_names[name] for name in (*table.required, *column_mapping)}
    if missing := sorted(name for name in required if name.lower() not in available):
        raise SchemaError(f"The source of {table.name} lacks {', '.join(missing)}")

    projection = [
        F.col(f"`{source_names[field.name]}`").cast(field.dataType).alias(field.name)
        for field in fields
        if source_names[field.name].lower() in available
    ]
    # Drop an unmapped day column if its timestamp was remapped but the source still has the one it derives from.
    unrelated_days = [
        day
        for day, time in day_to_time.items()
        if day not in column_mapping
        and source_names[time] != time
        and time in available
    ]
    return source.select(*projection).drop(*unrelated_days)


def to_feed_actions(
    source: DataFrame,
    column_mapping: Mapping[str, str] | None = None,
    action_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Conform an event table to the feed schema. ``action_mapping`` maps its actions to ``view`` and ``like``."""
    feed = conform_to_schema(source, schemas.FEED, column_mapping)
    return (
        feed.replace(dict(action_mapping), subset=["action"])
        if action_mapping
        else feed
    )


def to_message_actions(
    source: DataFrame, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Conform an event table to the message schema."""
    return conform_to_schema(source, schemas.MESSAGES, column_mapping)


def load_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Load a Parquet path or an existing DataFrame and conform it to the schema of ``table``."""
    return conform_to_schema(
        spark.read.parquet(source) if isinstance(source, str) else source, table
    )


@dataclass(frozen=True)
class Warehouse:
    """A folder that holds each input table as a Parquet file or folder, ``<name>.parquet``.

    ``day_column`` is the name of the partition column in tables partitioned by event date.
    """

    spark: SparkSession
    folder: str
    day_column: str = schemas.EVENT_DAY

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, table: Table) -> DataFrame:
        source = self.spark.read.parquet(self.path(table.name))
        has_event_day = self.day_column in source.columns and schemas.EVENT_DAY in map(
            DAY_COLUMNS.get, table.schema.names
        )
        return conform_to_schema(
            source,
            table,
            {schemas.EVENT_DAY: self.day_column} if has_event_day else None,
        )

    def optional(self, table: Table) -> DataFrame | None:
        """Read the table, or return ``None`` if it does not exist."""
        return self.read(table) if exists(self.spark, self.path(table.name)) else None

    @cached_property
    def feed(self) -> DataFrame:
        return self.read(schemas.FEED)

    @cached_property
    def messages(self) -> DataFrame:
        return self.read(schemas.MESSAGES)

    @cached_property
    def users(self) -> DataFrame:
        return self.read(schemas.USERS)

    @cached_property
    def collector_lines(self) -> DataFrame:
        return self.read(schemas.COLLECTOR_LINES)

    @cached_property
    def readings(self) -> DataFrame:
        return self.read(schemas.READINGS)

    @cached_property
    def catalog(self) -> DataFrame:
        return self.read(schemas.CATALOG)

    @cached_property
    def job_runs(self) -> DataFrame:
        return self.read(schemas.JOB_RUNS)

    @cached_property
    def incidents(self) -> DataFrame:
        return self.read(schemas.INCIDENTS)

    @cached_property
    def outbox(self) -> DataFrame:
        return self.read(schemas.OUTBOX_MESSAGES)

    @cached_property
    def receipts(self) -> DataFrame:
        return self.read(schemas.DELIVERY_RECEIPTS)
