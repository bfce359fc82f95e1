"""Reads and idempotent writes for partitioned Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgauge.workspace import exists


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a table with the given schema, or return an empty DataFrame if it does not exist."""
    if not exists(spark, path):
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return spark.range(0).select(null_columns).limit(0)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def replace_partitions(
    frame: DataFrame,
    path: str,
    partitions: Sequence[str],
    *,
    large: bool = False,
    arranged: bool = False,
) -> None:
    """Overwrite only the partitions present in ``frame`` (dynamic partition overwrite).

    By default each partition is written as one file, which suits aggregates. Set ``large`` when partitions
    grow with log volume, so that Spark rebalances them across tasks and files according to their size.
    Set ``arranged`` to skip the shuffle when each task already holds a few adjacent partitions.
    """
    if arranged:
        output_df = frame
    elif large:
        output_df = frame.hint("rebalance", *partitions)
    else:
        output_df = frame.repartition(
            frame.sparkSession.sparkContext.defaultParallelism, *partitions
        )
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(*partitions).parquet(path)


def append_new_rows(
    frame: DataFrame, path: str, keys: Sequence[str], partition_column: str
) -> None:
    """Append the rows whose ``keys`` are not already in the table.

    ``partition_column`` is a day or period column that must match for rows with equal keys. The lookup is
    pruned to the partitions and first-key range of ``frame``, so cost scales with the batch, not the table.
    ``frame`` is evaluated twice, and concurrent writers to the same table are not supported.
    """
    spark = frame.sparkSession
    if exists(spark, path):
        partition_values, min_key, max_key = frame.agg(
            F.collect_set(partition_column), F.min(keys[0]), F.max(keys[0])
        ).first()
        partition_paths = (
            f"{path}/{partition_column}={value}" for value in partition_values
        )
        if existing_paths := [
            partition_path
            for partition_path in partition_paths
            if exists(spark, partition_path)
        ]:
            existing_df = spark.read.schema(frame.select(*keys).schema).parquet(
                *existing_paths
            )
            frame = frame.join(
                existing_df.where(F.col(keys[0]).between(min_key, max_key)),
                list(keys),
                "left_anti",
            )
    frame.hint("rebalance", partition_column).write.mode("append").partitionBy(
        partition_column
    ).parquet(path)
