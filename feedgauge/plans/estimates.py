"""Sketch-based approximations for when exact aggregation is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from feedgauge.operators import sketches
from feedgauge.operators.activity import union_logs
from feedgauge.sinks.tables import read_table_or_empty, replace_partitions
from feedgauge.sources.tables import Warehouse
from feedgauge.workspace import new_temp_path


def active_user_summaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write user sketches per day and country, then estimate DAU, WAU and MAU from the sketches alone."""
    output = output or new_temp_path(spark, "summaries")
    sketch_df = sketches.build_user_sketches(
        Warehouse(spark, data_dir).feed, ["country"]
    )
    replace_partitions(sketch_df, output, ["day"])
    return sketches.estimate_rolling_audiences(
        read_table_or_empty(spark, output, sketch_df.schema), ["country"]
    )


def audience_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily shared and feed-only audiences without joining the logs on user ID."""
    warehouse = Warehouse(spark, data_dir)
    return sketches.estimate_audience_overlap(warehouse.feed, warehouse.messages)


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles to help choose the allowed lateness for a bucket."""
    data = Warehouse(spark, data_dir)
    return sketches.estimate_delay_quantiles(
        union_logs(data.feed, data.messages, "time", "received_at"), ["log_name"]
    )


def heavy_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each log's heavy hitters, with memory usage independent of the number of users."""
    warehouse = Warehouse(spark, data_dir)
    return sketches.find_heavy_hitters(
        union_logs(warehouse.feed, warehouse.messages, "user_id"), ["log_name"]
    )
