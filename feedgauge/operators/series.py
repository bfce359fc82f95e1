"""Time series in long format: key columns, ``ts`` and ``value``, with one row per series and ``ts``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedgauge.functions.numbers import finite_or_null, safe_percent, round_half_even

METRIC_KEYS = ("metric",)
NODE_METRIC_KEYS = ("node_id", "metric")


def time_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ascending ``ts``."""
    return Window.partitionBy(*keys).orderBy("ts")


def unpivot_metrics(
    wide_df: DataFrame, id_columns: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot metric columns into ``id_columns, metric, value``; NaN and infinity become null."""
    numeric_df = wide_df.select(
        *id_columns,
        *(finite_or_null(F.col(name).cast("double")).alias(name) for name in metrics)
    )
    return numeric_df.unpivot(list(id_columns), list(metrics), "metric", "value")


def deduplicate_readings(
    readings: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Keep the latest received reading per node, metric and ``ts``; NaN and infinity become null.

    With ``num_partitions``, the output is partitioned by series and sorted by time, so per-series windows need no
    further shuffle or sort. Pass it only after checking the series' row counts, including corrections.
    """
    if num_partitions is None:
        latest_value = F.max_by("value", "received_at")
        return readings.groupBy(*NODE_METRIC_KEYS, "ts").agg(
            finite_or_null(latest_value).alias("value")
        )

    series_window = Window.partitionBy(*NODE_METRIC_KEYS).orderBy("ts", "received_at")
    has_next = F.lead(F.lit(True), default=False).over(series_window)
    value = F.when(F.col("received_at").isNotNull(), finite_or_null(F.col("value")))
    return (
        readings.select(*NODE_METRIC_KEYS, "ts", "received_at", "value")
        .repartition(num_partitions, *NODE_METRIC_KEYS)
        .withColumn(
            "is_corrected",
            has_next & F.lead("ts").over(series_window).eqNullSafe(F.col("ts")),
        )
        .where(~F.col("is_corrected"))
        .select(*NODE_METRIC_KEYS, "ts", value.alias("value"))
    )


def get_latest_rows(
    points: DataFrame, keys: Sequence[str], num_rows: int = 1
) -> DataFrame:
    """Return the latest ``num_rows`` rows of each series. Spark discards most other rows before the shuffle."""
    recency_rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("ts")))
    return (
        points.withColumn("age", recency_rank)
        .where(F.col("age") <= num_rows)
        .drop("age")
    )


def with_deviation_from(points: DataFrame, previous: Column) -> DataFrame:
    """Add the columns shown in alerts: ``shown_value``, ``previous`` and the signed percentage change ``pct``."""
    value = F.col("value")
    previous_value = F.col("previous")
    points_with_previous = points.withColumns(
        {"shown_value": round_half_even(value, 3), "previous": previous}
    )
    return points_with_previous.withColumn(
        "pct", round_half_even(safe_percent(value - previous_value, previous_value), 2)
    )


def with_deviation(points: DataFrame, keys: Sequence[str] = METRIC_KEYS) -> DataFrame:
    """Apply :func:`with_deviation_from` using the previous row in each series, regardless of time gaps."""
    return with_deviation_from(points, F.lag("value").over(time_ordered_window(keys)))
