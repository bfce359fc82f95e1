"""Detect persistent serving-node faults that a series' own anomaly band misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.clock import MICROSECOND, from_epoch_micros
from feedgauge.functions.numbers import iqr_bounds, is_out_of_bounds
from feedgauge.operators.bands import DEFAULT_DETECTOR
from feedgauge.operators.distributions import compute_exact_quantiles
from feedgauge.operators.long_series import MAX_SERIES_ROWS, index_non_null_points
from feedgauge.operators.series import NODE_METRIC_KEYS, deduplicate_readings
from feedgauge.operators.sessions import sessionize
from feedgauge.operators.skew import join_lookups
from feedgauge.operators.task_sizes import compute_num_partitions
from feedgauge.workspace import materialize

# Run detection is memory-intensive: a task holds each reading in two sorts and four hash tables.
RUN_READINGS_PER_TASK = 150_000


def find_fleet_outliers(
    readings: DataFrame,
    fence_width: float = DEFAULT_DETECTOR.fence_width,
    min_nodes: int = 5,
) -> DataFrame:
    """Return ``node_id, metric, ts, value, nodes, up, down`` for readings that are outliers within the fleet.

    The IQR bounds use the exact quartiles of all ``nodes`` that have a value for the metric and bucket. A node
    that has been slow for hours stays out of bounds, whereas a fleet-wide change shifts the bounds too.
    """
    group_keys = ["metric", "ts"]
    points = materialize(deduplicate_readings(readings).dropna(subset="value"))
    bounds = materialize(
        compute_exact_quantiles(points, group_keys, "value", {"q25": 0.25, "q75": 0.75})
        .withColumnRenamed("count", "nodes")
        .where(F.col("nodes") >= min_nodes)
        .withColumns(iqr_bounds(fence_width, F.col("q25"), F.col("q75")))
    )
    outliers = join_lookups(points, (bounds, group_keys)).where(
        is_out_of_bounds(F.col("value"), F.col("down"), F.col("up"))
    )
    return outliers.select(*points.columns, "nodes", "up", "down")


def stuck_gauges(
    readings: DataFrame, min_points: int = 8, max_rows: int = MAX_SERIES_ROWS
) -> DataFrame:
    """Return ``node_id, metric, value, first_ts, last_ts, points, is_idle`` per run of consecutive equal readings.

    A stuck gauge never leaves its band, so it masks faults on the node. Only a different value ends a run;
    a missing reading doesn't. ``is_idle`` flags runs of zeros, which are normal for some gauges.
    """
    points = index_non_null_points(
        deduplicate_readings(readings),
        NODE_METRIC_KEYS,
        max_rows,
        compute_num_partitions(readings, RUN_READINGS_PER_TASK),
    )
    # Use the position as a synthetic timestamp: equal readings are one tick apart if and only if they are consecutive.
    points_with_ticks = points.withColumn("tick", from_epoch_micros(F.col("position")))
    measures = {
        "first_ts": (F.min, F.col("ts")),
        "last_ts": (F.max, F.col("ts")),
        "points": (F.sum, F.lit(1)),
    }
    runs = sessionize(
        points_with_ticks, [*NODE_METRIC_KEYS, "value"], "tick", MICROSECOND, measures
    )
    stuck_runs = runs.where(F.col("points") >= min_points)
    return stuck_runs.select(
        *NODE_METRIC_KEYS, "value", *measures, (F.col("value") == 0).alias("is_idle")
    )
