"""Partition long time series so that no single series overloads a task.

Series bucketed from the logs have a bounded length: a year has 35,040 15-minute buckets, regardless of
log volume. External series have no such guarantee, so their length is checked, and oversized series
are split into overlapping blocks that produce the same results.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.clock import integer_divide
from feedgauge.operators.skew import MAX_HOT_KEYS, broadcast_if_small
from feedgauge.operators.task_sizes import compute_num_partitions
from feedgauge.workspace import materialize

MAX_SERIES_ROWS = 50_000

# Parquet is read in batches of 4,096 rows, so arrays in a materialized table must stay small.
BLOCK_POINTS = 1000

SeriesOperator = Callable[[DataFrame, Sequence[str]], DataFrame]


def may_exceed(df: DataFrame, keys: Sequence[str], max_rows: int) -> Column:
    """Return a predicate for rows whose series may exceed ``max_rows``; false only if an exact count rules it out.

    If more than ``MAX_HOT_KEYS`` series exceed the limit, the predicate is true for all rows.
    """
    series_hash = F.xxhash64(*keys)
    hot_keys = (
        df.groupBy(series_hash)
        .count()
        .where(F.col("count") > max_rows)
        .take(MAX_HOT_KEYS + 1)
    )
    return (
        series_hash.isin([key for key, _ in hot_keys])
        if len(hot_keys) <= MAX_HOT_KEYS
        else F.lit(True)
    )


def split_by_length(
    points: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split into series of up to ``max_rows`` points and longer series (``None`` if there are none).

    Usually the distinct ``ts`` count alone rules out long series, so nothing else is read or materialized.
    """
    if points.select("ts").distinct().count() <= max_rows:
        return points, None
    points = materialize(points)
    long_keys = materialize(
        points.groupBy(F.struct(*keys).alias("series"))
        .count()
        .where(F.col("count") > max_rows)
    )
    if long_keys.isEmpty():
        return points, None
    long_keys = broadcast_if_small(long_keys)
    join_condition = F.struct(*keys) == F.col("series")
    return points.join(long_keys, join_condition, "left_anti"), points.join(
        long_keys, join_condition, "left_semi"
    )


def pack_series(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each series into one row, with its non-key columns in a time-ordered ``series`` array.

    Use only on series whose length has been checked. A pandas UDF can then process thousands of series per call,
    whereas a grouped map needs one call each. Packing doesn't reduce data size, so it runs after the shuffle.
    """
    point = F.struct(
        "ts", *(name for name in points.columns if name not in (*keys, "ts"))
    )
    return (
        points.repartition(*keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(point)).alias("series"))
    )


def with_position_and_length(
    points: DataFrame, keys: Sequence[str], order_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Add each point's zero-based ``position`` in its series and the series' ``length``.

    Rows are range-partitioned into partitions of about ``max_rows``, numbered within each partition and
    offset by the series' row count in preceding partitions. ``points`` is read three times.
    """
    num_partitions = max(1, math.ceil(points.count() / max_rows))
    partitioned = points.repartitionByRange(num_partitions, *keys, *order_cols)
    partitioned = materialize(
        partitioned.withColumn(
            "part", F.struct(*keys, F.spark_partition_id().alias("range"))
        )
    )

    series_window = Window.partitionBy(*(F.col("part")[key] for key in keys))
    row_count = F.col("count")
    offsets = (
        partitioned.groupBy("part")
        .count()
        .select(
            "part",
            (
                F.sum(row_count).over(series_window.orderBy("part.range")) - row_count
            ).alias("offset"),
            F.sum(row_count).over(series_window).alias("length"),
        )
    )
    local_position = (
        F.row_number().over(Window.partitionBy("part").orderBy(*order_cols)) - 1
    )
    indexed = partitioned.join(offsets, "part").withColumn(
        "position", F.col("offset") + local_position
    )
    return indexed.drop("part", "offset")


def index_non_null_points(
    points: DataFrame,
    keys: Sequence[str],
    max_rows: int = MAX_SERIES_ROWS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Drop points without a value and add each remaining point's time-ordered ``position`` in its series.

    ``num_partitions`` is derived from the row count by default. Equal values of a series are co-located in one
    partition, so downstream steps can group them without another shuffle.
    """
    num_partitions = num_partitions or compute_num_partitions(points)
    short_series, long_series = split_by_length(points, keys, max_rows)
    position = (F.row_number().over(Window.partitionBy(*keys).orderBy("ts")) - 1).cast(
        "long"
    )
    short_indexed = (
        short_series.dropna(subset="value")
        .repartition(num_partitions, *keys)
        .withColumn("position", position)
    )
    if long_series is None:
        return short_indexed
    long_indexed = with_position_and_length(
        long_series.dropna(subset="value"), keys, ["ts"], max_rows
    ).drop("length")
    return short_indexed.unionByName(long_indexed).repartition(
        num_partitions, *keys, "value"
    )


def build_time_blocks(
    points: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Materialize long series as consecutive ``key, length, start, series`` blocks using :func:`pack_series`.

    ``start`` is the position of a block's first point, a multiple of :func:`get_block_size`.
    """
    non_key_cols = [name for name in points.columns if name not in keys]
    start = F.col("position") - F.col("position") % get_block_size(max_rows)
    indexed = with_position_and_length(points, keys, ["ts"], max_rows)
    blocks = indexed.select(
        F.struct(*keys).alias("key"), "length", start.alias("start"), *non_key_cols
    )
    return materialize(pack_series(blocks, ["key", "length", "start"]))


def get_block_size(max_rows: int) -> int:
    return min(max_rows, BLOCK_POINTS)


def along_series(
    points: DataFrame,
    keys: Sequence[str],
    operator: SeriesOperator,
    back: int,
    ahead: int = 0,
    max_rows: int = MAX_SERIES_ROWS,
    at_most: float = math.inf,
) -> DataFrame:
    """Apply ``operator(points, keys)``, processing long series in blocks of ``max_rows`` points.

    The operator must preserve its input columns, and its result for a row may depend on at most ``back``
    preceding and ``ahead`` following rows. Each block overlaps its neighbours by that many rows.

    ``at_most`` is a caller-guaranteed upper bound on series length. If it is within ``max_rows``, the length
    check is skipped.
    """
    short_series, long_series = (
        (points, None)
        if at_most <= max_rows
        else split_by_length(points, keys, max_rows)
    )
    short_result = operator(short_series, keys)
    if long_series is None:
        return short_result

    position = F.col("position")
    first_block = integer_divide(F.greatest(position - ahead, F.lit(0)), max_rows)
    last_block = integer_divide(F.least(position + back, F.col("length") - 1), max_rows)
    blocks = with_position_and_length(long_series, keys, ["ts"], max_rows).withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    )
    is_primary_block = F.col("block") == integer_divide(position, max_rows)
    return short_result.unionByName(
        operator(blocks, [*keys, "block"])
        .where(is_primary_block)
        .select(short_result.columns)
    )
