"""Detect level shifts in time series using binary segmentation.

A segment's cost is the sum of squared deviations from its mean, and a split's gain is the relative
reduction in cost. Segments are split recursively at the best position while the gain exceeds a threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.numbers import TOLERANCE
from feedgauge.operators.long_series import (
    MAX_SERIES_ROWS,
    get_block_size,
    pack_series,
    split_by_length,
    build_time_blocks,
)
from feedgauge.workspace import materialize, replace_materialized

_SEGMENT_COLUMNS = ("first_ts", "last_ts", "points", "mean_value")


@dataclass(frozen=True)
class SplitCriteria:
    """Criteria for a valid split: at least ``min_points`` on each side and a gain above ``min_gain``."""

    min_points: int = 8
    min_gain: float = 0.25

    def best_cut(self, values: np.ndarray) -> int | None:
        """Return the number of points before the best split (earliest on ties), or ``None`` if none qualifies."""
        size = len(values)
        if size < 2 * self.min_points or values.min() == values.max():
            return None
        deviations = values / _scale_factor(values)
        deviations -= deviations[0]
        deviations -= deviations.mean()
        left_sizes = np.arange(self.min_points, size - self.min_points + 1)
        cost_reductions = (
            np.cumsum(deviations)[left_sizes - 1] ** 2
            * size
            / (left_sizes * (size - left_sizes))
        )
        gains = cost_reductions / (deviations @ deviations)
        best_index = np.argmax(gains >= gains.max() - TOLERANCE)
        return (
            int(left_sizes[best_index])
            if gains[best_index] > self.min_gain + TOLERANCE
            else None
        )

    def segments(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split until no valid split remains; return each segment's start position, size and mean."""
        pending, completed = [(0, len(values))], []
        while pending:
            start, end = pending.pop()
            split = self.best_cut(values[start:end])
            if split is None:
                completed.append((start, end - start, _stable_mean(values[start:end])))
            else:
                pending += [(start + split, end), (start, start + split)]
        return tuple(map(np.array, zip(*completed)))


def detect_level_shifts(
    points: DataFrame,
    keys: Sequence[str],
    criteria: SplitCriteria = SplitCriteria(),
    max_rows: int = MAX_SERIES_ROWS,
) -> DataFrame:
    """Return ``keys, first_ts, last_ts, points, mean_value`` for each constant-level segment.

    A series of up to ``max_rows`` points is segmented in a single task. Longer series use distributed
    splitting until their segments fit that limit or can't be split further.
    """
    short_series, long_series = split_by_length(
        points.select(*keys, "ts", "value"), keys, max_rows
    )
    segments = _segment_short_series(
        pack_series(short_series.dropna(subset="value"), keys), keys, criteria
    )
    if long_series is None:
        return segments
    return segments.unionByName(
        _segment_long_series(
            long_series.dropna(subset="value"), keys, criteria, max_rows
        )
    )


def _segment_short_series(
    series: DataFrame, keys: Sequence[str], criteria: SplitCriteria
) -> DataFrame:
    @F.pandas_udf("start array<long>, points array<long>, mean_value array<double>")
    def segment_batch(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(criteria.segments, batch), columns=["start", "points", "mean_value"]
        )

    start, times = F.col("start"), F.col("times")
    return (
        series.select(
            *keys,
            F.col("series.ts").alias("times"),
            segment_batch("series.value").alias("found"),
        )
        .select(
            *keys,
            times,
            F.inline(F.arrays_zip("found.start", "found.points", "found.mean_value")),
        )
        .withColumns(
            {"first_ts": times[start], "last_ts": times[start + F.col("points") - 1]}
        )
        .select(*keys, *_SEGMENT_COLUMNS)
    )


def _segment_long_series(
    points: DataFrame, keys: Sequence[str], criteria: SplitCriteria, max_rows: int
) -> DataFrame:
    """Segment long series from blocks materialized once. Each iteration writes only the ``[low, high)`` segments."""
    blocks = build_time_blocks(points, keys, max_rows)
    block_size = get_block_size(max_rows)
    low = F.col("low")
    high = F.col("high")
    split = F.col("cut")
    is_long = high - low > max_rows
    is_pending = is_long & ~F.col("final")
    initial_segments = blocks.where(F.col("start") == 0).select(
        "key", "start", "length", F.lit(False)
    )
    segments = materialize(initial_segments.toDF("key", "low", "high", "final"))
    while not segments.where(is_pending).isEmpty():
        splits = _find_best_splits(
            _slice_blocks_by_segment(blocks, segments.where(is_pending), block_size),
            criteria,
        )
        next_segments = (
            segments.join(splits, ["key", "low"], "left")
            .withColumn("edges", F.array_compact(F.array(low, split, high)))
            .select(
                "key",
                "edges",
                split,
                F.posexplode(F.array_remove("edges", high)).alias("place", "low"),
            )
            .select(
                "key",
                low,
                F.get("edges", F.col("place") + 1).alias("high"),
                split.isNull().alias("final"),
            )
        )
        segments = replace_materialized(next_segments, segments)

    ordered_series = F.flatten(F.sort_array(F.collect_list("series"))).alias("series")
    short_segments = (
        _slice_blocks_by_segment(blocks, segments.where(~is_long), block_size)
        .groupBy("key", "low")
        .agg(ordered_series)
    )
    long_segments = (
        _compute_segment_stats(
            _slice_blocks_by_segment(blocks, segments.where(is_long), block_size)
        )
        .groupBy("key", "low", (high - low).alias("points"))
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max(F.col("centre") * F.col("unit")).alias("mean_value"),
        )
    )
    final_segments = _segment_short_series(
        short_segments, ["key"], criteria
    ).unionByName(long_segments.drop("low"))
    return final_segments.select("key.*", *_SEGMENT_COLUMNS)


def _slice_blocks_by_segment(
    blocks: DataFrame, segments: DataFrame, block_size: int
) -> DataFrame:
    """Slice blocks at segment boundaries, returning ``key, low, high, start, series`` for each overlap."""
    low = F.col("low")
    high = F.col("high")
    start = F.col("start")
    slice_start = F.greatest(low, start)
    block_slice = F.slice(
        "series",
        (slice_start - start + 1).cast("int"),
        (F.least(high, start + block_size) - slice_start).cast("int"),
    )
    return (
        segments.withColumn(
            "start",
            F.explode(F.sequence(low - low % block_size, high - 1, F.lit(block_size))),
        )
        .join(blocks, ["key", "start"])
        .select(
            "key", low, high, slice_start.alias("start"), block_slice.alias("series")
        )
    )


def _compute_segment_stats(block_slices: DataFrame) -> DataFrame:
    """Annotate each block slice with its segment's scale factor (``unit``), scaled mean (``centre``) and ``cost``.

    ``carried`` is the sum of deviations from that mean over the segment's preceding slices.
    """

    @F.pandas_udf("unit double, mean double, spread double")
    def summarize_slices(batch: pd.Series) -> pd.DataFrame:
        rows = [
            (
                scale := _scale_factor(values),
                _stable_mean(values),
                (values / scale - values[0] / scale).std(),
            )
            for values in batch
        ]
        return pd.DataFrame(rows, columns=["unit", "mean", "spread"])

    segment_window = Window.partitionBy("key", "low")
    size = F.col("size")
    scale = F.col("unit")
    running_window = segment_window.orderBy("start")
    mean = F.col("own.mean") / scale
    offset = F.col("offset")
    time_bounds = {
        "first_ts": F.array_min("series.ts"),
        "last_ts": F.array_max("series.ts"),
    }
    return (
        block_slices.withColumns(
            {
                **time_bounds,
                "size": F.size("series"),
                "own": summarize_slices("series.value"),
            }
        )
        .drop("series")
        .withColumn("unit", F.max("own.unit").over(segment_window))
        .withColumn("base", F.first(mean).over(running_window))
        .withColumn(
            "shift",
            F.sum(size * (mean - F.col("base"))).over(segment_window)
            / (F.col("high") - F.col("low")),
        )
        .withColumns(
            {
                "centre": F.col("base") + F.col("shift"),
                "offset": mean - F.col("base") - F.col("shift"),
            }
        )
        .withColumn(
            "carried", F.sum(size * offset).over(running_window) - size * offset
        )
        .withColumn("spread", F.col("own.spread") * (F.col("own.unit") / scale))
        .withColumn(
            "cost",
            F.sum(size * (F.col("spread") ** 2 + offset**2)).over(segment_window),
        )
    )


def _find_best_splits(block_slices: DataFrame, criteria: SplitCriteria) -> DataFrame:
    """Return ``key, low, cut`` with the best split position for each segment that has a valid split."""

    @F.pandas_udf("cut array<long>, gain array<double>")
    def find_candidate_splits(
        batch: pd.Series, stats_batch: pd.DataFrame
    ) -> pd.DataFrame:
        """Evaluate a split after each point and return each slice's highest-gain candidates, including ties."""
        candidates = []
        for values, stats in zip(batch, stats_batch.itertuples()):
            splits = stats.start + 1 + np.arange(len(values))
            running_sums = stats.carried + np.cumsum(
                values / stats.unit - stats.base - stats.shift
            )
            has_min_points = (
                np.minimum(splits - stats.low, stats.high - splits)
                >= criteria.min_points
            )
            splits = splits[has_min_points]
            gains = (
                running_sums[has_min_points] ** 2
                * (stats.high - stats.low)
                / (splits - stats.low)
                / (stats.high - splits)
                / stats.cost
            )
            is_best = gains >= gains.max(initial=criteria.min_gain) - TOLERANCE
            candidates.append((splits[is_best], gains[is_best]))
        return pd.DataFrame(candidates, columns=["cut", "gain"])

    stats_struct = F.struct(
        "low", "high", "start", "unit", "base", "shift", "carried", "cost"
    )
    return (
        block_slices.join(
            _compute_segment_stats(block_slices).where(F.col("cost") > 0),
            ["key", "low", "high", "start"],
        )
        .select(
            "key",
            "low",
            find_candidate_splits("series.value", stats_struct).alias("found"),
        )
        .select("key", "low", F.inline(F.arrays_zip("found.cut", "found.gain")))
        .withColumn("best", F.max("gain").over(Window.partitionBy("key", "low")))
        .where(F.col("gain") >= F.col("best") - TOLERANCE)
        .groupBy("key", "low")
        .agg(
            F.when(
                F.min_by("gain", "cut") > criteria.min_gain + TOLERANCE, F.min("cut")
            ).alias("cut")
        )
    )


def _scale_factor(values: np.ndarray) -> float:
    """Return a power of two near the largest absolute value. Dividing by it is exact and keeps squares in range."""
    return np.ldexp(
        0.5, np.frexp(np.abs(values).max(initial=np.finfo(float).smallest_subnormal))[1]
    )


def _stable_mean(values: np.ndarray) -> float:
    """Compute a numerically stable mean that is exact for equal values and avoids overflow for large ones."""
    scale = _scale_factor(values)
    scaled = values / scale
    return (scaled[0] + (scaled - scaled[0]).mean()) * scale
