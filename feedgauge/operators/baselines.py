"""Compute a baseline for each series by iteratively trimming IQR outliers until convergence.

Trimming only removes the smallest and largest values, so the retained points always form one contiguous
index range, ``[low, high)``, of the series sorted by value.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.numbers import TOLERANCE, iqr_bounds
from feedgauge.operators.bands import DEFAULT_DETECTOR
from feedgauge.operators.long_series import (
    MAX_SERIES_ROWS,
    get_block_size,
    with_position_and_length,
    pack_series,
    split_by_length,
)
from feedgauge.operators.skew import BROADCAST_ROWS, join_lookups
from feedgauge.sources.schemas import DOUBLE, INT, LONG, build_schema
from feedgauge.workspace import materialize, replace_materialized

_SUMMARY_SCHEMA = build_schema(
    rounds=INT, kept=LONG, removed=LONG, q25=DOUBLE, q75=DOUBLE, mean_value=DOUBLE
)


def compute_trimmed_baseline(
    points: DataFrame,
    keys: Sequence[str],
    iqr_multiplier: float = DEFAULT_DETECTOR.fence_width,
    max_rows: int = MAX_SERIES_ROWS,
) -> DataFrame:
    """Return ``keys, rounds, kept, removed, q25, q75, mean_value`` for each series with non-null values.

    Each pass recomputes the IQR bounds from the remaining values and removes those outside them; ``rounds``
    counts the passes that removed at least one value. A series of up to ``max_rows`` points is trimmed in a
    single task. Longer series use iterative distributed aggregation.
    """
    short_series, long_series = split_by_length(
        points.select(*keys, "ts", "value"), keys, max_rows
    )
    short_baselines = _trim_short_series(
        short_series.dropna(subset="value"), keys, iqr_multiplier
    )
    if long_series is None:
        return short_baselines
    ranked = with_position_and_length(
        long_series.dropna(subset="value"), keys, ["value", "ts"], max_rows
    )
    blocks = _build_sorted_blocks(ranked, keys, get_block_size(max_rows))
    return short_baselines.unionByName(
        _trim_long_series(blocks, get_block_size(max_rows), iqr_multiplier)
    )


def _trim_short_series(
    points: DataFrame, keys: Sequence[str], iqr_multiplier: float
) -> DataFrame:
    @F.pandas_udf(_SUMMARY_SCHEMA)
    def trim_outliers_udf(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_trim_outliers(values, iqr_multiplier) for values in batch],
            columns=_SUMMARY_SCHEMA.names,
        )

    summaries = pack_series(points, keys).withColumn(
        "summary", trim_outliers_udf("series.value")
    )
    return summaries.select(*keys, "summary.*")


def _trim_outliers(values: np.ndarray, iqr_multiplier: float) -> tuple:
    retained, rounds = np.sort(values), 0
    while True:
        q25, q75 = np.quantile(retained, [0.25, 0.75])
        margin = iqr_multiplier * (q75 - q25)
        is_outlier = (retained < q25 - margin - TOLERANCE) | (
            retained > q75 + margin + TOLERANCE
        )
        if not is_outlier.any() or is_outlier.all():
            return (
                rounds,
                len(retained),
                len(values) - len(retained),
                q25,
                q75,
                retained.mean(),
            )
        retained = retained[~is_outlier]
        rounds = rounds + 1


def _build_sorted_blocks(
    ranked: DataFrame, keys: Sequence[str], block_size: int
) -> DataFrame:
    """Split each sorted series into blocks of at most ``block_size`` values, with each block's min and max."""
    start = F.col("position") - F.col("position") % block_size
    blocks = ranked.groupBy(
        F.struct(*keys).alias("series"), "length", start.alias("start")
    )
    values = F.sort_array(F.collect_list("value")).alias("values")
    return materialize(
        blocks.agg(
            values, F.min("value").alias("least"), F.max("value").alias("greatest")
        )
    )


def _trim_long_series(
    blocks: DataFrame, block_size: int, iqr_multiplier: float
) -> DataFrame:
    low, high = F.col("low"), F.col("high")
    initial_state = {
        "rounds": F.lit(0),
        "low": F.col("start"),
        "high": F.col("length"),
        "shrunk": F.lit(True),
    }
    ranges = materialize(
        blocks.where(F.col("start") == 0)
        .withColumns(initial_state)
        .select("series", *initial_state)
    )
    while not (active_ranges := ranges.where("shrunk")).isEmpty():
        trimmed = _run_trim_pass(
            blocks,
            active_ranges.select("series", "rounds", "low", "high"),
            block_size,
            iqr_multiplier,
        )
        ranges = replace_materialized(
            trimmed.unionByName(ranges.where("NOT shrunk"), allowMissingColumns=True),
            ranges,
        )

    is_retained = (F.col("start") + F.col("index")).between(low, high - 1)
    return (
        join_lookups(blocks, (ranges, ["series"]))
        .select("*", F.posexplode("values").alias("index", "value"))
        .where(is_retained)
        .withColumns({"kept": high - low, "removed": F.col("length") - (high - low)})
        .groupBy("series", "rounds", "kept", "removed", "q25", "q75")
        .agg(F.avg("value").alias("mean_value"))
        .select("series.*", *_SUMMARY_SCHEMA.names)
    )


def _run_trim_pass(
    blocks: DataFrame, ranges: DataFrame, block_size: int, iqr_multiplier: float
) -> DataFrame:
    """Run one trim pass and return the updated ``ranges`` with the quartiles used and a ``shrunk`` flag.

    The scan is filtered to blocks that contain a quartile and retained blocks that extend past an IQR bound.
    """
    low = F.col("low")
    high = F.col("high")
    start = F.col("start")
    values = F.col("values")
    should_broadcast = ranges.count() <= BROADCAST_ROWS

    def join_to_blocks(series_stats: DataFrame) -> DataFrame:
        return blocks.join(
            F.broadcast(series_stats) if should_broadcast else series_stats, "series"
        )

    contains_q25, contains_q75 = (
        (_trimmed_quantile_position(probability) - start).between(-1, block_size)
        for probability in (0.25, 0.75)
    )
    quartiles = (
        join_to_blocks(ranges)
        .where(contains_q25 | contains_q75)
        .groupBy(ranges.columns)
        .agg(_trimmed_quantile(0.25).alias("q25"), _trimmed_quantile(0.75).alias("q75"))
    )
    bounds = iqr_bounds(iqr_multiplier, F.col("q25"), F.col("q75"))
    lower_bound = bounds["down"] - TOLERANCE
    upper_bound = bounds["up"] + TOLERANCE
    has_low_outliers = (F.col("least") < lower_bound) & (start + block_size > low)
    has_high_outliers = (F.col("greatest") > upper_bound) & (start < high)
    next_low = F.max(
        F.when(
            has_low_outliers,
            start + F.size(F.filter(values, lambda value: value < lower_bound)),
        )
    )
    next_high = F.min(
        F.when(
            has_high_outliers,
            start + F.size(F.filter(values, lambda value: value <= upper_bound)),
        )
    )

    remaining_count = F.col("next_high") - F.col("next_low")
    has_shrunk = (remaining_count > 0) & (remaining_count < high - low)
    updates = {
        "shrunk": has_shrunk,
        "rounds": F.col("rounds") + has_shrunk.cast("int"),
        "low": F.when(has_shrunk, F.col("next_low")).otherwise(low),
        "high": F.when(has_shrunk, F.col("next_high")).otherwise(high),
    }
    return (
        join_to_blocks(quartiles)
        .where(has_low_outliers | has_high_outliers | (start == 0))
        .groupBy(quartiles.columns)
        .agg(
            F.greatest(low, next_low).alias("next_low"),
            F.least(high, next_high).alias("next_high"),
        )
        .withColumns(updates)
    )


def _trimmed_quantile_position(probability: float) -> Column:
    return F.col("low") + (F.col("high") - F.col("low") - 1) * probability


def _trimmed_quantile(probability: float) -> Column:
    """Return an aggregate over blocks for the interpolated quantile of the values at positions ``[low, high)``."""
    target_position = _trimmed_quantile_position(probability)
    lower_value, upper_value = (
        F.max(F.get("values", (position - F.col("start")).try_cast("int")))
        for position in (F.floor(target_position), F.ceil(target_position))
    )
    return lower_value + (upper_value - lower_value) * (
        target_position - F.floor(target_position)
    )
