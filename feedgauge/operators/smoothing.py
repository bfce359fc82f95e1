"""An alternative anomaly detector based on the exponentially weighted moving average (EWMA) and standard deviation.

The recurrence is evaluated in blocks of points, and a typical series fits in one block. The blocks of a longer series
run in parallel from estimated start states, iterating until each start state equals the previous block's end state.
Weights decay quickly, so this converges in a few passes, and the result is bit-identical to sequential evaluation.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.numbers import TOLERANCE
from feedgauge.operators.long_series import (
    MAX_SERIES_ROWS,
    pack_series,
    split_by_length,
    build_time_blocks,
)
from feedgauge.workspace import materialize, replace_materialized

_MOMENTS_SCHEMA = "struct<mean: double, variance: double>"


def compute_ewma_verdicts(
    points: DataFrame,
    keys: Sequence[str],
    alpha: float = 0.2,
    num_stddevs: float = 5.0,
    min_periods: int = 5,
    max_rows: int = MAX_SERIES_ROWS,
) -> DataFrame:
    """Add ``expected``, ``spread`` and ``is_alert`` to every point that has a value.

    ``alpha`` is the weight of the latest point in the running mean and variance. A point is flagged if it has at least
    ``min_periods`` prior points and is more than ``num_stddevs`` standard deviations from the expected value.
    """
    if not 0 < alpha < 1:
        raise ValueError("The weight must lie between 0 and 1")
    short_series, long_series = split_by_length(points, keys, max_rows)
    blocks = pack_series(short_series.dropna(subset="value"), keys).withColumns(
        {"start": F.lit(0), "state": _initial_state()}
    )
    if long_series is not None:
        long_blocks = _with_block_start_states(
            build_time_blocks(long_series.dropna(subset="value"), keys, max_rows), alpha
        )
        blocks = blocks.unionByName(
            long_blocks.select("key.*", "series", "start", "state")
        )

    steps = F.posexplode(F.arrays_zip("series", "tracked.before"))
    prior_count = F.col("start") + F.col("place")
    prior_moments = F.when(prior_count > 0, F.col("step.before"))
    expected = prior_moments["mean"]
    stddev = F.sqrt(prior_moments["variance"])
    is_outlier = (
        F.abs(F.col("step.series.value") - expected) > num_stddevs * stddev + TOLERANCE
    )
    return (
        blocks.withColumn("tracked", _running_moments(alpha))
        .select(*keys, "start", steps.alias("place", "step"))
        .select(
            *keys,
            "step.series.*",
            expected.alias("expected"),
            stddev.alias("spread"),
            ((prior_count >= min_periods) & F.coalesce(is_outlier, F.lit(False))).alias(
                "is_alert"
            ),
        )
    )


def _initial_state() -> Column:
    return F.struct(
        F.col("series")[0]["value"].alias("mean"), F.lit(0.0).alias("variance")
    )


def _with_block_start_states(blocks: DataFrame, alpha: float) -> DataFrame:
    """Add the exact start ``state`` of each block, computed by fixed-point iteration."""
    block_keys = ["key", "start"]
    start_state = F.col("state")
    end_state = F.col("after")
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Assume a block that left its state unchanged (e.g. constant values) also passes a corrected state through.
    propagated_state = F.last(
        F.when((end_state != start_state) | (F.col("start") == 0), end_state),
        ignorenulls=True,
    ).over(preceding_window)

    def compute_end_states(seeded_blocks: DataFrame) -> DataFrame:
        return seeded_blocks.select(
            *block_keys, start_state, _running_moments(alpha)["after"].alias("after")
        )

    def update_start_states(block_states: DataFrame) -> DataFrame:
        propagated = block_states.withColumn(
            "due", F.coalesce(propagated_state, start_state)
        )
        return propagated.select(
            *block_keys,
            F.col("due").alias("state"),
            F.when(F.col("due") == start_state, end_state).alias("after"),
        )

    states = materialize(
        update_start_states(
            compute_end_states(blocks.withColumn("state", _initial_state()))
        )
    )
    while not (stale_states := states.where(end_state.isNull())).isEmpty():
        states = replace_materialized(
            update_start_states(
                compute_end_states(blocks.join(stale_states, block_keys)).union(
                    states.dropna(subset="after")
                )
            ),
            states,
        )
    return blocks.join(states, block_keys)


def _running_moments(alpha: float) -> Column:
    """Compute the mean and variance ``before`` each point in ``series`` and ``after`` the last, seeded by ``state``."""

    @F.arrow_udf(f"struct<before: array<{_MOMENTS_SCHEMA}>, after: {_MOMENTS_SCHEMA}>")
    def compute_moments(blocks: pa.Array, states: pa.Array) -> pa.Array:
        values = blocks.flatten().to_numpy()
        sizes = blocks.value_lengths().to_numpy()
        offsets = np.append(0, np.cumsum(sizes))
        longest_first = np.argsort(-sizes)
        moments = np.array(
            [field.to_numpy()[longest_first] for field in states.flatten()]
        )
        before, starts = np.empty((2, len(values))), offsets[longest_first]
        # Vectorized across blocks: each iteration processes the next point of every block that is long enough.
        with np.errstate(over="ignore", invalid="ignore"):
            for position, num_active in enumerate(
                len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
            ):
                indices, (mean, variance) = (
                    starts[:num_active] + position,
                    moments[:, :num_active],
                )
                before[:, indices] = moments[:, :num_active]
                delta = values[indices] - mean
                mean += alpha * delta
                variance[:] = (1 - alpha) * (variance + alpha * delta * delta)
        before, after = (
            pa.StructArray.from_arrays(list(pair), ["mean", "variance"])
            for pair in (before, moments[:, np.argsort(longest_first)])
        )
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, before), after], ["before", "after"]
        )

    return compute_moments("series.value", "state")
