"""Streaming interquartile range (IQR) anomaly detection. Each new point is evaluated once, on arrival."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType

from feedgauge.functions.clock import epoch_micros, from_epoch_micros
from feedgauge.functions.numbers import finite_or_null
from feedgauge.operators import bands
from feedgauge.operators.bands import DEFAULT_DETECTOR, DetectorConfig
from feedgauge.operators.series import METRIC_KEYS
from feedgauge.sources.schemas import DOUBLE, LONG, build_schema

# Arrival time assigned to points restored from state, so that they sort before all new points.
_HISTORY_SENTINEL = np.iinfo(np.int64).min
_ROWS_PER_CHUNK = 10_000


def stream_verdicts(
    points: DataFrame,
    keys: Sequence[str] = METRIC_KEYS,
    detector: DetectorConfig = DEFAULT_DETECTOR,
    arrival_column: str = "ts",
    bundle: Column | None = None,
) -> DataFrame:
    """Return the verdict and deviation for each new, in-order point of a series.

    Points are processed in ``arrival_column`` order. A point whose ``ts`` is not later than all previous ones
    in its series, such as a duplicate or a correction, is skipped, so verdicts are never revised. The state
    of a series holds only the recent points needed for its next verdict. Python only manages that state;
    the band is computed by the same expressions as in batch mode.

    Python call overhead far exceeds the cost per point. ``bundle``, a grouping expression over the keys, lets a
    bounded number of series share one call and one state row. Each call holds its series' new points in memory,
    one per bucket in the micro-batch, so limit the batch size when processing a large backlog.
    """
    keys = list(keys)
    point_fields = {
        **{key: points.schema[key].dataType for key in keys},
        "ts": LONG,
        "value": DOUBLE,
    }
    lag_offsets = {f"lag_{offset}": offset for offset in range(1, detector.memory + 1)}

    def drop_stale_points(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["arrival", "ts"], ignore_index=True)
        running_max_ts = pdf.groupby(keys, dropna=False, sort=False)["ts"].cummax()
        return pdf[pdf["ts"] == running_max_ts].drop_duplicates([*keys, "ts"])

    def prefilter_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Drop duplicate and out-of-order points within each batch before the shuffle."""
        yield from map(drop_stale_points, batches)

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        chunks = (
            [
                pd.DataFrame(
                    dict(zip(point_fields, state.get), arrival=_HISTORY_SENTINEL)
                )
            ]
            if state.exists
            else []
        )
        for batch in batches:
            # Compact whenever the buffered row count doubles, so duplicates and corrections don't accumulate.
            if chunks and sum(map(len, chunks)) > 2 * len(chunks[0]):
                chunks = [drop_stale_points(pd.concat(chunks))]
            chunks.append(batch.drop(columns="bundle"))
        pdf = drop_stale_points(pd.concat(chunks))
        series_groups = pdf.groupby(keys, dropna=False, sort=False)
        recent_pdf = series_groups.tail(detector.memory)
        state.update(tuple(recent_pdf[name].tolist() for name in point_fields))
        pdf = pdf.assign(
            **{
                name: series_groups["value"].shift(offset)
                for name, offset in lag_offsets.items()
            }
        )
        new_pdf = pdf[pdf["arrival"] != _HISTORY_SENTINEL].drop(columns="arrival")
        yield from (
            new_pdf.iloc[start : start + _ROWS_PER_CHUNK]
            for start in range(0, len(new_pdf), _ROWS_PER_CHUNK)
        )

    input_df = points.select(
        *keys,
        epoch_micros("ts").alias("ts"),
        finite_or_null(F.col("value")).alias("value"),
        epoch_micros(arrival_column).alias("arrival"),
    )
    output_schema = build_schema(**point_fields, **dict.fromkeys(lag_offsets, DOUBLE))
    state_schema = build_schema(
        **{name: ArrayType(data_type) for name, data_type in point_fields.items()}
    )
    points_with_history = (
        input_df.mapInPandas(prefilter_batches, input_df.schema.toNullable())
        .withColumn("bundle", F.xxhash64(*keys) if bundle is None else bundle)
        .groupBy("bundle")
        .applyInPandasWithState(
            update_state,
            output_schema,
            state_schema,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .select(
            *keys,
            from_epoch_micros(F.col("ts")).alias("ts"),
            "value",
            F.array(*lag_offsets).alias("earlier"),
        )
    )
    return bands.evaluate_against_history(points_with_history, detector)
