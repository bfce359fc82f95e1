"""Rolling interquartile range (IQR) anomaly detection, using window expressions over any number of series.

A point's raw Tukey fences lie ``fence_width`` IQRs beyond the quartiles of the preceding
``window_rows`` points, and are defined only if all of those are non-null. The band, ``up`` and
``down``, is a moving average of the fences. Window frames are row-based, so they span time gaps.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedgauge.functions.clock import BUCKETS_PER_DAY, to_slot_index
from feedgauge.functions.numbers import (
    iqr_bounds,
    row_mean,
    is_out_of_bounds,
    sorted_quantile,
)
from feedgauge.operators.series import (
    METRIC_KEYS,
    with_deviation_from,
    time_ordered_window,
    get_latest_rows,
    with_deviation,
)

VERDICT_COLUMNS = ("ts", "value", "up", "down", "is_alert")


@dataclass(frozen=True)
class DetectorConfig:
    """IQR multiplier and rolling window size for the detector."""

    fence_width: float = 5.0
    window_rows: int = 5

    def __post_init__(self) -> None:
        if not (0 < self.fence_width < math.inf and self.window_rows > 0):
            raise ValueError(f"Both settings must be positive and finite: {self}")

    @property
    def smoothing_back(self) -> int:
        """Number of preceding rows in the band's moving average."""
        return self.window_rows // 2

    @property
    def smoothing_ahead(self) -> int:
        """Number of following rows in the centred band's moving average."""
        return (self.window_rows - 1) // 2

    @property
    def memory(self) -> int:
        """Number of preceding points that a verdict depends on."""
        return self.window_rows + self.smoothing_back


DEFAULT_DETECTOR = DetectorConfig()


def iqr_bands(
    points: DataFrame,
    keys: Sequence[str] = METRIC_KEYS,
    detector: DetectorConfig = DEFAULT_DETECTOR,
    centred: bool = True,
) -> DataFrame:
    """Add ``q25, q75, iqr, up, down`` to every point.

    The centred band is for charts: it also averages the fences of later points. The trailing band
    has no lookahead. The two are equal at the last point of a series.
    """
    series_window = time_ordered_window(keys)
    preceding_values = F.collect_list("value").over(
        series_window.rowsBetween(-detector.window_rows, -1)
    )
    history = F.col("history")
    complete_history = F.when(
        F.size(history) == detector.window_rows, F.sort_array(history)
    )
    points = points.withColumn("history", preceding_values).withColumn(
        "history", complete_history
    )

    smoothing_window = series_window.rowsBetween(
        -detector.smoothing_back, detector.smoothing_ahead * centred
    )
    raw_fences = iqr_bounds(detector.fence_width, F.col("q25"), F.col("q75"))
    return _with_quartiles(points, detector.window_rows).withColumns(
        {
            side: F.avg(fence).over(smoothing_window)
            for side, fence in raw_fences.items()
        }
    )


def with_alert_flag(bands: DataFrame) -> DataFrame:
    """Add ``is_alert``. A null value or band never alerts; a zero-width band alerts on any change."""
    return bands.withColumn(
        "is_alert", is_out_of_bounds(F.col("value"), F.col("down"), F.col("up"))
    )


def replay(
    points: DataFrame,
    keys: Sequence[str] = METRIC_KEYS,
    detector: DetectorConfig = DEFAULT_DETECTOR,
) -> DataFrame:
    """Compute each point's verdict and deviation as of its own timestamp, without lookahead."""
    return with_alert_flag(
        iqr_bands(with_deviation(points, keys), keys, detector, centred=False)
    )


def get_latest_verdicts(
    points: DataFrame,
    keys: Sequence[str] = METRIC_KEYS,
    detector: DetectorConfig = DEFAULT_DETECTOR,
) -> DataFrame:
    """Return the last row of :func:`replay` for each series, using only the points it depends on."""
    return get_latest_rows(
        replay(get_latest_rows(points, keys, detector.memory + 1), keys, detector), keys
    )


def evaluate_against_history(
    points: DataFrame, detector: DetectorConfig = DEFAULT_DETECTOR
) -> DataFrame:
    """Evaluate each row against its ``earlier`` column, an array of preceding values ordered newest first."""

    def compute_fences(lag: int) -> dict[str, Column]:
        history = F.col(f"history_{lag}")
        raw_fences = iqr_bounds(
            detector.fence_width, **_quartile_columns(history, detector.window_rows)
        )
        return {
            side: F.when(history[0].isNotNull(), fence)
            for side, fence in raw_fences.items()
        }

    lags = range(detector.smoothing_back, -1, -1)
    histories = {
        f"history_{lag}": F.sort_array(
            F.slice("earlier", lag + 1, detector.window_rows)
        )
        for lag in lags
    }
    lagged_fences = [compute_fences(lag) for lag in lags]
    band = {
        side: row_mean([fence[side] for fence in lagged_fences])
        for side in ("up", "down")
    }
    banded = points.withColumns(histories).withColumns(band)
    return with_alert_flag(with_deviation_from(banded, F.get("earlier", 0))).drop(
        "earlier", *histories
    )


def replay_with_settings(
    points: DataFrame, keys: Sequence[str], window_sizes: Collection[int]
) -> DataFrame:
    """Evaluate all series in a single pass, using their ``fence_width`` and ``window_rows`` columns.

    ``window_sizes`` lists the distinct values of ``window_rows``, since a window frame cannot vary by row.
    """
    series_window = time_ordered_window(keys)
    window_rows = F.col("window_rows")
    history = F.col("history")

    # collect_list drops nulls, so use NaN as a placeholder. It sorts last.
    value_or_nan = F.coalesce("value", F.lit(math.nan))
    preceding_values = F.collect_list(value_or_nan).over(
        series_window.rowsBetween(-max(window_sizes), -1)
    )
    sorted_history = F.sort_array(F.slice(F.reverse(preceding_values), 1, window_rows))
    complete_history = F.when(
        (F.size(history) == window_rows) & ~F.isnan(F.get(history, window_rows - 1)),
        history,
    )
    points = points.withColumn("history", sorted_history).withColumn(
        "history", complete_history
    )

    frames = {
        size: series_window.rowsBetween(-(size // 2), 0)
        for size in sorted(window_sizes)
    }
    raw_fences = iqr_bounds(F.col("fence_width"), F.col("q25"), F.col("q75"))
    band = {
        side: _rolling_fence_average(fence, frames)
        for side, fence in raw_fences.items()
    }
    return with_alert_flag(_with_quartiles(points).withColumns(band))


def compute_seasonal_verdicts(
    points: DataFrame,
    keys: Sequence[str] = METRIC_KEYS,
    fence_width: float = DEFAULT_DETECTOR.fence_width,
    lookback_days: int = 7,
    min_points: int = 5,
) -> DataFrame:
    """Evaluate each bucket against the same 15-minute bucket on the previous ``lookback_days`` days.

    This prevents daily seasonality from causing or masking alerts. ``baseline_points`` counts the
    non-null baseline values; with fewer than ``min_points`` the band is null.
    """
    slot = F.col("slot")
    time_of_day_window = Window.partitionBy(*keys, slot % BUCKETS_PER_DAY).orderBy(slot)
    preceding_values = F.collect_list("value").over(
        time_of_day_window.rangeBetween(-lookback_days * BUCKETS_PER_DAY, -1)
    )
    points = (
        points.withColumn("slot", to_slot_index("ts"))
        .withColumn("history", preceding_values)
        .withColumn("baseline_points", F.size("history").cast("long"))
        .withColumn(
            "history",
            F.when(F.col("baseline_points") >= min_points, F.sort_array("history")),
        )
    )
    banded = _with_quartiles(points).withColumns(
        iqr_bounds(fence_width, F.col("q25"), F.col("q75"))
    )
    return with_alert_flag(banded).drop("slot")


def _quartile_columns(history: Column, size: int | None) -> dict[str, Column]:
    return {
        "q25": sorted_quantile(history, 0.25, size),
        "q75": sorted_quantile(history, 0.75, size),
    }


def _with_quartiles(points: DataFrame, size: int | None = None) -> DataFrame:
    """Replace the sorted ``history`` array with its quartiles and IQR."""
    quartiles = _quartile_columns(F.col("history"), size)
    return (
        points.withColumns(quartiles)
        .withColumn("iqr", F.col("q75") - F.col("q25"))
        .drop("history")
    )


def _rolling_fence_average(fence: Column, frames: dict[int, WindowSpec]) -> Column:
    """Average ``fence`` over the window frame that matches the row's ``window_rows``."""
    window_rows = F.col("window_rows")
    return F.coalesce(
        *(
            F.when(window_rows == size, F.avg(fence).over(frames[size]))
            for size in frames
        )
    )
