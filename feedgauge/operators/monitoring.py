"""Interquartile range (IQR) anomaly detection on serving node gauges, for many series of any length."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.numbers import finite_or_null
from feedgauge.operators import bands
from feedgauge.operators.bands import DEFAULT_DETECTOR, DetectorConfig
from feedgauge.operators.long_series import MAX_SERIES_ROWS, along_series, may_exceed
from feedgauge.operators.periods import (
    filter_closed_buckets,
    filter_received_by,
    filter_since_day,
)
from feedgauge.operators.series import NODE_METRIC_KEYS, deduplicate_readings
from feedgauge.operators.skew import broadcast_if_small
from feedgauge.operators.task_sizes import compute_num_partitions
from feedgauge.workspace import materialize

# The task that sorts a series' readings also runs the detector, and any later step that groups by series.
VERDICT_READINGS_PER_TASK = 150_000


def node_bands(
    readings: DataFrame,
    detector: DetectorConfig = DEFAULT_DETECTOR,
    max_rows: int = MAX_SERIES_ROWS,
) -> DataFrame:
    """Return every point with its quartiles and centred band."""
    operator = partial(bands.iqr_bands, detector=detector)
    points = deduplicate_readings(readings)
    return along_series(
        points,
        NODE_METRIC_KEYS,
        operator,
        detector.memory,
        detector.smoothing_ahead,
        max_rows,
    )


def node_verdicts(
    readings: DataFrame,
    detector: DetectorConfig = DEFAULT_DETECTOR,
    max_rows: int = MAX_SERIES_ROWS,
) -> DataFrame:
    """Return every point with its trailing band, verdict and deviation.

    A series of up to ``max_rows`` readings is shuffled once, then deduplicated and evaluated in one task. A larger
    series is first deduplicated across all tasks, then split into blocks if it is still too long.
    """
    operator = partial(bands.replay, detector=detector)
    judged = partial(
        along_series,
        keys=NODE_METRIC_KEYS,
        operator=operator,
        back=detector.memory,
        max_rows=max_rows,
    )
    is_hot_key = may_exceed(readings, NODE_METRIC_KEYS, max_rows)
    regular_points = deduplicate_readings(
        readings.where(~is_hot_key),
        compute_num_partitions(readings, VERDICT_READINGS_PER_TASK),
    )
    hot_key_points = deduplicate_readings(readings.where(is_hot_key))
    return judged(regular_points, at_most=max_rows).unionByName(judged(hot_key_points))


def latest_node_verdicts(
    readings: DataFrame, as_of: datetime, detector: DetectorConfig = DEFAULT_DETECTOR
) -> DataFrame:
    """Evaluate each series' latest closed bucket since the start of yesterday, using data received by ``as_of``."""
    return bands.get_latest_verdicts(
        deduplicate_readings(_filter_recent_readings(readings, as_of)),
        NODE_METRIC_KEYS,
        detector,
    )


def alerting_node_bands(
    readings: DataFrame, as_of: datetime, detector: DetectorConfig = DEFAULT_DETECTOR
) -> DataFrame:
    """Return the points and centred band since the start of yesterday for each series alerting at ``as_of``."""
    alerting_keys = materialize(
        latest_node_verdicts(readings, as_of, detector)
        .where("is_alert")
        .select(*NODE_METRIC_KEYS)
    )
    alerting_readings = _filter_recent_readings(readings, as_of).join(
        broadcast_if_small(alerting_keys), list(NODE_METRIC_KEYS), "left_semi"
    )
    return node_bands(materialize(alerting_readings), detector)


def configured_verdicts(
    readings: DataFrame,
    catalog: DataFrame,
    fallback: DetectorConfig = DEFAULT_DETECTOR,
    max_rows: int = MAX_SERIES_ROWS,
) -> DataFrame:
    """Evaluate every point with its metric's catalog settings, using ``fallback`` for missing or invalid values.

    A window frame can't vary by row, so each window size in use is evaluated separately, over only its own readings.
    """
    settings = {
        "fence_width": _positive_or_default(
            finite_or_null(F.col("fence_width")), float(fallback.fence_width)
        ),
        "window_rows": _positive_or_default(F.col("window_rows"), fallback.window_rows),
    }
    catalog_settings = broadcast_if_small(catalog).select("metric", *settings)

    def join_settings(df: DataFrame) -> DataFrame:
        return df.join(catalog_settings, "metric", "left").withColumns(settings)

    def compute_verdicts_for_window(window_size: int) -> DataFrame:
        points = join_settings(
            deduplicate_readings(
                join_settings(readings).where(F.col("window_rows") == window_size)
            )
        )
        operator = partial(bands.replay_with_settings, window_sizes=[window_size])
        return along_series(
            points,
            NODE_METRIC_KEYS,
            operator,
            DetectorConfig(window_rows=window_size).memory,
            max_rows=max_rows,
        )

    window_size_rows = (
        join_settings(readings.select("metric").distinct())
        .select("window_rows")
        .distinct()
        .collect()
    )
    return reduce(
        DataFrame.unionByName,
        map(
            compute_verdicts_for_window,
            sorted(size for (size,) in window_size_rows) or [fallback.window_rows],
        ),
    )


def _filter_recent_readings(readings: DataFrame, as_of: datetime) -> DataFrame:
    return filter_closed_buckets(
        filter_since_day(filter_received_by(readings, as_of), as_of, column="ts"),
        as_of,
        column="ts",
    )


def _positive_or_default(setting: Column, fallback: float) -> Column:
    return F.when(setting > 0, setting).otherwise(fallback)
