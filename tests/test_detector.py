"""Tests for the rolling IQR anomaly detector against worked examples and a pointwise reference."""

import math
import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedgauge.operators import bands
from feedgauge.operators.bands import DetectorConfig
from feedgauge.sources.schemas import READINGS
from tests.tables import QUARTER_HOUR, assert_same_rows, at, make_df

START = at("2025-01-01")

# Each case is (series, whether its last point alerts, that point's percent change).
EXAMPLES = {
    "spike": ([10, 12, 11, 13, 12, 14, 11, 40], True, 263.64),
    "beyond the smoothed band only": ([10, 12, 11, 13, 12, 14, 11, 20], True, 81.82),
    "just inside": ([10, 12, 11, 13, 12, 14, 11, 19], False, 72.73),
    "dip": ([10, 12, 11, 13, 12, 14, 11, 4], True, -63.64),
    "constant": ([5] * 8, False, 0.0),
    "any change after a constant": ([5] * 7 + [6], True, 20.0),
    "too short": ([5, 5, 5, 5, 99], False, 1880.0),
    "earliest alert": ([5, 5, 5, 5, 5, 9], True, 80.0),
    "after zero": ([0] * 7 + [3], True, None),
    "equal to the previous": ([5] * 6 + [9, 9], True, 0.0),
    "missing last": ([10, 12, 11, 13, 12, 14, 11, None], False, None),
    "missing previous": ([10, 12, 11, 13, 12, 14, None, 40], True, None),
    "missing in every window": ([10, 12, 11, None, 12, 14, 11, 40], False, 263.64),
}


def make_points_df(spark, series: dict[str, list]):
    rows = [
        {"metric": name, "ts": START + QUARTER_HOUR * n * n, "value": value}
        for name, values in series.items()
        for n, value in enumerate(values)
    ]
    return make_df(spark, READINGS, reversed(rows)).select("metric", "ts", "value")


def test_latest_verdicts_match_examples(spark):
    verdicts_df = bands.get_latest_verdicts(
        make_points_df(spark, {name: values for name, (values, *_) in EXAMPLES.items()})
    )
    expected = [(name, is_alert, pct) for name, (_, is_alert, pct) in EXAMPLES.items()]
    assert_same_rows(verdicts_df.select("metric", "is_alert", "pct"), expected)


def test_centred_band_for_spike(spark):
    rows = (
        bands.iqr_bands(make_points_df(spark, {"spike": EXAMPLES["spike"][0]}))
        .orderBy("ts")
        .collect()
    )
    assert [(row.q25, row.q75) for row in rows[4:]] == [
        (None, None),
        (11, 12),
        (12, 13),
        (11, 13),
    ]
    assert [row.up for row in rows] == pytest.approx(
        [None] * 3 + [17, 17.5] + [58 / 3] * 3
    )
    assert [row.down for row in rows] == pytest.approx(
        [None] * 3 + [6, 6.5] + [14 / 3] * 3
    )


def test_replay_does_not_look_ahead(spark):
    points_df = make_points_df(spark, {"step": [10] * 6 + [12, 12, 10, 10]})
    trailing_row, centred_row = (
        fn(points_df).orderBy("ts").collect()[6]
        for fn in (bands.replay, bands.iqr_bands)
    )
    assert (trailing_row.up, trailing_row.is_alert, centred_row.up) == (10, True, 13)


@pytest.mark.parametrize("arguments", [(0, 5), (math.nan, 5), (math.inf, 5), (5, 0)])
def test_rejects_invalid_config(arguments):
    with pytest.raises(ValueError, match="positive and finite"):
        DetectorConfig(*arguments)


def reference_band(
    values: list, index: int, detector: DetectorConfig, lookahead: int
) -> tuple:
    fences = []
    for end in range(
        index - detector.window_rows // 2, min(index + lookahead + 1, len(values))
    ):
        window = values[end - detector.window_rows : end]
        if end >= detector.window_rows and None not in window:
            q25, q75 = np.quantile(window, [0.25, 0.75])
            fences.append(
                (
                    q75 + detector.fence_width * (q75 - q25),
                    q25 - detector.fence_width * (q75 - q25),
                )
            )
    return tuple(map(statistics.fmean, zip(*fences))) or (None, None)


nullable_numbers = st.sampled_from([None, *range(-3, 20), 0.1, 500])


@pytest.mark.parametrize(
    "detector",
    [DetectorConfig(5, 5), DetectorConfig(1.5, 4), DetectorConfig(2, 1)],
    ids=str,
)
@settings(max_examples=2, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(nullable_numbers, min_size=9, max_size=30),
        min_size=10,
        max_size=10,
        unique_by=tuple,
    )
)
def test_all_detector_variants_match_reference(spark, detector, all_values):
    series = {f"series {i}": values for i, values in enumerate(all_values)}
    points_df = make_points_df(spark, series)
    columns = ["metric", "ts", "up", "down"]

    def build_expected_rows(ahead: int) -> list[tuple]:
        return [
            (
                name,
                START + QUARTER_HOUR * n * n,
                *reference_band(values, n, detector, ahead),
            )
            for name, values in series.items()
            for n in range(len(values))
        ]

    with_settings_df = points_df.withColumns(
        {name: F.lit(value) for name, value in vars(detector).items()}
    )
    lags = (
        F.expr(f"lag(value, {i + 1}) OVER (PARTITION BY metric ORDER BY ts)")
        for i in range(detector.memory)
    )
    for trailing_df in (
        bands.replay(points_df, detector=detector),
        bands.replay_with_settings(
            with_settings_df, ["metric"], {detector.window_rows, 7}
        ),
        bands.evaluate_against_history(
            points_df.withColumn("earlier", F.array(*lags)), detector
        ),
    ):
        assert_same_rows(trailing_df.select(columns), build_expected_rows(ahead=0))
    centred_df = bands.iqr_bands(points_df, detector=detector)
    assert_same_rows(
        centred_df.select(columns),
        build_expected_rows(ahead=(detector.window_rows - 1) // 2),
    )
