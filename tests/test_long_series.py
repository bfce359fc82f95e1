"""Tests that splitting a long series into blocks gives the same results as processing it whole."""

import math
import re
import statistics
from functools import partial
from itertools import groupby

import pytest

from feedgauge.operators import gauges, monitoring
from feedgauge.operators.baselines import compute_trimmed_baseline
from feedgauge.operators.level_shifts import detect_level_shifts
from feedgauge.operators.long_series import (
    MAX_SERIES_ROWS,
    may_exceed,
    with_position_and_length,
    split_by_length,
)
from feedgauge.operators.series import NODE_METRIC_KEYS, deduplicate_readings
from feedgauge.operators.skew import MAX_HOT_KEYS
from feedgauge.operators.smoothing import compute_ewma_verdicts
from feedgauge.sources.schemas import CATALOG, READINGS
from feedgauge.sources.tables import Warehouse
from tests.tables import (
    QUARTER_HOUR,
    assert_same_rows,
    at,
    make_df,
    collect_sorted_rows,
    get_sample_dir,
)


@pytest.fixture(scope="module")
def data(spark, awkward_folder):
    return Warehouse(spark, awkward_folder)


def make_series_df(spark, *values_per_node):
    rows = [
        {
            "node_id": node,
            "metric": "load",
            "ts": at("2025-01-01") + QUARTER_HOUR * n,
            "value": value,
        }
        for node, values in enumerate(values_per_node)
        for n, value in enumerate(values)
    ]
    return deduplicate_readings(make_df(spark, READINGS, rows))


def test_split_by_length_separates_only_long_series(spark):
    points = make_series_df(spark, range(50), [0], range(7))
    assert split_by_length(points, NODE_METRIC_KEYS, 50) == (points, None)
    short_series, long_series = split_by_length(points, NODE_METRIC_KEYS, 49)
    assert_same_rows(short_series, points.where("node_id > 0"))
    assert_same_rows(long_series, points.where("node_id = 0"))
    assert split_by_length(points, [*NODE_METRIC_KEYS, "value"], 49)[1] is None


def test_may_exceed_matches_long_series_or_all_rows_above_hot_key_limit(spark):
    few_series = make_series_df(spark, range(3), range(2), [0])
    assert_same_rows(
        few_series.where(may_exceed(few_series, NODE_METRIC_KEYS, 2)),
        few_series.where("node_id = 0"),
    )
    many_series = make_series_df(spark, [0], *[range(3)] * (MAX_HOT_KEYS + 1))
    assert many_series.where(~may_exceed(many_series, NODE_METRIC_KEYS, 2)).isEmpty()


@pytest.mark.parametrize("max_rows", [1, 4, MAX_SERIES_ROWS])
def test_duplicate_and_invalid_readings_resolve_identically_in_short_and_long_series(
    spark, max_rows
):
    first, second, third = (at("2025-01-01") + QUARTER_HOUR * n for n in range(3))
    early, late = at("2025-01-02"), at("2025-01-03")
    rows = [
        *[(1, "load", first, 1.0, late)] * 2,
        (1, "load", first, 2.0, early),
        (1, "load", first, 3.0, None),
        (1, "load", second, math.nan, late),
        (1, "load", second, 4.0, early),
        (1, "load", third, None, late),
        (1, "load", third, 5.0, early),
        (1, "load", None, 6.0, early),
        (2, "load", first, 7.0, None),
        (2, "load", second, -math.inf, early),
        (None, None, None, 8.0, late),
        (None, None, None, 9.0, early),
    ]
    readings = make_df(
        spark, READINGS, (dict(zip(READINGS.schema.names, row)) for row in rows)
    )
    assert_same_rows(
        monitoring.node_verdicts(readings, max_rows=max_rows).select(
            *NODE_METRIC_KEYS, "ts", "value"
        ),
        [
            (1, "load", first, 1.0),
            (1, "load", second, None),
            (1, "load", third, None),
            (1, "load", None, 6.0),
            (2, "load", first, None),
            (2, "load", second, None),
            (None, None, None, 8.0),
        ],
    )


def test_empty_readings_produce_no_verdicts(spark):
    assert monitoring.node_verdicts(make_df(spark, READINGS, [])).isEmpty()


def test_positions_are_contiguous_across_range_partitions(spark):
    points = make_series_df(spark, range(50), [0], range(7))
    assert_same_rows(
        with_position_and_length(points, NODE_METRIC_KEYS, ["ts"], 6).select(
            "node_id", "value", "position", "length"
        ),
        [
            (node, float(n), n, length)
            for node, length in enumerate((50, 1, 7))
            for n in range(length)
        ],
    )


@pytest.mark.parametrize(
    "operator", [monitoring.node_bands, monitoring.node_verdicts, gauges.stuck_gauges]
)
def test_blocks_shorter_than_window_match_unsplit_result(data, operator):
    assert_same_rows(operator(data.readings, max_rows=6), operator(data.readings))


def test_blocks_preserve_per_metric_settings(data):
    compute_verdicts = partial(
        monitoring.configured_verdicts, data.readings, data.catalog
    )
    assert_same_rows(compute_verdicts(max_rows=25), compute_verdicts())


def test_unused_catalog_entry_does_not_change_window_frames(spark, data):
    def get_window_frames(catalog) -> list[str]:
        plan = (
            monitoring.configured_verdicts(data.readings, catalog)
            ._jdf.queryExecution()
            .optimizedPlan()
            .toString()
        )
        return re.findall(r"RowFrame, -\d+", plan)

    unused_entry = make_df(spark, CATALOG, [{"metric": "unused", "window_rows": 672}])
    assert (
        get_window_frames(data.catalog.union(unused_entry))
        == get_window_frames(data.catalog)
        != []
    )


@pytest.mark.parametrize("max_rows", [70, 300, MAX_SERIES_ROWS])
def test_ewma_exactly_matches_sequential_recurrence_for_any_block_size(spark, max_rows):
    noisy = [
        None if n % 50 == 7 else 1e30 if n == 590 else n * n % 13 for n in range(2000)
    ]
    # Floating-point rounding stalls the mean just below the constant, so the first point's effect never fully decays.
    stalled = [1.0, *[1e12] * 8000, 1e12 + 0.0005, 1e12]
    expected = []
    for node, values in enumerate([noisy, stalled, [1]]):
        non_null_values = [value for value in values if value is not None]
        mean, variance = non_null_values[0], 0.0
        for count, value in enumerate(non_null_values):
            residual = value - mean
            stddev = math.sqrt(variance)
            is_alert = count >= 5 and abs(residual) > 5 * stddev + 1e-9
            expected.append(
                (node, mean, stddev, is_alert) if count else (node, None, None, False)
            )
            mean = mean + 0.2 * residual
            variance = 0.8 * (variance + 0.2 * residual * residual)
    verdicts = compute_ewma_verdicts(
        make_series_df(spark, noisy, stalled, [1]), NODE_METRIC_KEYS, max_rows=max_rows
    )
    assert (
        verdicts.orderBy("node_id", "ts")
        .select("node_id", "expected", "spread", "is_alert")
        .collect()
        == expected
    )


def test_distributed_trimmed_baseline_matches_single_task(spark, data):
    heavy_tailed = make_series_df(spark, [1.5**n for n in range(30)], [3] * 40)
    points = (
        deduplicate_readings(data.readings).where("node_id <> 0").union(heavy_tailed)
    )
    single_task_result = compute_trimmed_baseline(points, NODE_METRIC_KEYS)
    assert max(row.rounds for row in single_task_result.collect()) > 2
    assert_same_rows(
        compute_trimmed_baseline(points, NODE_METRIC_KEYS, max_rows=25),
        single_task_result,
    )


def test_distributed_level_shift_detection_matches_single_task(spark, data):
    tied_and_flat = make_series_df(spark, [0] * 20 + [9] * 20 + [18] * 20, [0.1] * 40)
    points = (
        deduplicate_readings(data.readings).where("node_id <> 0").union(tied_and_flat)
    )
    assert_same_rows(
        detect_level_shifts(points, NODE_METRIC_KEYS, max_rows=25),
        detect_level_shifts(points, NODE_METRIC_KEYS),
    )


@pytest.mark.parametrize("max_rows", [15, MAX_SERIES_ROWS])
def test_level_shift_is_detected_at_any_magnitude(spark, max_rows):
    scales = [1e-300, 1e-170, 1, 1e160, 8e307]
    points = make_series_df(
        spark, *([scale] * 20 + [2 * scale] * 20 for scale in scales)
    )
    segments = detect_level_shifts(points, NODE_METRIC_KEYS, max_rows=max_rows).orderBy(
        "node_id", "first_ts"
    )
    assert segments.select("points", "mean_value").collect() == [
        (20, n * scale) for scale in scales for n in (1, 2)
    ]


def brute_force_segments(points: list[tuple]) -> list[tuple]:
    def cost(values: list[float]) -> float:
        mean = statistics.fmean(values)
        return sum((value - mean) ** 2 for value in values)

    values = [value for _, value in points]
    splits = range(8, len(values) - 7) if len(set(values)) > 1 else []
    gains = {
        split: 1 - (cost(values[:split]) + cost(values[split:])) / cost(values)
        for split in splits
    }
    best_split = min(
        (split for split in splits if gains[split] >= max(gains.values()) - 1e-9),
        default=None,
    )
    if best_split is None or gains[best_split] <= 0.25 + 1e-9:
        return [(points[0][0], points[-1][0], len(points), statistics.fmean(values))]
    return brute_force_segments(points[:best_split]) + brute_force_segments(
        points[best_split:]
    )


@pytest.mark.parametrize("source", ["sample", "awkward", "edges"])
def test_level_shifts_match_brute_force_search(spark, data, source):
    if source == "edges":
        at_gain_threshold = [0] * 8 + [1] * 8 + [0] * 8
        points = make_series_df(
            spark,
            at_gain_threshold,
            [0] * 8 + [1] * 7,
            [1e9] * 8 + [1e9 + 1] * 8,
            [0.1] * 30,
            [None],
        )
    else:
        points = deduplicate_readings(
            (
                data
                if source == "awkward"
                else Warehouse(spark, get_sample_dir("sf0.01"))
            ).readings
        )
    expected = [
        (*key, *segment)
        for key, rows in groupby(
            collect_sorted_rows(points.dropna()), key=lambda row: row[:2]
        )
        for segment in brute_force_segments([row[2:] for row in rows])
    ]
    assert_same_rows(detect_level_shifts(points, NODE_METRIC_KEYS), expected)
