"""Tests for persistent node faults and the exact quantiles used in fleet outlier detection."""

import math

import numpy as np
import pandas as pd
import pytest

from feedgauge.operators import gauges, monitoring
from feedgauge.operators.distributions import compute_exact_quantiles
from feedgauge.sources.schemas import READINGS
from tests.tables import QUARTER_HOUR, assert_same_rows, at, make_df
from tests.test_plan_shapes import measure_shuffle_sizes

START = at("2025-01-01")


def make_readings_df(spark, *values_by_node):
    rows = [
        {
            "node_id": node,
            "metric": "load",
            "ts": START + QUARTER_HOUR * n,
            "value": value,
        }
        for node, values in enumerate(values_by_node)
        for n, value in enumerate(values)
    ]
    return make_df(spark, READINGS, rows)


@pytest.mark.parametrize("partitions", [1, 37])
def test_quantiles_are_exact_across_group_sizes_and_distributions(spark, partitions):
    rng = np.random.default_rng(partitions)
    groups = {
        None: rng.lognormal(size=100_001),
        "ties": rng.integers(0, 3, 30_000).astype(float),
        "two halves": np.repeat([0.0, 1e9], 10_000),
        "ascending": np.arange(40_002.0),
        **{
            f"{size} rows": rng.normal(size=size)
            for size in (1, 2, 5, 400, 1263, 1264, 1265, 1790, 1800, 1810, 2500)
        },
    }
    pdf = pd.concat(
        pd.DataFrame({"key": key, "value": values}) for key, values in groups.items()
    )
    df = spark.createDataFrame(pdf, "key string, value double").repartition(partitions)
    df = df.union(
        spark.createDataFrame([("ties", None), ("only null", None)], df.schema)
    )

    probabilities = {
        "least": 0.0,
        "q25": 0.25,
        "median": 0.5,
        "q999": 0.999,
        "greatest": 1.0,
    }
    expected = [
        (key, len(values), *np.quantile(values, [*probabilities.values()]).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(
        compute_exact_quantiles(df, ["key"], "value", probabilities), expected
    )


def test_fleet_outliers_flag_faulty_node_and_ignore_fleet_wide_spike(spark):
    healthy_series = [[10 + node] * 7 + [110 + node] for node in range(8)]
    readings_df = make_readings_df(
        spark, *healthy_series, [60] * 7 + [math.nan], [None] * 8 + [1e6]
    )
    expected = [(8, START + QUARTER_HOUR * n, 9, 36.0, -8.0) for n in range(7)]
    assert_same_rows(
        gauges.find_fleet_outliers(readings_df).select(
            "node_id", "ts", "nodes", "up", "down"
        ),
        expected,
    )
    assert {
        row.node_id
        for row in monitoring.node_verdicts(readings_df).where("is_alert").collect()
    } == set(range(8))


def test_stuck_run_ends_only_when_value_changes(spark):
    stuck = [1, *[5] * 8, 2, *[5] * 9]
    idle = [0] * 40
    too_short = [3] * 7
    readings_df = make_readings_df(
        spark,
        stuck,
        idle,
        too_short,
        [*[4] * 5, None, *[4] * 5],
        [math.inf] * 9,
        [6] * 49,
    )
    skip_every_seventh = f"node_id <> 5 OR timestampdiff(MINUTE, TIMESTAMP_NTZ '{START}', ts) % (7 * 15) > 0"
    runs = [
        (0, 5.0, 1, 8, 8),
        (0, 5.0, 10, 18, 9),
        (1, 0.0, 0, 39, 40),
        (3, 4.0, 0, 10, 10),
        (5, 6.0, 1, 48, 42),
    ]
    assert_same_rows(
        gauges.stuck_gauges(readings_df.where(skip_every_seventh)).drop("metric"),
        [
            (
                node,
                value,
                START + QUARTER_HOUR * first,
                START + QUARTER_HOUR * last,
                length,
                value == 0,
            )
            for node, value, first, last, length in runs
        ],
    )


@pytest.mark.parametrize("first_length", [100, 60_000])
def test_stuck_gauge_shuffle_partitions_scale_with_input_size(
    spark, configure, first_length
):
    configure("spark.sql.shuffle.partitions", 1)
    readings_df = spark.range(320_000).selectExpr(
        f"if(id < {first_length}, 0, id div 100) AS node_id",
        "'load' AS metric",
        f"TIMESTAMP_NTZ '{START}' + if(id < {first_length}, id, id % 100) * INTERVAL 15 MINUTE AS ts",
        "double(if(id % 160000 < 10, 0.5, id)) AS value",
    )
    runs_df = gauges.stuck_gauges(readings_df.withColumn("received_at", readings_df.ts))
    assert max(map(len, measure_shuffle_sizes(runs_df))) == 3
    assert_same_rows(
        runs_df,
        [
            (node, "load", 0.5, START, START + QUARTER_HOUR * 9, 10, False)
            for node in (0, 1600)
        ],
    )
