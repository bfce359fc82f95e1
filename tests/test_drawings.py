"""Tests that parse rendered SVG charts and compare their paths with the input points."""

import math
import re
from collections import defaultdict
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from feedgauge.operators.drawings import PLOT_HEIGHT, PLOT_WIDTH, draw
from feedgauge.plans import nodes, nodes_sql
from tests.tables import QUARTER_HOUR, at, run_sql, get_sample_dir

START = at("2025-03-09 02:00")
POINTS_SCHEMA = "chart long, panel string, series string, x timestamp_ntz, y double"


def make_series_rows(
    chart: int | None, panel: str, series: str, *values: float | None
) -> list[tuple]:
    return [
        (chart, panel, series, START + QUARTER_HOUR * n, value)
        for n, value in enumerate(values)
    ]


def parse_svg_panels(svg: str) -> list[tuple[list[str], dict[str, str]]]:
    """Return each panel's text labels and a mapping from series name to SVG path data."""
    return [
        (
            [label.text for label in panel.findall("{*}text")],
            {
                path[0].text: path.get("d")
                for path in panel.findall("{*}path")
                if len(path)
            },
        )
        for panel in ElementTree.fromstring(svg).findall("{*}g")
    ]


def parse_path_pixels(path: str) -> dict[int, list[int]]:
    """Map each x pixel coordinate in an SVG path to its y coordinates."""
    return {
        int(x): [int(y) for y in ys.split("V")]
        for x, ys in re.findall(r"[ML](\d+) ([\dV]+)", path)
    }


def test_series_share_panel_scale_and_break_at_missing_values(spark):
    rows = [
        *make_series_rows(
            1, "load <5m> & more", "metric", 0.0, 10.0, None, 5.0, math.nan, 20.0, 15.0
        ),
        *make_series_rows(
            1, "load <5m> & more", "up", None, None, None, None, None, 40.0, 40.0
        ),
        *make_series_rows(1, "zeros", "All zeros", 0.0, 0.0),
    ]
    (chart,) = draw(spark.createDataFrame(rows, POINTS_SCHEMA), ["chart"]).collect()
    (labels, paths), (flat_labels, flat_paths) = parse_svg_panels(chart.svg)
    assert labels == [
        "load <5m> & more",
        "40",
        "0",
        "2025-03-09 02:00",
        "2025-03-09 03:30",
        "dashed: normal range",
    ]
    assert paths == {
        "metric": "M0 120h0L100 90M300 105h0M500 60h0L600 75",
        "up": "M500 0h0L600 0",
    }
    assert (flat_labels[0], flat_paths) == (
        "All zeros",
        {"All zeros": "M0 60h0L600 60"},
    )


def test_renders_charts_with_null_keys_and_missing_or_extreme_values(spark):
    rows = [
        *make_series_rows(None, "p", "s", 7.0),
        *make_series_rows(2, "p", "s", None, math.inf),
        *make_series_rows(3, "p", "s", -1e308, 1e308),
    ]
    charts = draw(spark.createDataFrame(rows, POINTS_SCHEMA), ["chart"]).collect()
    paths = {row.chart: parse_svg_panels(row.svg)[0][1]["s"] for row in charts}
    assert paths == {None: "M300 60h0", 2: "", 3: "M0 120h0L600 0"}


def test_downsampling_keeps_first_min_max_and_last_per_pixel_column(spark):
    num_points, max_value = 50_022, 997
    values = [n * n % (max_value + 1) for n in range(num_points - 1)] + [max_value]
    points_df = spark.range(num_points).select(
        F.lit(1).alias("chart"),
        F.lit("p").alias("panel"),
        F.lit("s").alias("series"),
        F.expr("TIMESTAMP_NTZ '2025-01-01' + id * INTERVAL 1 SECOND").alias("x"),
        F.expr(
            f"double(if(id = {num_points - 1}, {max_value}, id * id % {max_value + 1}))"
        ).alias("y"),
    )
    pixel_columns = defaultdict(list)
    for n, value in enumerate(values):
        pixel_columns[round(n / (num_points - 1) * PLOT_WIDTH)].append(
            round((max_value - value) / max_value * PLOT_HEIGHT)
        )

    ((_, paths),) = parse_svg_panels(draw(points_df, ["chart"]).first().svg)
    assert parse_path_pixels(paths["s"]) == {
        x: [ys[0], min(ys), max(ys), ys[-1]] for x, ys in pixel_columns.items()
    }


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_renders_chart_for_each_alerting_gauge(spark, awkward_folder, source):
    folder = get_sample_dir("sf0.01") if source == "sample" else awkward_folder
    panels = [
        {
            "node_id": chart.node_id,
            "metric": chart.metric,
            "title": labels[0],
            "lines": sorted(paths),
        }
        for chart in sorted(nodes.series_alert_drawings(spark, folder).collect())
        for labels, paths in parse_svg_panels(chart.svg)
    ]
    alerts_query = f"""
        SELECT node_id, metric, metric AS title, ['down', 'metric', 'up'] AS lines
        FROM ({nodes_sql.LATEST_VERDICTS}) WHERE is_alert ORDER BY ALL"""
    assert panels == run_sql(folder, alerts_query).to_pylist()
    assert panels
