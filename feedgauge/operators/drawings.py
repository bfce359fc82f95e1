"""Render chart points as SVG line charts, with any number of charts in a single query.

Each line is first downsampled to the first, min, max and last value per pixel column, which renders the same
image (M4 aggregation; Jugel et al., 2014). The data collected per line is therefore bounded by the plot width,
regardless of the number of points.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.clock import micros_between
from feedgauge.functions.numbers import finite_or_null
from feedgauge.functions.text import (
    escape_html,
    format_decimal,
    format_timestamp_minutes,
    render_template,
)
from feedgauge.operators.skew import join_lookups
from feedgauge.workspace import materialize

PLOT_WIDTH, PLOT_HEIGHT = 600, 120
_LEFT_MARGIN = 110
_RIGHT_MARGIN = 20
_TOP_MARGIN = 38
_BOTTOM_MARGIN = 32
_PANEL_WIDTH = _LEFT_MARGIN + PLOT_WIDTH + _RIGHT_MARGIN
_PANEL_HEIGHT = _TOP_MARGIN + PLOT_HEIGHT + _BOTTOM_MARGIN

# Band lines are muted so the value line stands out, and dashed so they don't differ by colour alone.
_BAND_LINES = ("up", "down")
_BAND_STYLE = 'stroke="#767676" stroke-dasharray="4 4"'
_VALUE_STYLE = 'stroke="#2a6fc9" stroke-width="2"'

_LINE_TEMPLATE = '<path d="{path}" fill="none" {style}><title>{name}</title></path>'
_PANEL_TEMPLATE = f"""\
<g transform="translate({_LEFT_MARGIN} {{top}})">
<text y="-16" font-weight="bold">{{title}}</text>
<path d="M0 0H{PLOT_WIDTH}M0 {PLOT_HEIGHT}H{PLOT_WIDTH}" stroke="#dddddd"/>
<text x="-8" y="4" text-anchor="end">{{high}}</text>
<text x="-8" y="{PLOT_HEIGHT + 4}" text-anchor="end">{{low}}</text>
<text y="{PLOT_HEIGHT + 20}">{{first}}</text>
<text x="{PLOT_WIDTH}" y="{PLOT_HEIGHT + 20}" text-anchor="end">{{last}}</text>
<text x="{PLOT_WIDTH}" y="-16" text-anchor="end">{{legend}}</text>
{{lines}}
</g>"""
_CHART_TEMPLATE = f"""\
<svg xmlns="http://www.w3.org/2000/svg" width="{_PANEL_WIDTH}" height="{{height}}" \
font-family="sans-serif" font-size="12" fill="#333333" stroke-linecap="round" stroke-linejoin="round">
<rect width="100%" height="100%" fill="white"/>
{{panels}}
</svg>"""


def draw(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Render one chart per key from ``panel, series, x, y`` points, returning ``keys, svg``.

    Panels are stacked in name order, each with its own scales. Missing values leave a gap in the line.
    """
    plot_key = F.struct(F.struct(*keys).alias("chart"), "panel").alias("plot")
    points = materialize(
        points.select(
            plot_key, "series", "x", finite_or_null(F.col("y")).alias("y")
        ).dropna(subset="x")
    )
    scales = points.groupBy("plot").agg(
        F.min("x").alias("first"),
        F.max("x").alias("last"),
        F.min("y").alias("low"),
        F.max("y").alias("high"),
    )
    pixel_columns = _downsample_to_pixels(
        join_lookups(points, (materialize(scales), ["plot"])), scales.columns
    ).repartition("plot")
    panels = _render_panels(
        _render_lines(pixel_columns, scales.columns), scales.columns
    )
    svg = render_template(
        _CHART_TEMPLATE,
        height=F.count("*") * _PANEL_HEIGHT,
        panels=_concat_ordered("svg", "place", "\n"),
    )
    return panels.groupBy("chart").agg(svg.alias("svg")).select("chart.*", "svg")


def render_empty_chart() -> Column:
    """Return the placeholder SVG for a chart with no points."""
    return F.lit(
        _CHART_TEMPLATE.format(
            height=_TOP_MARGIN, panels=f'<text x="{_LEFT_MARGIN}" y="24">No data</text>'
        )
    )


def _downsample_to_pixels(points: DataFrame, plot_cols: Sequence[str]) -> DataFrame:
    """Return the pixel ``rows`` of the first, top, bottom and last point for each line and pixel ``column``."""
    x_fraction = F.try_divide(
        micros_between("first", "x"), micros_between("first", "last")
    )
    # Halve before subtracting so the difference between two doubles cannot overflow.
    y_fraction = F.try_divide(
        F.col("high") / 2 - F.col("y") / 2, F.col("high") / 2 - F.col("low") / 2
    )
    pixels = points.withColumns(
        {
            "column": _scale_to_pixel(x_fraction, PLOT_WIDTH),
            "row": F.when(
                F.col("y").isNotNull(), _scale_to_pixel(y_fraction, PLOT_HEIGHT)
            ),
        }
    )
    pixel_rows = F.array(
        F.min_by("row", "x"), F.min("row"), F.max("row"), F.max_by("row", "x")
    )
    return pixels.groupBy(*plot_cols, "series", "column").agg(pixel_rows.alias("rows"))


def _render_lines(pixel_columns: DataFrame, plot_cols: Sequence[str]) -> DataFrame:
    """Render each line as an SVG path, returning ``plot_cols, series, svg``."""
    first_y, min_y, max_y, last_y = (F.get("rows", index) for index in range(4))
    window = Window.partitionBy("plot", "series").orderBy("column")
    is_connected = first_y.isNotNull() & F.lag(last_y).over(window).isNotNull()
    pixel_rows = F.when(min_y == max_y, F.array(min_y)).otherwise(
        F.array_compact("rows")
    )
    segment = F.concat(
        F.when(is_connected, "L").otherwise("M"),
        "column",
        F.lit(" "),
        F.array_join(pixel_rows, "V"),
    )
    # A zero-length segment renders as a dot, so an isolated value between two gaps stays visible.
    visible_segment = F.when(is_connected, segment).when(
        min_y.isNotNull(), F.concat(segment, F.lit("h0"))
    )

    line = render_template(
        _LINE_TEMPLATE,
        path=_concat_ordered("stroke", "column", ""),
        style=F.when(_is_band_line(), _BAND_STYLE).otherwise(_VALUE_STYLE),
        name=escape_html(F.col("series")),
    )
    return (
        pixel_columns.withColumn("stroke", visible_segment)
        .groupBy(*plot_cols, "series")
        .agg(line.alias("svg"))
    )


def _render_panels(lines: DataFrame, plot_cols: Sequence[str]) -> DataFrame:
    """Render each panel with its labels and lines, returning ``chart, place, svg``.

    A panel with a single line uses the series name as its title.
    """
    panels = (
        lines.groupBy(*plot_cols)
        .agg(
            _concat_ordered("svg", "series", "\n").alias("lines"),
            F.when(F.count("*") == 1, F.max("series"))
            .otherwise(F.col("plot.panel"))
            .alias("title"),
            F.when(F.bool_or(_is_band_line()), "dashed: normal range")
            .otherwise("")
            .alias("legend"),
        )
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("plot.chart").orderBy("plot.panel")),
        )
    )
    svg = render_template(
        _PANEL_TEMPLATE,
        top=(F.col("place") - 1) * _PANEL_HEIGHT + _TOP_MARGIN,
        title=escape_html(F.col("title")),
        legend=F.col("legend"),
        lines=F.col("lines"),
        **{name: format_decimal(F.col(name)) for name in ("low", "high")},
        **{name: format_timestamp_minutes(F.col(name)) for name in ("first", "last")},
    )
    return panels.select("plot.chart", "place", svg.alias("svg"))


def _is_band_line() -> Column:
    return F.col("series").isin(*_BAND_LINES)


def _scale_to_pixel(fraction: Column, axis_length: int) -> Column:
    """Convert a fraction of an axis to a pixel coordinate, using the midpoint if the axis range is zero."""
    return F.rint(F.coalesce(fraction, F.lit(0.5)) * axis_length).cast("int")


def _concat_ordered(text_col: str, order_col: str, separator: str) -> Column:
    """Return an aggregate that concatenates non-null ``text_col`` values, sorted by ``order_col``."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, text_col)))[text_col], separator
    )
