"""Render HTML bodies for the two daily digests and for alerts. Each template can be overridden."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.addressing import DEFAULT_CHANNEL, format_bucket_period
from feedgauge.functions.text import (
    escape_html,
    format_decimal,
    format_timestamp_minutes,
    render_template,
    format_signed_percent,
)
from feedgauge.operators.audience import APP_METRICS
from feedgauge.operators.kpis import FEED_METRICS
from feedgauge.operators.skew import broadcast_if_small

FEED_TEMPLATE = """\
Feed report for <b>{day}</b>

Active users: <b>{dau}</b> ({dau_change})
Likes: <b>{likes}</b> ({likes_change})
Views: <b>{views}</b> ({views_change})
Click-through rate: <b>{ctr}</b> ({ctr_change})"""

APP_TEMPLATE = """\
App report for <b>{day}</b>

Users of both feed and messenger: <b>{shared}</b>
Users of the feed only: <b>{feed_only}</b>
Feed users per messenger user: <b>{user_ratio}</b>
Feed events per message: <b>{event_ratio}</b>
Events per feed user: <b>{feed_per_user}</b>
Messages per sender: <b>{messages_per_user}</b>"""

ALERT_TEMPLATE = """\
<b>{name}</b>{scope} at {time}
Value: <b>{value}</b>
Change from the previous value: <b>{change}</b>{link}"""


def render_feed_digest(changes: DataFrame, template: str = FEED_TEMPLATE) -> DataFrame:
    """Return ``day``, the four feed metrics and the rendered ``body`` from the output of ``compute_day_over_day``."""
    status = F.col("status")
    label = (
        F.when(status == "flat", "no notable change")
        .when(status.isNull(), "no comparison")
        .otherwise(F.format_string("%s %.2f%%", status, "pct"))
    )

    def pivot_metric(metric: str, column: Column) -> Column:
        return F.max(F.when(F.col("metric") == metric, column))

    daily_metrics = changes.groupBy("day").agg(
        *(
            pivot_metric(metric, F.col("value")).alias(metric)
            for metric in FEED_METRICS
        ),
        *(
            pivot_metric(metric, label).alias(f"{metric}_change")
            for metric in FEED_METRICS
        ),
    )
    fields = {
        name: format_decimal(F.col(name)) if name in FEED_METRICS else F.col(name)
        for name in daily_metrics.columns
    }
    return daily_metrics.select(
        "day", *FEED_METRICS, render_template(template, **fields).alias("body")
    )


def render_app_digest(
    app_metrics: DataFrame, template: str = APP_TEMPLATE
) -> DataFrame:
    """Add the rendered ``body`` to each row of daily app metrics."""
    fields = {name: format_decimal(F.col(name)) for name in APP_METRICS}
    return app_metrics.withColumn(
        "body", render_template(template, day=F.col("day"), **fields)
    )


def render_alert_messages(
    detection_results: DataFrame,
    catalog: DataFrame | None = None,
    scope_cols: Sequence[str] = (),
    template: str = ALERT_TEMPLATE,
) -> DataFrame:
    """Filter to alerts and add ``display_name, channel, dashboard_url, period`` and ``body``.

    A metric missing from the catalog still alerts, using its raw name, the default channel and no
    dashboard link. ``scope_cols`` lists the columns, such as ``node_id``, that identify where the alert occurred.
    """
    alerts = detection_results.where("is_alert")
    catalog_cols = ("display_name", "channel", "dashboard_url")
    if catalog is None:
        alerts = alerts.withColumns(
            {name: F.lit(None).cast("string") for name in catalog_cols}
        )
    else:
        alerts = alerts.join(
            broadcast_if_small(catalog).select("metric", *catalog_cols),
            "metric",
            "left",
        )
    alerts = alerts.withColumns(
        {
            "display_name": F.coalesce("display_name", "metric"),
            "channel": F.coalesce("channel", F.lit(DEFAULT_CHANNEL)),
            "period": format_bucket_period(F.col("ts")),
        }
    )

    url = escape_html(F.col("dashboard_url"))
    link = F.when(
        url.isNotNull(),
        render_template('\n<a href="{url}">Open the dashboard</a>', url=url),
    )
    scope_labels = (
        render_template(", {name} {value}", name=F.lit(name), value=F.col(name))
        for name in scope_cols
    )
    body = render_template(
        template,
        name=escape_html(F.col("display_name")),
        scope=escape_html(F.concat_ws("", *scope_labels)),
        time=format_timestamp_minutes(F.col("ts")),
        value=format_decimal(F.col("shown_value")),
        change=format_signed_percent(F.col("pct")),
        link=link.otherwise(""),
    )
    return alerts.withColumn("body", body)
