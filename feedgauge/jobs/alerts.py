"""Jobs that publish alerts from logs or node readings to the outbox, using each alert's bucket as its period."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.addressing import format_bucket_period
from feedgauge.operators import attempts, bands, charts, digests, intraday, monitoring
from feedgauge.operators.alert_attempts import AlertAttempts, get_first_alerts
from feedgauge.operators.bands import DEFAULT_DETECTOR, DetectorConfig
from feedgauge.operators.series import (
    METRIC_KEYS,
    NODE_METRIC_KEYS,
    get_latest_rows,
    with_deviation,
)
from feedgauge.sinks.outbox import Outbox
from feedgauge.sources.schemas import (
    CATALOG,
    FEED,
    JOB_RUNS,
    LONG,
    MESSAGES,
    READINGS,
    TIMESTAMP_NTZ,
    build_schema,
)
from feedgauge.sources.tables import Source, load_table
from feedgauge.workspace import checkpoint_dataframe

ALERT_KIND = "alert"
NODE_ALERT_KIND = "node_alert"

# Alert columns stored in the outbox.
ALERT_COLUMNS = ("period", "metric", "channel", "body", "ts", "value", "up", "down")
# Extra columns that backfilled chart points add to the base chart schema.
CHART_DETAILS = build_schema(alert_ts=TIMESTAMP_NTZ, run_id=LONG)


def compute_recent_bands(
    feed: DataFrame,
    messages: DataFrame,
    as_of: datetime,
    detector: DetectorConfig = DEFAULT_DETECTOR,
) -> DataFrame:
    """Compute the five metrics and their centred IQR bands since the start of yesterday (under 1,000 rows)."""
    metrics_df = intraday.unpivot_alert_metrics(
        intraday.compute_recent_bucket_metrics(feed, messages, as_of)
    )
    return checkpoint_dataframe(
        bands.with_alert_flag(
            bands.iqr_bands(with_deviation(metrics_df), METRIC_KEYS, detector)
        )
    )


def publish_alert_chart(outbox: Outbox, bands_df: DataFrame) -> str | None:
    """Publish the chart for the alerting metrics. Return its period, or ``None`` if there are no buckets."""
    latest_row = (
        bands_df.orderBy(F.desc("ts")).select(format_bucket_period(F.col("ts"))).first()
    )
    if latest_row is None:
        return None
    outbox.publish_chart(charts.build_alert_charts(bands_df), ALERT_KIND, latest_row[0])
    return latest_row[0]


def run_alerts(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    as_of: datetime,
    output: str,
    channel: str | None = None,
    catalog: Source | None = None,
    detector: DetectorConfig = DEFAULT_DETECTOR,
) -> DataFrame:
    """Evaluate the latest closed bucket, publish a message and chart per alert, and return the detection results.

    Without ``channel``, each alert is routed to its metric's channel in the catalog. A rerun overwrites the
    bucket's alerts, and retracts them if late-arriving rows show that there was no anomaly.
    """
    feed = load_table(spark, feed, FEED)
    messages = load_table(spark, messages, MESSAGES)
    bands_df = compute_recent_bands(feed, messages, as_of, detector)
    results_df = get_latest_rows(bands_df, METRIC_KEYS)

    outbox = Outbox(spark, output)
    if period := publish_alert_chart(outbox, bands_df):
        outbox.publish(
            _build_alert_messages(results_df, catalog).select(*ALERT_COLUMNS),
            ALERT_KIND,
            period,
            channel,
        )
    return results_df.select("metric", *bands.VERDICT_COLUMNS, "pct")


def backfill_alerts(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    job_runs: Source,
    output: str,
    channel: str | None = None,
    catalog: Source | None = None,
    detector: DetectorConfig = DEFAULT_DETECTOR,
    gapless: bool = False,
    with_charts: bool = False,
) -> DataFrame:
    """Replay the scheduler's recorded attempts, then publish and return the deduplicated alerts.

    Retries and attempts that saw a stale last bucket raise duplicate alerts; the first attempt's
    version is kept. The output depends only on the inputs, so an interrupted backfill is safe to rerun.

    ``gapless`` also evaluates empty buckets and messenger user counts, so a full outage triggers an alert.
    ``with_charts`` first publishes each alert's chart, using the data available to its attempt.
    """
    feed = load_table(spark, feed, FEED)
    messages = load_table(spark, messages, MESSAGES)
    attempts_df = attempts.get_job_attempts(
        load_table(spark, job_runs, JOB_RUNS), ALERT_KIND
    )
    history = AlertAttempts.over(feed, messages, attempts_df, detector, gapless)
    alerts_df = checkpoint_dataframe(get_first_alerts(history.verdicts()))
    outbox = Outbox(spark, output)

    if with_charts:
        chart_df = charts.build_band_lines(
            history.charts(alerts_df), CHART_DETAILS.names
        )
        outbox.publish_charts(
            chart_df.withColumn("period", format_bucket_period(F.col("alert_ts"))),
            ALERT_KIND,
        )
    outbox.publish_periods(
        _build_alert_messages(alerts_df, catalog).select(
            *ALERT_COLUMNS, "run_id", "raised"
        ),
        ALERT_KIND,
        channel,
    )
    return alerts_df.select("metric", "ts", "value", "up", "down", "run_id", "raised")


def run_node_alerts(
    spark: SparkSession,
    readings: Source,
    output: str,
    catalog: Source | None = None,
    detector: DetectorConfig = DEFAULT_DETECTOR,
) -> DataFrame:
    """Publish a labelled, routed message for every alert in the node readings, and return the messages."""
    results_df = monitoring.node_verdicts(
        load_table(spark, readings, READINGS), detector
    )
    alerts_df = checkpoint_dataframe(
        _build_alert_messages(results_df, catalog, scope=["node_id"])
    )
    Outbox(spark, output).publish_periods(
        alerts_df.select(*ALERT_COLUMNS, "node_id"), NODE_ALERT_KIND, large=True
    )
    return alerts_df


def run_latest_node_alerts(
    spark: SparkSession,
    readings: Source,
    as_of: datetime,
    output: str,
    catalog: Source | None = None,
    detector: DetectorConfig = DEFAULT_DETECTOR,
) -> DataFrame:
    """Evaluate only the latest closed point of each series, publish new alerts, and return all detected alerts.

    A series that has stopped reporting raises the same alert on every run, but it is published only once.
    """
    results_df = monitoring.latest_node_verdicts(
        load_table(spark, readings, READINGS), as_of, detector
    )
    alerts_df = checkpoint_dataframe(
        _build_alert_messages(results_df, catalog, scope=["node_id"])
    )
    output_df = alerts_df.select(*ALERT_COLUMNS, "node_id")
    Outbox(spark, output).publish_unseen(
        output_df, NODE_ALERT_KIND, [*NODE_METRIC_KEYS, "ts"]
    )
    return alerts_df


def _build_alert_messages(
    results_df: DataFrame, catalog: Source | None, scope: Sequence[str] = ()
) -> DataFrame:
    catalog_df = (
        None
        if catalog is None
        else load_table(results_df.sparkSession, catalog, CATALOG)
    )
    return digests.render_alert_messages(results_df, catalog_df, scope)
