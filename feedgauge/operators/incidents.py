"""Convert manually labelled incidents to bucket labels and evaluate the detector against them."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.clock import (
    BUCKET,
    DAY,
    MICROSECOND,
    micros_between,
    get_slot_index,
    to_slot_index,
)
from feedgauge.operators import bands, intraday
from feedgauge.operators.periods import filter_time_range
from feedgauge.workspace import checkpoint_dataframe, materialize

FENCE_WIDTHS = (1.5, 3.0, 5.0)
WINDOW_SIZES = (5, 8, 12)


def normalize_incident_ends(incidents: DataFrame) -> DataFrame:
    """Set ``ended_at`` to null and flag ``end_assumed`` where the end is missing or not after the start."""
    end = F.when(F.col("ended_at") > F.col("started_at"), F.col("ended_at")).alias(
        "ended_at"
    )
    return incidents.select(
        "incident_id", "kind", "started_at", end, end.isNull().alias("end_assumed")
    )


def label_incident_slots(
    incidents: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return ``slot, in_incident`` for the buckets in a period that overlap a closed incident."""
    first_slot = F.greatest(to_slot_index("started_at"), F.lit(get_slot_index(start)))
    last_slot = F.least(
        to_slot_index(F.col("ended_at") - F.lit(MICROSECOND)),
        F.lit(get_slot_index(end) - 1),
    )
    closed = incidents.where(F.col("ended_at").isNotNull() & (first_slot <= last_slot))
    return closed.select(
        F.explode(F.sequence(first_slot, last_slot)).alias("slot"),
        F.lit(True).alias("in_incident"),
    ).distinct()


def compute_detection_delays(detections: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return each incident's alert count, first alerting metric and time to detection.

    An alert can only be raised after its bucket closes, so ``minutes_to_detect`` is measured to the bucket's end.
    It is null for undetected incidents. An incident that was never closed has ``end_assumed`` set and extends
    to the end of the log. Incidents are joined to alerts on day to avoid a range join.
    """
    incidents = normalize_incident_ends(incidents)
    ts = F.col("ts")
    alerts = materialize(
        detections.where("is_alert").select(
            to_slot_index(ts, DAY).alias("day"), ts, "metric"
        )
    )
    first_alert_day, last_alert_day = alerts.agg(F.min("day"), F.max("day")).first()
    start_day = F.greatest(to_slot_index("started_at", DAY), F.lit(first_alert_day))
    end_day = F.least(to_slot_index("ended_at", DAY), F.lit(last_alert_day or 0))
    detected_incidents = (
        incidents.where(start_day <= end_day)
        .withColumn("day", F.explode(F.sequence(start_day, end_day)))
        .join(alerts, "day")
        .where(
            (F.col("started_at") < ts + F.lit(BUCKET))
            & (F.col("end_assumed") | (ts < F.col("ended_at")))
        )
        .groupBy("incident_id")
        .agg(F.count("*").alias("alerts"), F.min(F.struct(ts, "metric")).alias("first"))
    )
    delay_micros = micros_between("started_at", F.col("first.ts") + F.lit(BUCKET))
    return incidents.join(detected_incidents, "incident_id", "left").select(
        "incident_id",
        "kind",
        "started_at",
        "end_assumed",
        F.zeroifnull("alerts").alias("alerts"),
        F.col("first.metric").alias("first_metric"),
        (delay_micros / (timedelta(minutes=1) / MICROSECOND)).alias(
            "minutes_to_detect"
        ),
    )


def backtest_detector(
    feed: DataFrame,
    messages: DataFrame,
    incidents: DataFrame,
    start: datetime,
    end: datetime,
    fence_widths: Sequence[float] = FENCE_WIDTHS,
    window_sizes: Sequence[int] = WINDOW_SIZES,
) -> DataFrame:
    """Grid-search fence widths and window sizes, scoring each pair by F1 against the labelled buckets.

    The logs are aggregated once, and only the small series are replicated per setting. ``chosen`` flags
    the best setting; ties are broken by the wider fence, then the shorter window.
    """
    setting_keys = ["fence_width", "window_rows"]
    param_grid = F.array(
        *(
            F.struct(
                F.lit(float(width)).alias("fence_width"),
                F.lit(window_size).alias("window_rows"),
            )
            for width, window_size in product(fence_widths, window_sizes)
        )
    )
    buckets = intraday.compute_bucket_metrics(
        filter_time_range(feed, start, end), filter_time_range(messages, start, end)
    )
    trials = intraday.unpivot_alert_metrics(buckets).select("*", F.inline(param_grid))
    predictions = (
        bands.replay_with_settings(trials, [*setting_keys, "metric"], window_sizes)
        .groupBy(*setting_keys, to_slot_index("ts").alias("slot"))
        .agg(F.bool_or("is_alert").alias("is_alert"))
        .join(label_incident_slots(incidents, start, end), "slot", "left")
    )
    all_settings = feed.sparkSession.range(1).select(F.inline(param_grid))
    counts = (
        predictions.unionByName(all_settings, allowMissingColumns=True)
        .groupBy(setting_keys)
        .agg(
            F.count_if("is_alert").alias("flagged"),
            F.count_if("in_incident").alias("marked"),
            F.count_if(F.col("is_alert") & F.col("in_incident")).alias("hits"),
        )
    )
    f1 = F.coalesce(
        F.try_divide(2 * F.col("hits"), F.col("flagged") + F.col("marked")), F.lit(0.0)
    )
    scored = checkpoint_dataframe(counts.withColumn("f1", f1))
    ranking_key = F.array("f1", "fence_width", -F.col("window_rows"))
    return scored.withColumn(
        "chosen", ranking_key == scored.agg(F.max(ranking_key)).scalar()
    )
