"""Estimate each labelled incident's impact by comparing it with the same time span on control days."""

from datetime import datetime
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.clock import (
    BUCKET,
    BUCKETS_PER_DAY,
    DAY,
    HOUR,
    MICROSECOND,
    micros_between,
    integer_divide,
    get_slot_index,
    to_slot_index,
    slot_start,
    truncate_to_slot,
)
from feedgauge.operators.activity import (
    aggregate_by_user,
    sum_columns,
    union_with_event_flags,
)
from feedgauge.operators.coverage import (
    Period,
    find_covered_periods,
    with_covered_slots,
)
from feedgauge.operators.incidents import label_incident_slots, normalize_incident_ends
from feedgauge.operators.periods import aggregate_by_slot
from feedgauge.operators.series import unpivot_metrics
from feedgauge.operators.skew import join_lookups
from feedgauge.workspace import materialize

IMPACT_METRICS = ("users", "views", "likes", "messages")

_MIN_CONTROLS = 3
_TRAFFIC_METRICS = ("views", "likes", "sent")
# A bucket is evidence of an ongoing incident if any of its counts has an absolute z-score above this value.
_CUSUM_DRIFT = 2


def estimate_incident_impact(
    feed: DataFrame,
    messages: DataFrame,
    incidents: DataFrame,
    control_days: int = 14,
    confidence: float = 0.95,
) -> DataFrame:
    """Return one row per incident and metric with ``actual``, ``expected``, ``impact`` and the impact interval.

    Estimates apply to the part of the incident covered by the logs, and ``coverage`` is that fraction.
    Controls are the same time span on up to ``control_days`` days before and after, provided it is covered
    and overlaps no incident. Each control is rescaled by its day's non-incident traffic relative to the
    incident's day. ``expected`` is the control mean, and ``impact_low`` and ``impact_high`` come from the controls'
    prediction interval, so an interval containing 0 means no measurable effect. The bounds are null with fewer
    than three controls.

    ``users`` counts distinct users across both logs over the whole span. An incident that was never closed is
    flagged ``end_assumed`` and lasts while traffic is anomalous, possibly to the end of the logs. Overlapping
    incidents are each attributed the full effect, so their rows must not be summed.
    """
    events = union_with_event_flags(feed, messages)
    periods = find_covered_periods(feed, messages)
    log_range = (
        (periods[0][0], periods[-1][1]) if periods else (datetime.min, datetime.min)
    )
    grid = with_covered_slots(feed.sparkSession.range(1), periods).select("slot")
    traffic = materialize(
        grid.join(
            aggregate_by_slot(
                events, [], F.count("*").alias("count"), *sum_columns(*_TRAFFIC_METRICS)
            ),
            "slot",
            "left",
        ).fillna(0)
    )
    incidents = materialize(
        _with_estimated_ends(normalize_incident_ends(incidents), traffic, log_range)
    )
    incident_slots = _get_incident_slots(incidents, traffic, log_range)
    baseline_slots = traffic.join(incident_slots, "slot", "left_anti")
    span_slots = materialize(
        _build_span_slots(incident_slots, baseline_slots, control_days)
    )
    counts = _aggregate_span_metrics(events, span_slots).join(
        _compute_daily_levels(baseline_slots), "day", "left"
    )
    covered_time = incident_slots.groupBy("incident_id").agg(
        F.sum(micros_between("opens", "closes")).alias("logged")
    )

    is_incident = F.col("shift") == 0
    level = F.coalesce("level", F.lit(1.0))
    num_controls = F.col("controls")
    control_value = F.when(~is_incident, F.col("value") / level)
    incident_level = F.max(F.when(is_incident, level))
    estimates = (
        unpivot_metrics(counts, ["incident_id", "shift", "level"], IMPACT_METRICS)
        .groupBy("incident_id", "metric")
        .agg(
            F.max(F.when(is_incident, F.col("value"))).cast("long").alias("actual"),
            (F.avg(control_value) * incident_level).alias("expected"),
            (F.stddev(control_value) * incident_level).alias("spread"),
            F.count(control_value).alias("controls"),
        )
    )
    impact = F.col("actual") - F.col("expected")
    interval_factor = _t_quantile((1 + confidence) / 2, num_controls - 1) * F.sqrt(
        1 + 1 / num_controls
    )
    margin = F.when(num_controls >= _MIN_CONTROLS, interval_factor * F.col("spread"))
    return (
        incidents.join(covered_time, "incident_id", "left")
        .withColumn("metric", F.explode(F.lit(list(IMPACT_METRICS))))
        .join(estimates, ["incident_id", "metric"], "left")
        .select(
            *incidents.columns,
            F.zeroifnull(
                F.col("logged") / micros_between("started_at", "ended_at")
            ).alias("coverage"),
            "metric",
            "actual",
            "expected",
            impact.alias("impact"),
            (impact - margin).alias("impact_low"),
            (impact + margin).alias("impact_high"),
            F.zeroifnull(num_controls).alias("controls"),
        )
    )


def _get_incident_slots(
    incidents: DataFrame, traffic: DataFrame, log_range: Period
) -> DataFrame:
    """Join each incident to the ``traffic`` buckets it overlaps, with ``opens`` and ``closes`` bounding the overlap."""
    first_slot = F.greatest(
        to_slot_index("started_at"), F.lit(get_slot_index(log_range[0]))
    )
    last_slot = F.least(
        to_slot_index(F.col("ended_at") - F.lit(MICROSECOND)),
        F.lit(get_slot_index(log_range[1]) - 1),
    )
    ts = slot_start(F.col("slot"))
    return (
        incidents.where(first_slot <= last_slot)
        .withColumn("slot", F.explode(F.sequence(first_slot, last_slot)))
        .withColumns(
            {
                "opens": F.greatest("started_at", ts),
                "closes": F.least("ended_at", ts + F.lit(BUCKET)),
            }
        )
        .join(traffic, "slot")
    )


def _with_estimated_ends(
    incidents: DataFrame, traffic: DataFrame, log_range: Period
) -> DataFrame:
    """Estimate each open incident's end as the peak of the cumulative anomaly score since its start (Page's CUSUM).

    Normal buckets lower the score, as do buckets explained by a closed incident. An incident with no detectable
    anomaly is assumed to last an hour, so that it still gets an impact interval.
    """
    time_of_day_window = Window.partitionBy(F.col("slot") % BUCKETS_PER_DAY)
    counts = (
        F.when(F.col("in_incident").isNull(), F.col(name)) for name in _TRAFFIC_METRICS
    )
    squared_z_scores = (
        F.try_divide(
            (n - F.avg(n).over(time_of_day_window)) ** 2,
            F.var_pop(n).over(time_of_day_window),
        )
        for n in counts
    )
    scored_slots = traffic.join(
        label_incident_slots(incidents, *log_range), "slot", "left"
    ).select(
        "slot",
        (F.greatest(*squared_z_scores, F.lit(0.0)) - _CUSUM_DRIFT**2).alias("evidence"),
    )
    min_duration_key = F.least("closes", F.col("started_at") + F.lit(HOUR))
    estimated_ends = (
        _get_incident_slots(incidents.where("end_assumed"), scored_slots, log_range)
        .withColumn(
            "so_far",
            F.sum("evidence").over(Window.partitionBy("incident_id").orderBy("slot")),
        )
        .groupBy("incident_id")
        .agg(
            F.max(F.struct(min_duration_key, "so_far", "closes"))["closes"].alias(
                "peak"
            )
        )
    )
    incidents_with_ends = incidents.join(estimated_ends, "incident_id", "left")
    return incidents_with_ends.withColumn(
        "ended_at", F.coalesce("ended_at", "peak")
    ).drop("peak")


def _build_span_slots(
    incident_slots: DataFrame, baseline_slots: DataFrame, control_days: int
) -> DataFrame:
    """Return the buckets of each incident span (``shift`` 0) and of control spans fully within ``baseline_slots``."""
    shift = F.col("shift")
    span_window = Window.partitionBy("incident_id", "shift")
    return (
        incident_slots.withColumn(
            "shift", F.explode(F.sequence(F.lit(-control_days), F.lit(control_days)))
        )
        .select(
            "incident_id",
            shift,
            (F.col("slot") + BUCKETS_PER_DAY * shift).alias("slot"),
            *(
                (F.col(bound) + F.lit(DAY) * shift).alias(bound)
                for bound in ("opens", "closes")
            ),
        )
        .join(baseline_slots.select("slot", "count"), "slot", "left")
        .withColumn(
            "usable",
            (shift == 0) | F.every(F.col("count").isNotNull()).over(span_window),
        )
        .withColumn(
            "day", integer_divide(F.min("slot").over(span_window), BUCKETS_PER_DAY)
        )
        .where("usable")
        .drop("count", "usable")
    )


def _aggregate_span_metrics(events: DataFrame, span_slots: DataFrame) -> DataFrame:
    """Aggregate metrics per span, with 0 for empty spans. Events are equi-joined on bucket to avoid a range join."""
    span_keys = ["incident_id", "shift", "day"]
    in_span = (F.col("time") >= F.col("opens")) & (F.col("time") < F.col("closes"))
    buckets = span_slots.withColumn("ts", slot_start(F.col("slot")))
    counts = (
        aggregate_by_user(
            join_lookups(
                events.withColumn("ts", truncate_to_slot("time")), (buckets, ["ts"])
            ).where(in_span),
            *span_keys,
        )
        .groupBy(span_keys)
        .agg(
            F.count("user_id").alias("users"),
            *sum_columns("views", "likes"),
            F.sum("sent").alias("messages"),
        )
    )
    return (
        span_slots.select(span_keys)
        .distinct()
        .join(counts, span_keys, "left")
        .fillna(0)
    )


def _compute_daily_levels(baseline_slots: DataFrame) -> DataFrame:
    """Return ``day, level``: each day's non-incident event count relative to the mean for the same times of day."""
    slot = F.col("slot")
    return (
        baseline_slots.withColumn(
            "usual", F.avg("count").over(Window.partitionBy(slot % BUCKETS_PER_DAY))
        )
        .groupBy(integer_divide(slot, BUCKETS_PER_DAY).alias("day"))
        .agg(((F.sum("count") + 1) / (F.sum("usual") + 1)).alias("level"))
    )


def _t_quantile(probability: float, degrees_of_freedom: Column) -> Column:
    """Approximate a Student's t quantile with the Cornish-Fisher expansion around the normal quantile."""
    z = NormalDist().inv_cdf(probability)
    terms = (
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
    )
    return z + sum(
        term * F.pow(degrees_of_freedom, -order)
        for order, term in enumerate(terms, start=1)
    )
