"""Train on labelled incidents to predict the probability that each new bucket is part of an incident."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.clock import BUCKETS_PER_DAY, get_slot_index, slot_start
from feedgauge.models.logistic import fit_probability
from feedgauge.operators.incidents import label_incident_slots
from feedgauge.operators.intraday import compute_gap_filled_totals
from feedgauge.workspace import checkpoint_dataframe

# Maps each signal to a count column and an optional denominator column that the count normally scales with.
SIGNALS = {
    "audience": ("dau", None),
    "messaging": ("sent", None),
    "like_rate": ("likes", "views"),
    "send_rate": ("sent", "dau"),
}

# Trailing window, in buckets, used to scale a signal's baseline to its recent level.
LEVEL_BUCKETS = BUCKETS_PER_DAY // 2


def predict_incidents(
    feed: DataFrame,
    messages: DataFrame,
    incidents: DataFrame,
    start: datetime,
    cutoff: datetime,
    end: datetime,
) -> DataFrame:
    """Return ``ts, in_incident, score`` for every bucket in ``[cutoff, end)``.

    The model is trained on the buckets in ``[start, cutoff)``. Features measure how far each of :data:`SIGNALS`
    is above or below its baseline, in the bucket and over the trailing half hour. They use no data after
    the bucket's end, so the same scores can be computed in real time.
    """
    is_training = F.col("slot") < get_slot_index(cutoff)
    features = _build_features(
        _compute_signal_deviations(
            compute_gap_filled_totals(feed, messages, start, end), is_training
        ),
        is_training,
    )
    labelled = checkpoint_dataframe(
        features.join(
            label_incident_slots(incidents, start, end), "slot", "left"
        ).fillna(False)
    )
    feature_cols = [name for name in features.columns if name != "slot"]
    score = fit_probability(
        labelled.where(is_training), feature_cols, "in_incident", penalty=0.01
    )
    ts = slot_start(F.col("slot")).alias("ts")
    return labelled.where(~is_training).select(ts, "in_incident", score.alias("score"))


def _compute_signal_deviations(totals: DataFrame, is_training: Column) -> DataFrame:
    """Return ``slot, signal, now, lately``: each signal's deviation from its time-of-day baseline.

    A square-root transform stabilises the variance, so that count noise is the same at night and at peak times.
    """
    signals = (
        F.struct(
            F.lit(name).alias("signal"),
            F.col(count_col).alias("count"),
            (F.col(base_col) if base_col else F.lit(1).cast("long")).alias("base"),
        )
        for name, (count_col, base_col) in SIGNALS.items()
    )
    ordered_window = Window.partitionBy("signal").orderBy("slot")
    time_of_day_window = Window.partitionBy("signal", F.col("slot") % BUCKETS_PER_DAY)
    baseline_rate = F.median(F.when(is_training, F.try_divide("count", "base"))).over(
        time_of_day_window
    )
    level = F.percentile(F.try_divide("count", "usual"), 0.5).over(
        ordered_window.rowsBetween(-LEVEL_BUCKETS, -1)
    )
    expected = F.col("usual") * F.when(F.col("level") > 0, F.col("level")).otherwise(
        1.0
    )
    return (
        totals.select("slot", F.inline(F.array(*signals)))
        .withColumn("usual", F.zeroifnull(baseline_rate) * F.col("base"))
        .withColumn("level", level)
        .select("slot", "signal", (F.sqrt("count") - F.sqrt(expected)).alias("now"))
        .withColumn("lately", F.avg("now").over(ordered_window.rowsBetween(-1, 0)))
    )


def _build_features(deviations: DataFrame, is_training: Column) -> DataFrame:
    """Build one feature row per ``slot``. Deviations above a signal's noise threshold are log-scaled; others are 0."""
    noise_threshold = 2 * F.median(F.when(is_training, F.abs("now"))).over(
        Window.partitionBy("signal")
    )
    noise_ratios = {
        f"{deviation_col}_{direction}": F.try_divide(
            sign * F.col(deviation_col), "noise"
        )
        for deviation_col in ("now", "lately")
        for direction, sign in (("above", 1), ("below", -1))
    }
    features = (
        F.max(F.log(F.greatest(ratio, F.lit(1.0)))).alias(name)
        for name, ratio in noise_ratios.items()
    )
    return (
        deviations.withColumn("noise", noise_threshold)
        .groupBy("slot")
        .pivot("signal", list(SIGNALS))
        .agg(*features)
    )
