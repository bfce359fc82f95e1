"""Decompose each country's 15-minute metrics into trend, daily seasonality, weekly seasonality and remainder."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.clock import (
    BUCKETS_PER_DAY,
    BUCKETS_PER_HOUR,
    BUCKETS_PER_WEEK,
    integer_divide,
)
from feedgauge.functions.numbers import dispersion_index, is_out_of_bounds
from feedgauge.operators import intraday
from feedgauge.operators.coverage import find_covered_periods, with_covered_slots
from feedgauge.operators.series import unpivot_metrics
from feedgauge.workspace import checkpoint_dataframe

COMPONENTS = ("trend", "daily", "weekly", "remainder")

_SERIES_KEYS = ("country", "metric")
_COUNT_METRICS = ("dau", "views", "likes", "sent", "senders")
_IQR_PER_SIGMA = 1.349


def decompose_metrics(
    feed: DataFrame, messages: DataFrame, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return ``country, metric, ts, value``, its four additive :data:`COMPONENTS`, ``is_alert`` and ``is_stray``.

    Every bucket covered by the logs has a row, with counts of 0 if it is empty. The trend is a centred one-week
    moving average. The seasonal components are zero-mean medians of the residuals, first by quarter hour of the
    day and then by hour of the week. Using medians keeps incidents in the remainder.

    A bucket alerts when its remainder is outside the IQR bounds for its series and hour of day. The bounds are
    never tighter than the sampling noise; otherwise every visit from a low-traffic country would alert.

    Non-empty buckets on days outside log coverage are flagged ``is_stray`` and have a value but null components.
    """
    all_points = _build_country_series(feed, messages)
    slot = F.col("slot")
    remainder = F.col("remainder")
    detrended = F.col("value") - F.col("trend")
    hour_of_week = integer_divide(slot % BUCKETS_PER_WEEK, BUCKETS_PER_HOUR)
    points = _with_trend(all_points.where(~F.col("is_stray")))
    points = _with_seasonality(points, "daily", detrended, slot % BUCKETS_PER_DAY)
    points = _with_seasonality(
        points, "weekly", detrended - F.col("daily"), hour_of_week
    )

    quartiles = F.percentile(remainder, [0.25, 0.75]).over(
        Window.partitionBy(*_SERIES_KEYS, hour_of_week % 24)
    )
    q25 = F.get("quartiles", 0)
    q75 = F.get("quartiles", 1)
    margin = iqr_multiplier * F.greatest(
        q75 - q25, _IQR_PER_SIGMA * _sampling_stddev(F.col("value") - remainder)
    )
    return (
        points.withColumn("remainder", detrended - F.col("daily") - F.col("weekly"))
        .withColumn("quartiles", quartiles)
        .withColumn("is_alert", is_out_of_bounds(remainder, q25 - margin, q75 + margin))
        .unionByName(
            all_points.where("is_stray").withColumn("is_alert", F.lit(False)),
            allowMissingColumns=True,
        )
        .select(*_SERIES_KEYS, "ts", "value", *COMPONENTS, "is_alert", "is_stray")
    )


def _build_country_series(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Build five metric series per country, gap-filled within each covered ``period``, with per-bucket ``counts``."""
    totals = checkpoint_dataframe(
        intraday.compute_slot_totals(feed, messages, ["country"]).select(
            "country", "slot", *_COUNT_METRICS
        )
    )
    grid = with_covered_slots(
        totals.select("country").distinct(), find_covered_periods(feed, messages)
    )
    gap_filled = (
        totals.unionByName(grid, allowMissingColumns=True)
        .groupBy("country", "slot")
        .agg(
            F.max("period").alias("period"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_METRICS)
        )
    )
    wide_metrics = intraday.with_ts_and_ctr(gap_filled).withColumn(
        "counts", F.struct("dau", "views", "senders")
    )
    points = unpivot_metrics(
        wide_metrics,
        ["country", "period", "slot", "ts", "counts"],
        intraday.ALERT_METRICS,
    )
    return points.withColumn("is_stray", F.col("period").isNull()).repartition(
        *_SERIES_KEYS
    )


def _with_trend(points: DataFrame) -> DataFrame:
    """Add a centred one-week moving average, computed as a difference of running sums.

    Near either end of a period, the nearest full window is used, because a truncated window would leak
    seasonality into the trend. Periods of a week or less fall back to their overall mean.
    """
    series_window = Window.partitionBy(*_SERIES_KEYS, "period")
    ordered_window = series_window.orderBy("slot")
    half_week = BUCKETS_PER_WEEK // 2
    running_totals = {
        "sum": F.sum(F.zeroifnull("value")).over(ordered_window),
        "count": F.count("value").over(ordered_window),
    }
    week_totals = (
        F.lead(name, half_week).over(ordered_window)
        - F.lag(name, half_week).over(ordered_window)
        for name in running_totals
    )

    forward_fill = F.last("centred", ignorenulls=True).over(ordered_window)
    backward_fill = F.min_by(
        "centred", F.when(F.col("centred").isNotNull(), F.col("slot"))
    ).over(series_window)
    return (
        points.withColumns(running_totals)
        .withColumn("centred", F.try_divide(*week_totals))
        .withColumn(
            "trend",
            F.coalesce(forward_fill, backward_fill, F.avg("value").over(series_window)),
        )
        .drop(*running_totals, "centred")
    )


def _with_seasonality(
    points: DataFrame, output_col: str, residual: Column, phase: Column
) -> DataFrame:
    """Add a seasonal component: the median ``residual`` for each ``phase`` of the cycle, centred to zero mean."""
    phase_median = F.zeroifnull(
        F.median(residual).over(Window.partitionBy(*_SERIES_KEYS, phase))
    )
    centred = F.col(output_col) - F.avg(output_col).over(
        Window.partitionBy(*_SERIES_KEYS)
    )
    return points.withColumn(output_col, phase_median).withColumn(output_col, centred)


def _sampling_stddev(fitted: Column) -> Column:
    """Return the standard deviation of the sampling noise around ``fitted`` for a count or a per-view rate."""
    metric = F.col("metric")
    series_window = Window.partitionBy(*_SERIES_KEYS)
    users = F.when(metric == "sent", F.col("counts.senders")).otherwise(
        F.col("counts.dau")
    )
    dispersion = dispersion_index(
        F.sum("value").over(series_window), F.sum(users).over(series_window)
    )
    trials = F.when(metric == "ctr", F.col("counts.views")).otherwise(1)
    return F.try_divide(
        F.sqrt(F.greatest(fitted * trials, F.lit(1.0)) * dispersion), trials
    )
