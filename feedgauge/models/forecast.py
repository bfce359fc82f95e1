"""Forecast each country's views per 15-minute bucket, as a baseline for charts and alerts."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.clock import (
    BUCKETS_PER_DAY,
    BUCKETS_PER_HOUR,
    DAY,
    integer_divide,
    get_slot_index,
    slot_start,
)
from feedgauge.functions.numbers import iqr_bounds, is_out_of_bounds
from feedgauge.operators.activity import is_view, sum_columns
from feedgauge.operators.intraday import build_slot_grid
from feedgauge.operators.periods import aggregate_by_slot, filter_time_range
from feedgauge.workspace import checkpoint_dataframe

# Prior strength: at this many views in an hour, a country's hourly and overall shares are weighted equally.
PRIOR_VIEWS = 2000
# Buckets more than this many IQRs outside the quartiles for their time of day are excluded from the baseline.
OUTLIER_WIDTH = 2.0


def forecast_views(
    feed: DataFrame, start: datetime, cutoff: datetime, end: datetime
) -> DataFrame:
    """Fit on ``[start, cutoff)`` and return ``country, ts, views, forecast`` for ``[cutoff, end)``.

    The forecast is the product of the app-wide baseline for the time of day, the weekday level and the
    country's hourly share. The first two are estimated from all countries pooled, with outliers removed,
    so incidents don't distort them and small countries benefit from the pooled precision. Large
    countries retain their own hourly profile.
    """
    views = (
        filter_time_range(feed, start, end).where(is_view()).dropna(subset="country")
    )
    counts = checkpoint_dataframe(
        aggregate_by_slot(views, ["country"], F.count("*").alias("views")).drop("ts")
    )
    training = counts.where(F.col("slot") < get_slot_index(cutoff))
    baseline = checkpoint_dataframe(_compute_baseline_buckets(training, start, cutoff))

    forecast = F.zeroifnull("usual") * F.coalesce("level", F.lit(1.0)) * F.col("share")
    return (
        _with_calendar_features(build_slot_grid(feed.sparkSession, cutoff, end))
        .join(baseline.select("time_of_day", "usual").distinct(), "time_of_day", "left")
        .join(_compute_weekday_levels(baseline, cutoff), "weekday", "left")
        .join(_compute_hourly_shares(_with_calendar_features(training)), "hour")
        .join(counts, ["country", "slot"], "left")
        .withColumns(
            {
                "ts": slot_start(F.col("slot")),
                "views": F.zeroifnull("views"),
                "forecast": forecast,
            }
        )
        .select("country", "ts", "views", "forecast")
    )


def _with_calendar_features(buckets: DataFrame) -> DataFrame:
    day = integer_divide(F.col("slot"), BUCKETS_PER_DAY)
    time_of_day = F.col("slot") % BUCKETS_PER_DAY
    hour = integer_divide(time_of_day, BUCKETS_PER_HOUR)
    return buckets.withColumns(
        {"day": day, "weekday": day % 7, "time_of_day": time_of_day, "hour": hour}
    )


def _compute_baseline_buckets(
    training: DataFrame, start: datetime, cutoff: datetime
) -> DataFrame:
    """Return app-wide views per bucket, excluding outliers, with the time-of-day mean as ``usual``."""
    zero_grid = build_slot_grid(training.sparkSession, start, cutoff).withColumn(
        "views", F.lit(0)
    )
    pooled = (
        training.drop("country")
        .unionByName(zero_grid)
        .groupBy("slot")
        .agg(*sum_columns("views"))
    )
    time_of_day_window = Window.partitionBy("time_of_day")
    outlier_bounds = iqr_bounds(
        OUTLIER_WIDTH, F.get("quartiles", 0), F.get("quartiles", 1)
    )
    return (
        _with_calendar_features(pooled)
        .withColumn(
            "quartiles", F.percentile("views", [0.25, 0.75]).over(time_of_day_window)
        )
        .where(~is_out_of_bounds(F.col("views"), **outlier_bounds))
        .withColumn("usual", F.avg("views").over(time_of_day_window))
        .drop("quartiles")
    )


def _compute_weekday_levels(baseline: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``weekday, level``: each weekday's median traffic relative to baseline, scaled by last week's growth."""
    daily_levels = (
        baseline.groupBy("day", "weekday")
        .agg(F.try_divide(F.sum("views"), F.sum("usual")).alias("level"))
        .withColumn("typical", F.median("level").over(Window.partitionBy("weekday")))
    )
    last_week = daily_levels.where(F.col("day") >= get_slot_index(cutoff, DAY) - 7)
    growth = last_week.agg(F.median(F.try_divide("level", "typical"))).scalar()
    return daily_levels.select(
        "weekday", (F.col("typical") * growth).alias("level")
    ).distinct()


def _compute_hourly_shares(training: DataFrame) -> DataFrame:
    """Return ``country, hour, share`` for all 24 hours, with shrinkage toward the country's overall share."""
    all_hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    zero_grid = (
        training.select("country")
        .distinct()
        .select("country", all_hours, F.lit(0).alias("views"))
    )
    hourly_views = (
        training.select(zero_grid.columns)
        .unionByName(zero_grid)
        .groupBy("country", "hour")
        .agg(*sum_columns("views"))
    )
    overall_share = (
        F.sum("views").over(Window.partitionBy("country"))
        / training.agg(F.sum("views")).scalar()
    )
    expected_views = F.col("overall") * F.sum("views").over(Window.partitionBy("hour"))
    share = (
        F.col("overall")
        * (F.col("views") + PRIOR_VIEWS)
        / (expected_views + PRIOR_VIEWS)
    )
    return hourly_views.withColumn("overall", overall_share).select(
        "country", "hour", share.alias("share")
    )
