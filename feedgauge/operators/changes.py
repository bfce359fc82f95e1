"""Day-over-day changes in feed metrics, with decomposition and significance testing for click-through rate (CTR)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.numbers import (
    TOLERANCE,
    row_mean,
    safe_percent,
    round_half_even,
    total,
)
from feedgauge.operators.activity import has_user, view_and_like_aggs
from feedgauge.operators.kpis import FEED_METRICS
from feedgauge.operators.periods import aggregate_by_day
from feedgauge.operators.series import unpivot_metrics
from feedgauge.operators.skew import join_lookups
from feedgauge.workspace import materialize


def _apply_symmetric_rule(
    value: Column, previous: Column, threshold: float
) -> tuple[Column, Column]:
    pct_change = safe_percent(F.abs(value - previous), previous)
    return pct_change > threshold + TOLERANCE, pct_change


def _apply_original_rule(
    value: Column, previous: Column, threshold: float
) -> tuple[Column, Column]:
    basis_points = (value * 10000).cast("long") - (previous * 10000).cast("long")
    rate_pct = F.abs(F.floor(F.try_divide(basis_points, (value * 100).cast("long"))))
    count_pct = F.floor(safe_percent(value - previous, value))
    floored_pct = F.when(F.col("metric") == "ctr", rate_pct).otherwise(count_pct)
    return floored_pct > threshold, safe_percent(F.abs(value - previous), value)


# Each rule returns two columns: whether the change exceeds the threshold, and the absolute percent change.
RULES = {"symmetric": _apply_symmetric_rule, "original": _apply_original_rule}


def with_previous_day(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``previous``: the ``value`` of the preceding calendar day, or null if that day is missing."""
    window = Window.partitionBy(*keys).orderBy("day")
    is_consecutive = F.datediff("day", F.lag("day").over(window)) == 1
    return points.withColumn(
        "previous", F.when(is_consecutive, F.lag("value").over(window))
    )


def compute_day_over_day(
    daily_metrics: DataFrame,
    rule: str = "symmetric",
    threshold: float = 10,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return day-over-day changes in feed metrics as ``keys, day, metric, value, previous, status, pct``.

    ``symmetric`` flags any change of more than ``threshold`` percent of the previous value.
    ``original`` reproduces the morning report's rule: it floors the change to a whole percent of the current
    value and labels a decreasing count ``flat``. ``status`` is null if a value is missing or the
    denominator is zero. ``pct`` is the absolute percent change and is only set for flagged changes.
    """
    if rule not in RULES:
        raise ValueError(f"Unknown rule {rule!r}; choose from {sorted(RULES)}")
    value = F.col("value")
    previous = F.col("previous")
    exceeds_threshold, pct_change = RULES[rule](value, previous, threshold)
    direction = F.when(value > previous, "up").otherwise("down")
    points = with_previous_day(
        unpivot_metrics(daily_metrics, [*keys, "day"], FEED_METRICS), [*keys, "metric"]
    )
    return points.withColumns(
        {
            "status": F.when(exceeds_threshold, direction).when(
                ~exceeds_threshold, "flat"
            ),
            "pct": F.when(exceeds_threshold, round_half_even(pct_change, 2)),
        }
    )


def decompose_ctr_change(
    feed: DataFrame, dimensions: Sequence[str] = ("os", "country", "app_version")
) -> DataFrame:
    """Decompose the day-over-day CTR change into mix and rate effects for each slice of each dimension.

    ``mix_effect`` comes from a slice with an above- or below-average CTR gaining or losing view share, and
    ``rate_effect`` from a change in the slice's own CTR. Within a dimension, the effects sum to the change in the
    unrounded CTR. A day is included only if both it and the previous day have views.
    """
    is_current_day = F.col("shift") == 0
    count_cols = ("views", "likes")
    slices = (
        aggregate_by_day(feed, dimensions, *view_and_like_aggs())
        .unpivot(["day", *count_cols], list(dimensions), "dimension", "slice")
        .withColumn("shift", F.explode(F.lit([0, 1])))
        .groupBy(F.date_add("day", "shift").alias("day"), "dimension", "slice")
        .agg(
            *(total(name, is_current_day).alias(name) for name in count_cols),
            *(
                total(name, ~is_current_day).alias(f"previous_{name}")
                for name in count_cols
            ),
        )
    )

    def daily_total(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy("day", "dimension"))

    def per_view_delta(name: str) -> Column:
        return F.try_divide(name, daily_total("views")) - F.try_divide(
            f"previous_{name}", daily_total("previous_views")
        )

    rates = {
        "ctr": F.try_divide("likes", "views"),
        "previous_ctr": F.try_divide("previous_likes", "previous_views"),
    }
    slice_rate = F.zeroifnull(row_mean(list(rates.values())))
    overall_rate = row_mean(
        [
            F.try_divide(daily_total(f"{prefix}likes"), daily_total(f"{prefix}views"))
            for prefix in ("", "previous_")
        ]
    )
    effects = {
        "mix_effect": per_view_delta("views") * (slice_rate - overall_rate),
        "rate_effect": per_view_delta("likes") - per_view_delta("views") * slice_rate,
    }
    decomposed = slices.withColumns({**rates, **effects}).dropna(subset="mix_effect")
    return decomposed.select(
        "day", "dimension", "slice", "views", "previous_views", *rates, *effects
    )


def compute_ctr_significance(
    feed: DataFrame, z_threshold: float = 3.0, min_users: int = 30
) -> DataFrame:
    """Test whether each day-over-day CTR change is statistically significant.

    Views by the same user are not independent, so the standard error is clustered over the ``users`` active on
    either day, using the delta method (Deng, Knoblich and Lu, 2018). A user's influence on a day's CTR is
    proportional to their actual minus expected likes; the standard error comes from the per-user differences in
    influence between the two days. A change is significant if it exceeds ``z_threshold`` standard errors and the
    sample has at least ``min_users`` users.

    Returns ``day, users, ctr, previous_ctr, standard_error, is_significant``. Rows without a user are ignored,
    and a day is included only if both it and the previous day have views.
    """
    user_days = materialize(
        aggregate_by_day(feed.where(has_user()), ["user_id"], *view_and_like_aggs())
    )
    rate = F.try_divide(F.sum("likes"), F.sum("views"))
    daily_ctr = materialize(
        user_days.groupBy("day")
        .agg(F.sum("views").alias("all_views"), rate.alias("ctr"))
        .dropna()
    )

    influence = (F.col("likes") - F.col("ctr") * F.col("views")) / F.col("all_views")
    standard_errors = (
        join_lookups(user_days, (daily_ctr, ["day"]))
        .withColumn("shift", F.explode(F.lit([0, 1])))
        .groupBy(F.date_add("day", "shift").alias("day"), "user_id")
        .agg(
            F.sum(F.when(F.col("shift") == 0, influence).otherwise(-influence)).alias(
                "swing"
            )
        )
        .groupBy("day")
        .agg(
            F.count("*").alias("users"),
            F.sqrt(F.sum(F.col("swing") ** 2)).alias("standard_error"),
        )
    )
    previous_day_ctr = daily_ctr.select(
        F.date_add("day", 1).alias("day"), F.col("ctr").alias("previous_ctr")
    )
    exceeds_threshold = (
        F.abs(F.col("ctr") - F.col("previous_ctr"))
        > z_threshold * F.col("standard_error") + TOLERANCE
    )
    return (
        standard_errors.join(daily_ctr, "day")
        .join(previous_day_ctr, "day")
        .select("day", "users", "ctr", "previous_ctr", "standard_error")
        .withColumn("is_significant", exceeds_threshold & (F.col("users") >= min_users))
    )
