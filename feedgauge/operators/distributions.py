"""Exact quantiles for groups too large for a single task, mainly daily event counts per user.

Spark's exact percentile stores one entry per distinct value. Per-user counts have low cardinality: a day with
``n`` rows has fewer than ``sqrt(2n)`` distinct counts. For other values, a quantile sketch first narrows the range.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.numbers import total
from feedgauge.operators.activity import has_user, sum_columns, view_and_like_aggs
from feedgauge.operators.bands import DEFAULT_DETECTOR
from feedgauge.operators.kpis import with_ctr
from feedgauge.operators.periods import aggregate_by_day
from feedgauge.operators.skew import join_lookups
from feedgauge.workspace import materialize

ACTIVITY_QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}
SMALL_GROUP_ROWS = 20_000


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return ``keys, count`` and a linearly interpolated quantile of ``column`` for each named probability.

    If any group is large, a sketch first finds tight bounds guaranteed to contain each quantile. Clamping values
    to those bounds reduces cardinality without changing the quantile. For a group of ``n`` rows, the sketch and
    the bounded range both hold on the order of ``sqrt(n)`` values. ``df`` is scanned several times, so it
    should be materialized.
    """
    df = df.dropna(subset=column)
    row_count = F.count("*").alias("count")
    max_group_size = (
        df.groupBy(*keys).agg(row_count).agg(F.max("count")).first()[0] or 0
    )
    if max_group_size <= SMALL_GROUP_ROWS:
        return df.groupBy(*keys).agg(
            row_count,
            *(
                F.percentile(column, probabilities[name]).alias(name)
                for name in probabilities
            ),
        )

    def clamped_quantile(name: str) -> Column:
        clamped = F.least(F.greatest(column, F.get(name, 0)), F.get(name, 1))
        return F.percentile(clamped, probabilities[name]).alias(name)

    df = df.withColumn("group", F.struct(*keys))
    accuracy = math.isqrt(max_group_size)
    bounds = df.groupBy("group").agg(
        *(
            _approx_quantile_bounds(column, probabilities[name], accuracy).alias(name)
            for name in probabilities
        )
    )
    return (
        join_lookups(df, (materialize(bounds), ["group"]))
        .groupBy(*keys)
        .agg(row_count, *map(clamped_quantile, probabilities))
    )


def _approx_quantile_bounds(column: str, probability: float, accuracy: int) -> Column:
    """Return an aggregate expression for inclusive lower and upper bounds on the quantile.

    The result is null for small groups, where the margin is too narrow to cover both rows used for interpolation.
    """
    margin = 3 / accuracy
    bounds = F.percentile_approx(
        column,
        [max(probability - margin, 0.0), min(probability + margin, 1.0)],
        accuracy,
    )
    return F.when(F.count("*") >= 4 * accuracy, bounds)


def count_daily_events_by_user(
    events: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Count events per active user and day, returning ``keys, user_id, day, events``."""
    return aggregate_by_day(
        events.where(has_user()), [*keys, "user_id"], F.count("*").alias("events")
    )


def activity_quantiles(events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``keys, day, users``, interpolated quantiles of per-user event counts, and ``max_events``."""
    histogram = (
        count_daily_events_by_user(events, keys).groupBy(*keys, "day", "events").count()
    )
    daily_stats = histogram.groupBy(*keys, "day").agg(
        F.sum("count").alias("users"),
        F.percentile("events", list(ACTIVITY_QUANTILES.values()), F.col("count")).alias(
            "quantiles"
        ),
        F.max("events").alias("max_events"),
    )
    quantiles = (
        F.col("quantiles")[i].alias(name) for i, name in enumerate(ACTIVITY_QUANTILES)
    )
    return daily_stats.select(*keys, "day", "users", *quantiles, "max_events")


def compute_kpis_without_outliers(
    feed: DataFrame, iqr_multiplier: float = DEFAULT_DETECTOR.fence_width
) -> DataFrame:
    """Compute daily KPIs, excluding users whose event count exceeds that day's upper IQR bound."""
    histogram = (
        aggregate_by_day(
            feed.where(has_user()),
            ["user_id"],
            F.count("*").alias("events"),
            *view_and_like_aggs(),
        )
        .groupBy("day", "events")
        .agg(F.count("*").alias("users"), *sum_columns("views", "likes"))
    )
    quartiles = F.percentile("events", [0.25, 0.75], F.col("users")).over(
        Window.partitionBy("day")
    )
    q25 = F.col("quartiles")[0]
    q75 = F.col("quartiles")[1]
    is_outlier = F.col("events") > F.col("fence")
    daily_kpis = (
        histogram.withColumn("quartiles", quartiles)
        .withColumn("fence", q75 + iqr_multiplier * (q75 - q25))
        .groupBy("day", "fence")
        .agg(
            total("users", is_outlier).alias("excluded_users"),
            total(F.col("users") * F.col("events"), is_outlier).alias(
                "excluded_events"
            ),
            total("users", ~is_outlier).alias("dau"),
            total("views", ~is_outlier).alias("views"),
            total("likes", ~is_outlier).alias("likes"),
        )
    )
    return with_ctr(daily_kpis)
