"""Root cause analysis: attribute the metric change behind an alert to audience slices or accounts."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.clock import truncate_to_slot
from feedgauge.functions.numbers import dispersion_index, total
from feedgauge.operators import bands, intraday
from feedgauge.operators.activity import (
    anonymize_users,
    has_user,
    is_view,
    aggregate_by_user,
    sum_columns,
    union_with_event_flags,
)
from feedgauge.operators.bands import DEFAULT_DETECTOR, DetectorConfig
from feedgauge.operators.periods import aggregate_by_slot
from feedgauge.operators.rankings import get_top_n_per_group
from feedgauge.operators.series import METRIC_KEYS, time_ordered_window, unpivot_metrics
from feedgauge.operators.skew import join_lookups
from feedgauge.operators.slice_sets import find_smallest_slice_sets
from feedgauge.workspace import checkpoint_dataframe, materialize

DEVICE_DIMENSIONS = ("os", "country", "app_version")
DIMENSIONS = (*DEVICE_DIMENSIONS, "acquired_via")
ALL_VALUES = "all"

# Maps each event count column to the corresponding user count column.
_USER_COUNT_COLUMNS = {"views": "viewers", "likes": "likers", "sent": "senders"}


def compute_slice_contributions(
    feed: DataFrame,
    dimensions: Sequence[str] = DEVICE_DIMENSIONS,
    detector: DetectorConfig = DEFAULT_DETECTOR,
) -> DataFrame:
    """For each views alert, return each slice's ``delta`` from the previous bucket and ``share`` of the total change.

    Views are counted per bucket and cell in a single scan; both alerts and slices are derived from those counts.
    """
    cells = checkpoint_dataframe(
        aggregate_by_slot(feed, dimensions, F.count_if(is_view()).alias("views"))
    )
    comparison_buckets = _get_alert_and_previous_buckets(
        unpivot_metrics(
            cells.groupBy("ts").agg(*sum_columns("views")), ["ts"], ["views"]
        ),
        detector,
    )
    is_alert_bucket = F.col("bucket") == F.col("ts")
    return (
        cells.where(F.col("views") > 0)
        .withColumnRenamed("ts", "bucket")
        .join(comparison_buckets, "bucket")
        .unpivot(
            ["ts", "move", "bucket", "views"], list(dimensions), "dimension", "slice"
        )
        .groupBy("ts", "dimension", "slice", "move")
        .agg(
            total("views", is_alert_bucket).alias("views"),
            total("views", ~is_alert_bucket).alias("previous_views"),
        )
        .withColumn("delta", F.col("views") - F.col("previous_views"))
        .withColumn("share", F.try_divide("delta", "move") + 0.0)
        .drop("move")
    )


def compute_account_contributions(
    feed: DataFrame,
    messages: DataFrame,
    top_n: int = 3,
    detector: DetectorConfig = DEFAULT_DETECTOR,
) -> DataFrame:
    """For each alert on views, likes or messages sent, return the top accounts by change in the alert's direction.

    ``delta`` is an account's change from the previous bucket and ``share`` is its fraction of the total change. A
    share near 1 suggests a single bot or spammer rather than a product issue. Ties go to the lowest ``user_id``.
    """
    totals = unpivot_metrics(
        intraday.compute_bucket_metrics(anonymize_users(feed), messages),
        ["ts"],
        list(_USER_COUNT_COLUMNS),
    )
    comparison_buckets = materialize(_get_alert_and_previous_buckets(totals, detector))
    events = (
        union_with_event_flags(feed, messages)
        .where(has_user())
        .withColumn("bucket", truncate_to_slot("time"))
    )
    comparison_events = join_lookups(
        events, (comparison_buckets.select("bucket").distinct(), ["bucket"])
    )
    counts = aggregate_by_user(comparison_events, "bucket").unpivot(
        ["bucket", "user_id"], list(_USER_COUNT_COLUMNS), "metric", "events"
    )

    is_alert_bucket = F.col("bucket") == F.col("ts")
    contributors = (
        join_lookups(
            counts.where(F.col("events") > 0),
            (comparison_buckets, ["metric", "bucket"]),
        )
        .groupBy("metric", "ts", "move", "user_id")
        .agg(
            total("events", is_alert_bucket).alias("events"),
            total("events", ~is_alert_bucket).alias("previous_events"),
        )
        .withColumn("delta", F.col("events") - F.col("previous_events"))
        .withColumn("share", F.try_divide("delta", "move"))
        .where(F.col("share") > 0)
    )
    top_contributors = get_top_n_per_group(
        contributors, ["metric", "ts"], [F.desc("share"), F.asc("user_id")], top_n
    )
    return top_contributors.select(
        "metric",
        "ts",
        "place",
        "user_id",
        "events",
        "previous_events",
        "delta",
        "share",
    )


def find_root_causes(
    feed: DataFrame,
    messages: DataFrame,
    users: DataFrame,
    detector: DetectorConfig = DEFAULT_DETECTOR,
    min_explained: float = 2 / 3,
    min_z_score: float = 3.0,
) -> DataFrame:
    """For each alert, find the smallest set of slices that explains at least ``min_explained`` of the change.

    Count metrics are compared with their mean over the detector's baseline buckets. For ``ctr``, actual
    likes are compared with expected likes: the bucket's views multiplied by the baseline rate.
    All dimension combinations are searched, and a set may mix them. A slice is a candidate only if its
    traffic share changed by at least ``min_z_score`` standard errors, which excludes large slices that just
    follow the overall trend. Ties in set size go to the highest z-score (``surprise``), which is the tightest fit.

    Returns one row per alert and slice. ``dimensions`` lists the columns that define the slice, and ``explained``
    is its fraction of the change, excluding overlap with slices at an earlier ``place``. An alert with no
    qualifying set gets a single row with ``dimensions`` set to :data:`ALL_VALUES`.
    """
    comparison_buckets = materialize(
        _get_alert_and_baseline_buckets(feed, messages, detector)
    )
    cells = _aggregate_cells(
        feed, messages, users, comparison_buckets.select("bucket").distinct()
    )
    cell_counts = checkpoint_dataframe(
        _compute_actual_and_basis_counts(cells.join(comparison_buckets, "bucket"))
    )

    alert_keys = ["metric", "ts"]
    measures = ("actual", "basis", "actors", "past_likes", "past_views")
    is_rate = F.col("metric") == "ctr"
    rate = F.when(is_rate, F.try_divide("past_likes", "past_views")).otherwise(
        1 / detector.window_rows
    )
    dispersion = F.when(is_rate, 1.0).otherwise(dispersion_index("basis", "actors"))
    alert_totals = (
        cell_counts.groupBy(alert_keys)
        .agg(*sum_columns(*measures))
        .select(
            *alert_keys,
            "actual",
            "basis",
            rate.alias("rate"),
            dispersion.alias("dispersion"),
        )
    )
    totals_lookup = alert_totals.withColumnsRenamed(
        {"actual": "whole_actual", "basis": "whole_basis"}
    )
    slices = _score_slices(
        _with_shares(cell_counts.join(totals_lookup, alert_keys), alert_keys),
        alert_keys,
    )
    candidates = slices.where(
        (F.col("surprise") >= min_z_score) & (F.col("explained") > 0)
    )

    fallback_rows = alert_totals.withColumns(
        {
            "place": F.lit(1),
            "dimensions": F.lit(ALL_VALUES),
            "expected": F.col("basis") * F.col("rate"),
            "explained": F.lit(1.0),
            "surprise": F.lit(0.0),
        }
    )
    return (
        find_smallest_slice_sets(candidates, alert_keys, min_explained)
        .unionByName(fallback_rows, allowMissingColumns=True)
        .withColumn("rows", F.count("*").over(Window.partitionBy(alert_keys)))
        .where((F.col("dimensions") != ALL_VALUES) | (F.col("rows") == 1))
        .select(
            *alert_keys,
            "place",
            "dimensions",
            *DIMENSIONS,
            "actual",
            "expected",
            "explained",
            "surprise",
        )
    )


def _get_alert_and_previous_buckets(
    points: DataFrame, detector: DetectorConfig
) -> DataFrame:
    """Return ``metric, ts, move, bucket`` rows for each alert's bucket and the previous bucket."""
    return (
        bands.replay(points, METRIC_KEYS, detector)
        .withColumn(
            "buckets", F.array("ts", F.lag("ts").over(time_ordered_window(METRIC_KEYS)))
        )
        .withColumn("move", F.col("value") - F.col("previous"))
        .where("is_alert")
        .select("metric", "ts", "move", F.explode("buckets").alias("bucket"))
    )


def _get_alert_and_baseline_buckets(
    feed: DataFrame, messages: DataFrame, detector: DetectorConfig
) -> DataFrame:
    """Return ``metric, ts, bucket`` rows for each alert's bucket and its baseline buckets."""
    points = intraday.unpivot_alert_metrics(
        intraday.compute_bucket_metrics(feed, messages)
    )
    buckets = F.collect_list("ts").over(
        time_ordered_window(METRIC_KEYS).rowsBetween(-detector.window_rows, 0)
    )
    alerts = (
        bands.replay(points, METRIC_KEYS, detector)
        .withColumn("buckets", buckets)
        .where("is_alert")
    )
    return alerts.select("metric", "ts", F.explode("buckets").alias("bucket"))


def _aggregate_cells(
    feed: DataFrame, messages: DataFrame, users: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Compute additive counts per requested bucket and cell (a combination of values of all dimensions).

    A user active on several devices in one bucket is weighted evenly across them, so ``dau`` is also additive.
    """
    messages = messages.withColumn("app_version", F.lit(None).cast("string"))
    events = union_with_event_flags(feed, messages, DEVICE_DIMENSIONS).withColumn(
        "bucket", truncate_to_slot("time")
    )
    feed_user_flag = (has_user() & (F.col("feed_rows") > 0)).cast("int")
    return (
        aggregate_by_user(
            join_lookups(events, (buckets, ["bucket"])), "bucket", *DEVICE_DIMENSIONS
        )
        .join(users.select("user_id", "acquired_via"), "user_id", "left")
        .withColumn(
            "dau",
            F.try_divide(
                feed_user_flag,
                F.sum(feed_user_flag).over(Window.partitionBy("user_id", "bucket")),
            ),
        )
        .groupBy("bucket", *DIMENSIONS)
        .agg(
            *sum_columns("dau", *_USER_COUNT_COLUMNS),
            *(
                F.count_if(F.col(event_col) > 0).alias(user_col)
                for event_col, user_col in _USER_COUNT_COLUMNS.items()
            ),
        )
        .fillna(0, ["dau"])
    )


def _compute_actual_and_basis_counts(cells: DataFrame) -> DataFrame:
    """Per alert and cell, compute the ``actual`` count and the ``basis`` count it is expected to be proportional to."""
    metric = F.col("metric")
    is_alert_bucket = F.col("bucket") == F.col("ts")
    is_rate = metric == "ctr"
    metric_count = F.coalesce(
        *(F.when(metric == name, F.col(name)) for name in ("dau", "views", "sent")),
        "likes",
    )
    user_count = F.coalesce(
        *(
            F.when(metric == name, F.col(user_col))
            for name, user_col in _USER_COUNT_COLUMNS.items()
        ),
        "dau",
    )
    return cells.groupBy("metric", "ts", *DIMENSIONS).agg(
        total(metric_count, is_alert_bucket).alias("actual"),
        (
            total("views", is_rate & is_alert_bucket)
            + total(metric_count, ~is_rate & ~is_alert_bucket)
        ).alias("basis"),
        total(user_count, ~is_alert_bucket).alias("actors"),
        total("likes", ~is_alert_bucket).alias("past_likes"),
        total("views", ~is_alert_bucket).alias("past_views"),
    )


def _with_shares(cell_counts: DataFrame, alert_keys: Sequence[str]) -> DataFrame:
    """Number the cells within each alert and add measures that are additive across cells.

    ``change`` is the change in the cell's traffic share, signed by the alert's direction, and ``pooled`` is its
    share over both periods. ``noise`` is the variance of a change per unit of ``pooled * (1 - pooled)``.
    """
    actual, basis = F.col("actual"), F.col("basis")
    total_actual = F.col("whole_actual")
    total_basis = F.col("whole_basis")
    expected = basis * F.col("rate")
    total_delta = total_actual - total_basis * F.col("rate")
    return cell_counts.withColumns(
        {
            "number": F.row_number().over(
                Window.partitionBy(*alert_keys).orderBy(*DIMENSIONS)
            ),
            "expected": expected,
            "explained": F.try_divide(actual - expected, total_delta),
            "change": F.signum(total_delta)
            * (F.try_divide(actual, total_actual) - F.try_divide(basis, total_basis)),
            "pooled": F.try_divide(actual + basis, total_actual + total_basis),
            "noise": F.try_divide(
                total_actual + total_basis, total_actual * total_basis
            )
            * F.col("dispersion"),
        }
    )


def _score_slices(cells: DataFrame, alert_keys: Sequence[str]) -> DataFrame:
    """Compute a two-sample z-score (``surprise``) for each slice of every non-empty dimension combination."""
    grouping_sets = [
        [*alert_keys, *subset]
        for size in range(1, len(DIMENSIONS) + 1)
        for subset in combinations(DIMENSIONS, size)
    ]
    dimension_names = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in DIMENSIONS)
    )
    pooled_share = F.sum("pooled")
    variance = F.greatest(
        pooled_share * (1 - pooled_share) * F.max("noise"), F.lit(0.0)
    )
    slices = cells.groupingSets(grouping_sets, *alert_keys, *DIMENSIONS).agg(
        dimension_names.alias("dimensions"),
        *sum_columns("actual", "expected"),
        F.round(F.sum("explained"), 9).alias("explained"),
        F.round(F.try_divide(F.sum("change"), F.sqrt(variance)), 9).alias("surprise"),
        F.collect_list(F.struct("number", "explained", "change", "pooled")).alias(
            "cells"
        ),
    )
    preference_order = [
        F.desc("explained"),
        F.size(F.split("dimensions", ",")),
        "dimensions",
        *DIMENSIONS,
    ]
    preference = F.row_number().over(
        Window.partitionBy(*alert_keys).orderBy(preference_order)
    )
    return slices.withColumn("preference", preference)
