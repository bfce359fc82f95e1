"""Gap-based sessionization for user sessions and alert episodes."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.clock import HOUR, truncate_to_slot
from feedgauge.operators.activity import is_like, is_view
from feedgauge.operators.task_sizes import compute_num_partitions

# An aggregate function that can merge its own partial results, such as a sum, and its input column.
Measure = tuple[Callable[[Column], Column], Column]


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    gap: timedelta,
    measures: Mapping[str, Measure],
    num_partitions: int | None = None,
) -> DataFrame:
    """Group each key's rows into sessions in which consecutive rows are at most ``gap`` apart.

    Returns one row per session with ``keys``, ``first_<time_column>``, ``last_<time_column>`` and the
    measures. Rows in a slot of width ``gap`` always share a session, so they are aggregated before the
    shuffle. The window that links slots then sees at most one row per slot, even for hot keys. When
    there are many slots, use ``num_partitions`` to set the parallelism of that window.
    """
    start_column = f"first_{time_column}"
    end_column = f"last_{time_column}"
    slots = df.groupBy(*keys, truncate_to_slot(time_column, gap)).agg(
        F.min(time_column).alias(start_column),
        F.max(time_column).alias(end_column),
        *(agg_func(value).alias(name) for name, (agg_func, value) in measures.items()),
    )
    if num_partitions is not None:
        slots = slots.repartition(num_partitions, *keys)
    key_window = Window.partitionBy(*keys).orderBy(start_column)
    exceeds_gap = F.col(start_column) - F.lag(end_column).over(key_window) > F.lit(gap)
    session_slots = slots.withColumn("starts", exceeds_gap).withColumn(
        "run", F.count_if("starts").over(key_window)
    )
    sessions = session_slots.groupBy(*keys, "run").agg(
        F.min(start_column).alias(start_column),
        F.max(end_column).alias(end_column),
        *(
            agg_func(F.col(name)).alias(name)
            for name, (agg_func, _) in measures.items()
        ),
    )
    return sessions.drop("run")


def feed_sessions(feed: DataFrame, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Return ``user_id, first_time, last_time, events, views, likes`` for each feed session."""
    measures = {
        "events": (F.sum, F.lit(1)),
        "views": (F.sum, F.when(is_view(), 1).otherwise(0)),
        "likes": (F.sum, F.when(is_like(), 1).otherwise(0)),
    }
    return sessionize(
        feed.dropna(subset=["user_id", "time"]),
        ["user_id"],
        "time",
        gap,
        measures,
        compute_num_partitions(feed),
    )


def merge_alert_episodes(
    verdicts: DataFrame, keys: Sequence[str], gap: timedelta = HOUR
) -> DataFrame:
    """Merge each series' alerts into episodes, so that an ongoing incident produces a single notification.

    ``peak_excess`` is the maximum distance by which a value fell outside its band.
    """
    excess = F.greatest(F.col("value") - F.col("up"), F.col("down") - F.col("value"))
    measures = {"alerts": (F.sum, F.lit(1)), "peak_excess": (F.max, excess)}
    return sessionize(verdicts.where("is_alert"), keys, "ts", gap, measures)
