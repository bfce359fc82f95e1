"""Reconcile the stored outbox with the chat service's delivery receipts.

A *notification* is a distinct ``NOTIFICATION_KEYS`` value in the outbox, however often it was written. Key comparison
is exact and null-safe. Outbox rows and receipts are unioned and aggregated instead of joined, so duplicate writes and
retries of a notification are combined before any shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.addressing import format_bucket_period, format_day_period
from feedgauge.functions.clock import (
    BUCKET,
    DAY,
    HOUR,
    to_calendar_date,
    instant,
    integer_divide,
    to_slot_index,
    slot_start,
)
from feedgauge.operators.kpis import REPORT_TIME_OF_DAY
from feedgauge.operators.skew import join_lookups
from feedgauge.workspace import materialize

NOTIFICATION_KEYS = ("kind", "period", "metric", "node_id", "channel")
DELIVERED = "delivered"


@dataclass(frozen=True)
class Cadence:
    """A job schedule with interval ``every`` and daily start time ``first``. Each run covers the previous interval."""

    every: timedelta
    first: timedelta = timedelta(0)

    def times_of_day(self) -> Column:
        return F.lit(
            [
                self.first + self.every * run_index
                for run_index in range(DAY // self.every)
            ]
        )

    def period(self, due_at: Column) -> Column:
        interval_start = due_at - F.lit(self.every)
        return (
            format_day_period(to_calendar_date(interval_start))
            if self.every == DAY
            else format_bucket_period(interval_start)
        )


SCHEDULE = {
    "alert": Cadence(BUCKET),
    "feed": Cadence(DAY, REPORT_TIME_OF_DAY),
    "app": Cadence(DAY, REPORT_TIME_OF_DAY),
}


def compute_delivery_states(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return each notification's ``attempts``, ``deliveries``, and earliest ``created_at`` and ``arrived_at``.

    Duplicate receipts count once, and receipts with no matching notification are ignored.
    """
    arrived_at = F.when(F.col("outcome") == DELIVERED, F.col("delivered_at")).alias(
        "arrived_at"
    )
    return (
        outbox.select(*NOTIFICATION_KEYS, "created_at")
        .unionByName(
            receipts.select(*NOTIFICATION_KEYS, "receipt_id", arrived_at).distinct(),
            allowMissingColumns=True,
        )
        .groupBy(*NOTIFICATION_KEYS)
        .agg(
            F.min("created_at").alias("created_at"),
            F.count("receipt_id").alias("attempts"),
            F.count("arrived_at").alias("deliveries"),
            F.min("arrived_at").alias("arrived_at"),
        )
        .dropna(subset="created_at")
    )


def compute_delivery_backlog(
    outbox: DataFrame, receipts: DataFrame, as_of: datetime
) -> DataFrame:
    """Return notifications still undelivered at ``as_of``, with ``created_at, age_hours, attempts, backlog``.

    ``age_hours`` is rounded down, and ``backlog`` counts the rows with the same channel and age.
    """
    cutoff = instant(as_of)
    queue_key = F.struct("channel", "age_hours").alias("queue")
    states = compute_delivery_states(
        outbox.where(F.col("created_at") <= cutoff),
        receipts.where(F.col("delivered_at") <= cutoff),
    )
    pending = materialize(
        states.where(F.col("deliveries") == 0).select(
            *NOTIFICATION_KEYS,
            "created_at",
            integer_divide(cutoff - F.col("created_at"), HOUR).alias("age_hours"),
            "attempts"
        )
    )
    backlog_counts = materialize(
        pending.groupBy(queue_key).agg(F.count("*").alias("backlog"))
    )
    return join_lookups(
        pending.select("*", queue_key), (backlog_counts, ["queue"])
    ).drop("queue")


def audit_schedule(
    runs: DataFrame,
    outbox: DataFrame,
    receipts: DataFrame,
    schedule: Mapping[str, Cadence] = SCHEDULE,
) -> DataFrame:
    """Return one row per ``job_name`` and ``due_at`` between the scheduler's first and last recorded runs.

    ``attempts`` and ``started_at`` show whether the job ran. ``published``, ``delivered`` and ``doubled`` count the
    period's notifications that were written, delivered, and delivered more than once. ``last_arrival`` is the latest
    of their first delivery times.
    """
    run_stats = runs.groupBy("job_name", F.col("scheduled_at").alias("due_at")).agg(
        F.count("*").alias("attempts"), F.min("started_at").alias("started_at")
    )
    delivery_stats = (
        compute_delivery_states(outbox, receipts)
        .groupBy(F.col("kind").alias("job_name"), "period")
        .agg(
            F.count("*").alias("published"),
            F.count("arrived_at").alias("delivered"),
            F.count_if(F.col("deliveries") > 1).alias("doubled"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
    return (
        _generate_scheduled_runs(runs, schedule)
        .join(run_stats, ["job_name", "due_at"], "left")
        .join(delivery_stats, ["job_name", "period"], "left")
        .drop("period")
        .fillna(0)
    )


def _generate_scheduled_runs(
    runs: DataFrame, schedule: Mapping[str, Cadence]
) -> DataFrame:
    """Generate ``job_name, due_at, period`` for each expected run within the time range of ``runs``."""
    due_at = F.col("due_at")
    first_scheduled = F.col("first")
    last_scheduled = F.col("last")
    times_by_job = F.map_from_arrays(
        F.lit(list(schedule)), F.array(*map(Cadence.times_of_day, schedule.values()))
    )
    period_exprs = (
        F.when(F.col("job_name") == name, cadence.period(due_at))
        for name, cadence in schedule.items()
    )
    return (
        runs.agg(
            F.min("scheduled_at").alias("first"), F.max("scheduled_at").alias("last")
        )
        .withColumn(
            "day",
            F.explode(
                F.sequence(
                    to_slot_index(first_scheduled, DAY),
                    to_slot_index(last_scheduled, DAY),
                )
            ),
        )
        .select("*", F.explode(times_by_job).alias("job_name", "times"))
        .withColumn("time_of_day", F.explode("times"))
        .withColumn("due_at", slot_start(F.col("day"), DAY) + F.col("time_of_day"))
        .where(due_at.between(first_scheduled, last_scheduled))
        .select("job_name", due_at, F.coalesce(*period_exprs).alias("period"))
    )
