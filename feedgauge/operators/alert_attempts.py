"""Reconstruct the inputs and verdicts of every recorded alert job attempt in a single pass.

Rerunning the job per attempt would scan the logs thousands of times. Instead, the logs are pre-aggregated to counts
by the time they became visible, and the attempts are joined to those counts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.clock import (
    BUCKETS_PER_DAY,
    to_calendar_date,
    integer_divide,
    to_slot_index,
    truncate_to_slot,
)
from feedgauge.operators import bands, intraday
from feedgauge.operators.activity import has_user, sum_columns, union_with_event_flags
from feedgauge.operators.attempts import filter_to_attempt_range
from feedgauge.operators.bands import DEFAULT_DETECTOR, DetectorConfig
from feedgauge.operators.periods import aggregate_by_slot
from feedgauge.operators.series import get_latest_rows, unpivot_metrics
from feedgauge.operators.skew import join_lookups
from feedgauge.workspace import checkpoint_dataframe, materialize

_BUCKET_COUNTS = ("feed_rows", "views", "likes", "sent")
_SERIES_KEYS = ("run_id", "metric")


@dataclass(frozen=True)
class AlertAttempts:
    """Alert job attempts (``run_id, started_at``) and each bucket's incremental counts by arrival time.

    By default, an attempt evaluates only closed buckets with visible feed rows. With ``gapless`` it evaluates all
    closed buckets, zero-filling empty ones so it can detect a full outage, and adds the messenger's ``senders``.
    """

    attempts: DataFrame
    arrivals: DataFrame
    detector: DetectorConfig
    gapless: bool

    @classmethod
    def over(
        cls,
        feed: DataFrame,
        messages: DataFrame,
        attempts: DataFrame,
        detector: DetectorConfig = DEFAULT_DETECTOR,
        gapless: bool = False,
    ) -> "AlertAttempts":
        feed, messages = filter_to_attempt_range(attempts, 1, feed, messages)
        audience_logs = {"dau": feed, "senders": messages} if gapless else {"dau": feed}
        return cls(
            attempts,
            checkpoint_dataframe(
                _aggregate_arrivals(feed, messages, audience_logs, attempts)
            ),
            detector,
            gapless,
        )

    def verdicts(self) -> DataFrame:
        """Return the verdict on the latest bucket for each ``run_id`` and ``metric``."""
        points = self._points(self.attempts, self.detector.memory + 1)
        return get_latest_rows(
            bands.replay(points, _SERIES_KEYS, self.detector), _SERIES_KEYS
        )

    def charts(self, alerts: DataFrame) -> DataFrame:
        """Return the metric and centred band per alert (``alert_ts``) from the previous day on, as of its attempt."""
        alert_keys = alerts.select(*_SERIES_KEYS, F.col("ts").alias("alert_ts"))
        points = self._points(
            self.attempts.join(alert_keys, "run_id", "left_semi"), 2 * BUCKETS_PER_DAY
        )
        return bands.iqr_bands(
            points.join(alert_keys, list(_SERIES_KEYS)), _SERIES_KEYS, self.detector
        )

    def _points(self, attempts: DataFrame, num_buckets: int) -> DataFrame:
        """Return ``run_id, ts, metric, value`` for the last ``num_buckets`` buckets of each attempt."""
        buckets = (
            _get_latest_closed_buckets(attempts, num_buckets)
            if self.gapless
            else _get_latest_visible_buckets(attempts, self.arrivals, num_buckets)
        )
        is_visible = F.col("visible_at") <= F.col("started_at")
        count_cols = self.arrivals.drop("slot", "visible_at").columns
        visible_counts = (
            buckets.join(self.arrivals, "slot", "left")
            .groupBy("run_id", "slot")
            .agg(
                *(
                    F.zeroifnull(F.sum(F.when(is_visible, F.col(name)))).alias(name)
                    for name in count_cols
                )
            )
        )
        metrics = (
            (*intraday.ALERT_METRICS, "senders")
            if self.gapless
            else intraday.ALERT_METRICS
        )
        return unpivot_metrics(
            intraday.with_ts_and_ctr(visible_counts), ["run_id", "ts"], metrics
        )


def get_first_alerts(verdicts: DataFrame) -> DataFrame:
    """Deduplicate alerts by metric and bucket, keeping the first and counting alerting attempts in ``raised``."""
    details = F.struct(
        *(name for name in verdicts.columns if name not in ("metric", "ts"))
    )
    return (
        verdicts.where("is_alert")
        .groupBy("metric", "ts")
        .agg(F.min_by(details, "run_id").alias("first"), F.count("*").alias("raised"))
        .select("metric", "ts", "first.*", "raised")
    )


def reconcile_alerts(live_verdicts: DataFrame, final_verdicts: DataFrame) -> DataFrame:
    """Compare the attempts' verdicts with those from the complete logs, wherever either alerts.

    The ``outcome`` is ``confirmed`` if both alert, ``refuted`` if only an attempt did, ``missed`` if the
    attempts classified the bucket as normal, and ``unjudged`` if none evaluated it. ``live_value`` comes from the
    first alerting attempt, falling back to the first attempt.
    """
    live_summary = live_verdicts.groupBy("metric", "ts").agg(
        F.bool_or("is_alert").alias("raised"),
        F.min_by("value", F.struct(~F.col("is_alert"), "run_id")).alias("live_value"),
    )
    live_alert = F.col("raised")
    final_alert = F.col("is_alert")
    outcome = (
        F.when(live_alert & final_alert, "confirmed")
        .when(live_alert, "refuted")
        .when(~live_alert, "missed")
        .otherwise("unjudged")
    )
    return (
        final_verdicts.join(live_summary, ["metric", "ts"], "left")
        .where(live_alert | final_alert)
        .select(
            "metric",
            "ts",
            "live_value",
            F.col("value").alias("final_value"),
            outcome.alias("outcome"),
        )
    )


def _aggregate_arrivals(
    feed: DataFrame,
    messages: DataFrame,
    audience_logs: dict[str, DataFrame],
    attempts: DataFrame,
) -> DataFrame:
    """Aggregate incremental counts by bucket and ``visible_at``, giving at most a few hundred rows per bucket.

    Each user is counted when their first row arrives. Rows that arrived in the same 15-minute bucket with no
    attempt starting between them are merged, since either all or none of them were visible to any attempt.
    """
    count_cols = (*audience_logs, *_BUCKET_COUNTS)
    received_at = F.col("received_at")
    events = union_with_event_flags(feed, messages, ["received_at"])
    increments = events.select(
        truncate_to_slot("time").alias("ts"), received_at, *_BUCKET_COUNTS
    )
    for name, log in audience_logs.items():
        first_arrivals = aggregate_by_slot(
            log.where(has_user()), ["user_id"], F.min(received_at).alias("received_at")
        )
        increments = increments.unionByName(
            first_arrivals.select("ts", received_at, F.lit(1).alias(name)),
            allowMissingColumns=True,
        )

    is_outside_interval = (
        (received_at <= F.col("after")) | (received_at > F.col("through"))
    ).eqNullSafe(True)
    bucketed = increments.withColumn(
        "arrival_bucket", F.greatest("ts", truncate_to_slot(received_at))
    )

    # Attempts only read closed buckets from the current and previous day.
    return (
        join_lookups(
            bucketed,
            (_build_arrival_intervals(attempts), ["arrival_bucket"]),
            how="left",
        )
        .where(~is_outside_interval)
        .groupBy("ts", "arrival_bucket", "through")
        .agg(F.max(received_at).alias("visible_at"), *sum_columns(*count_cols))
        .where(F.datediff(to_calendar_date("visible_at"), to_calendar_date("ts")) <= 1)
        .select(to_slot_index("ts").alias("slot"), "visible_at", *count_cols)
    )


def _build_arrival_intervals(attempts: DataFrame) -> DataFrame:
    """Split buckets at attempt start times into ``arrival_bucket, after, through``. Null means unbounded."""
    interval_end = F.explode(F.array("started_at", F.lit(None))).alias("through")
    boundaries = (
        attempts.withColumn("arrival_bucket", truncate_to_slot("started_at"))
        .select("arrival_bucket", interval_end)
        .distinct()
    )
    bucket_window = Window.partitionBy("arrival_bucket").orderBy(
        F.asc_nulls_last("through")
    )
    return materialize(
        boundaries.withColumn("after", F.lag("through").over(bucket_window))
    )


def _slot_to_day(slot: Column) -> Column:
    return integer_divide(slot, BUCKETS_PER_DAY)


def _get_latest_closed_buckets(attempts: DataFrame, num_buckets: int) -> DataFrame:
    """Return ``run_id, started_at, slot`` for each attempt's latest closed buckets, from the previous day on."""
    open_slot = to_slot_index("started_at")
    first_slot = F.greatest(
        open_slot - num_buckets, (_slot_to_day(open_slot) - 1) * BUCKETS_PER_DAY
    )
    return attempts.withColumn("slot", F.explode(F.sequence(first_slot, open_slot - 1)))


def _get_latest_visible_buckets(
    attempts: DataFrame, arrivals: DataFrame, num_buckets: int
) -> DataFrame:
    """Return ``run_id, started_at, slot`` for each attempt's latest closed buckets with visible feed rows."""
    day = _slot_to_day(F.col("slot"))
    buckets_desc = F.sort_array(
        F.collect_list(F.struct("slot", "visible_at")), asc=False
    )
    buckets_by_run_day = (
        arrivals.where(F.col("feed_rows") > 0)
        .groupBy("slot")
        .agg(F.min("visible_at").alias("visible_at"))
        .withColumn("run_day", F.explode(F.array(day, day + 1)))
        .groupBy("run_day")
        .agg(buckets_desc.alias("buckets"))
    )
    open_slot = F.col("open_slot")
    visible_buckets = F.filter(
        "buckets",
        lambda b: (b.slot < open_slot) & (b.visible_at <= F.col("started_at")),
    )
    return (
        attempts.withColumn("open_slot", to_slot_index("started_at"))
        .withColumn("run_day", _slot_to_day(open_slot))
        .join(buckets_by_run_day, "run_day")
        .select(
            "run_id",
            "started_at",
            F.explode(F.slice(visible_buckets, 1, num_buckets)["slot"]).alias("slot"),
        )
    )
