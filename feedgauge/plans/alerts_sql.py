"""DuckDB reference queries for :mod:`feedgauge.plans.alerts`."""

from feedgauge.plans.common_sql import (
    BUCKET,
    FEED_COUNTS,
    HISTORY_FILTER,
    HISTORY_GRID,
    IS_ALERT,
    bucket_metrics,
    unpivot,
    verdicts,
    verdicts_with_settings,
    where,
)


def _points(condition: str = "true") -> str:
    feed = where("feed_actions", condition)
    messages = where("message_actions", condition)
    return unpivot(bucket_metrics(feed, messages), "ts")


_RECENT_POINTS = _points("time >= '2025-04-05' AND time < '2025-04-06 11:00'")

LATEST_BUCKET_VERDICTS = f"""
    SELECT metric, ts, value, up, down, is_alert, pct FROM {verdicts(_RECENT_POINTS)}
    QUALIFY ts = max(ts) OVER ()"""

ALERT_CHARTS = f"""
    SELECT 'alert' AS kind, strftime(latest, '%Y%m%d%H%M') AS period, metric AS panel,
        unnest(['metric', 'up', 'down']) AS series, ts AS x, unnest([value, up, down]) AS y
    FROM (
        SELECT *, max(ts) OVER () AS latest FROM {verdicts(_RECENT_POINTS, centred=True)}
        QUALIFY arg_max(is_alert, ts) OVER (PARTITION BY metric))"""


def _rows_visible_to_attempts(log_table: str) -> str:
    return f"""(
        SELECT run_id, {log_table}.*
        FROM (
            SELECT *, unnest([started_at::DATE, started_at::DATE - 1]) AS day
            FROM job_runs WHERE job_name = 'alert')
        JOIN {log_table} ON time::DATE = day
        WHERE received_at <= started_at AND time < time_bucket(INTERVAL 15 MINUTE, started_at))"""


_ATTEMPT_BUCKETS = bucket_metrics(
    _rows_visible_to_attempts("feed_actions"),
    _rows_visible_to_attempts("message_actions"),
    "run_id",
)

_ATTEMPT_VERDICTS = f"""(
    SELECT * FROM {verdicts(unpivot(_ATTEMPT_BUCKETS, "run_id, ts"), "run_id, metric")}
    QUALIFY ts = max(ts) OVER (PARTITION BY run_id))"""

ALERTS_OF_ALL_ATTEMPTS = f"""
    SELECT metric, ts, arg_min(value, run_id) AS value, min(run_id) AS run_id, count(*) AS raised
    FROM {_ATTEMPT_VERDICTS} WHERE is_alert GROUP BY metric, ts"""

CHARTS_OF_ALL_ALERTS = f"""
    WITH points AS {verdicts(unpivot(_ATTEMPT_BUCKETS, "run_id, ts"), "run_id, metric", centred=True)},
    alerts AS (
        SELECT metric, ts, min(run_id) AS run_id
        FROM (FROM points QUALIFY ts = max(ts) OVER (PARTITION BY run_id)) WHERE is_alert GROUP BY metric, ts)
    SELECT metric, alerts.ts, run_id, points.ts AS x, value, up, down FROM alerts JOIN points USING (metric, run_id)"""

_GAP_FILLED_ATTEMPT_BUCKETS = f"""(
    WITH grid AS (
        SELECT run_id, started_at, unnest(range(
            (started_at::DATE - 1)::TIMESTAMP, time_bucket(INTERVAL 15 MINUTE, started_at), INTERVAL 15 MINUTE)) AS ts
        FROM job_runs WHERE job_name = 'alert')
    SELECT *, likes::DOUBLE / nullif(views, 0) AS ctr
    FROM (
        SELECT run_id, ts, {FEED_COUNTS}
        FROM grid LEFT JOIN feed_actions ON {BUCKET} = ts AND received_at <= started_at GROUP BY 1, 2)
    JOIN (
        SELECT run_id, ts, count(receiver_id) AS sent, count(DISTINCT user_id) AS senders
        FROM grid LEFT JOIN message_actions ON {BUCKET} = ts AND received_at <= started_at GROUP BY 1, 2
    ) USING (run_id, ts))"""

GAP_FILLED_ALERTS_OF_ALL_ATTEMPTS = f"""
    WITH points AS {unpivot(_GAP_FILLED_ATTEMPT_BUCKETS, "run_id, ts", "dau likes views ctr sent senders")}
    SELECT metric, ts, run_id, value, up, down
    FROM (FROM {verdicts("points", "run_id, metric")} QUALIFY ts = max(ts) OVER (PARTITION BY run_id))
    WHERE is_alert QUALIFY run_id = min(run_id) OVER (PARTITION BY metric, ts)"""

ALERT_REVISIONS = f"""
    SELECT metric, ts, live.value AS live_value, final.value AS final_value,
        CASE WHEN live.is_alert THEN if(final.is_alert, 'confirmed', 'refuted')
             WHEN live.run_id IS NULL THEN 'unjudged' ELSE 'missed' END AS outcome
    FROM {verdicts(_points())} final
    LEFT JOIN (
        SELECT * FROM {_ATTEMPT_VERDICTS}
        QUALIFY row_number() OVER (PARTITION BY metric, ts ORDER BY is_alert DESC, run_id) = 1
    ) live USING (metric, ts)
    WHERE live.is_alert OR final.is_alert"""

BUCKET_METRICS = f"""
    SELECT ts, ts::DATE AS date, strftime(ts, '%H:%M') AS hm, dau, likes, views, ctr, sent
    FROM {bucket_metrics()} ORDER BY ts"""

BUCKET_SENDERS = f"""
    SELECT {BUCKET} AS ts, count(DISTINCT user_id) AS senders, count(receiver_id) AS sent
    FROM message_actions WHERE time IS NOT NULL GROUP BY 1"""

RUNNING_PACE = f"""
    WITH spans AS (
        SELECT ts, days_back,
            count(DISTINCT user_id) FILTER (time < span_end) AS users,
            count(*) FILTER (time < span_end AND action = 'view') AS views
        FROM (
            SELECT *, ts + INTERVAL 15 MINUTE - to_days(days_back) AS span_end
            FROM (SELECT DISTINCT {BUCKET} AS ts, unnest([0, 1]) AS days_back FROM feed_actions))
        JOIN feed_actions ON time::DATE = ts::DATE - days_back
        GROUP BY 1, 2)
    SELECT today.ts, today.users AS users_so_far, today.views AS views_so_far,
        before.users AS previous_users, before.views AS previous_views
    FROM spans today LEFT JOIN spans before ON before.ts = today.ts AND before.days_back = 1
    WHERE today.days_back = 0"""

BUCKET_DEVIATIONS = f"""
    SELECT metric, ts, value, round_even(value * 1000, 0) / 1000 AS shown_value, previous, pct
    FROM {verdicts(_points())}"""

BUCKET_VERDICTS = (
    f"SELECT metric, ts, value, up, down, is_alert FROM {verdicts(_points())}"
)

SEASONAL_VERDICTS = f"""
    WITH points AS {_points()},
    baselines AS (
        SELECT p.metric, p.ts, p.value, count(b.value) AS baseline_points,
            quantile_cont(b.value, 0.25) AS q25, quantile_cont(b.value, 0.75) AS q75
        FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS days_back FROM points) p
        LEFT JOIN points b ON b.metric = p.metric AND b.ts = p.ts - to_days(days_back)
        GROUP BY ALL)
    SELECT metric, ts, value, baseline_points,
        if(baseline_points >= 5, q75 + 5 * (q75 - q25), NULL) AS up,
        if(baseline_points >= 5, q25 - 5 * (q75 - q25), NULL) AS down,
        {IS_ALERT} AS is_alert
    FROM baselines"""

_GAP_FILLED_BUCKETS = f"""(
    SELECT *, likes::DOUBLE / nullif(views, 0) AS ctr
    FROM (SELECT ts, {FEED_COUNTS} FROM {HISTORY_GRID} LEFT JOIN feed_actions ON {BUCKET} = ts GROUP BY 1)
    JOIN (
        SELECT ts, count(receiver_id) AS sent, count(DISTINCT user_id) AS senders
        FROM {HISTORY_GRID} LEFT JOIN message_actions ON {BUCKET} = ts GROUP BY 1
    ) USING (ts))"""

GAP_FILLED_VERDICTS = f"""
    SELECT metric, ts, value, up, down, is_alert
    FROM {verdicts(unpivot(_GAP_FILLED_BUCKETS, "ts", "dau likes views ctr sent senders"))}"""

SLICE_ALERTS = f"""
    SELECT os, country, metric, ts, value, up, down
    FROM {verdicts(unpivot(bucket_metrics(keys="os country"), "os, country, ts"), "os, country, metric")}
    WHERE is_alert"""

SLICE_CONTRIBUTIONS = f"""
    WITH alerts AS (
        SELECT ts, value - previous AS move, unnest([ts, previous_ts]) AS compared
        FROM (SELECT *, lag(ts) OVER (ORDER BY ts) AS previous_ts FROM {verdicts(_points())} WHERE metric = 'views')
        WHERE is_alert),
    viewed AS (
        SELECT {BUCKET} AS compared, unnest(['os', 'country', 'app_version']) AS dimension,
            unnest([os, country, app_version]) AS slice
        FROM feed_actions WHERE action = 'view')
    SELECT ts, dimension, slice,
        count(*) FILTER (compared = ts) AS views, count(*) FILTER (compared < ts) AS previous_views,
        views - previous_views AS delta, delta / nullif(move, 0) + 0.0 AS share
    FROM alerts JOIN viewed USING (compared) GROUP BY ts, dimension, slice, move"""

DETECTOR_BACKTEST = f"""
    WITH settings AS (
        SELECT fence_width, unnest([5, 8, 12]) AS window_rows
        FROM (SELECT unnest([1.5, 3, 5]::DOUBLE[]) AS fence_width)),
    trials AS (SELECT * FROM {_points(HISTORY_FILTER)}, settings),
    buckets AS (
        SELECT fence_width, window_rows, ts, bool_or(is_alert) AS is_flagged,
            EXISTS (
                SELECT 1 FROM incident_labels WHERE started_at < ts + INTERVAL 15 MINUTE AND ended_at > ts
            ) AS is_marked
        FROM {verdicts_with_settings("trials", "fence_width, window_rows, metric")} GROUP BY 1, 2, 3)
    SELECT *, row_number() OVER (ORDER BY f1 DESC, fence_width DESC, window_rows) = 1 AS chosen
    FROM (
        SELECT fence_width, window_rows,
            count(*) FILTER (is_flagged) AS flagged, count(*) FILTER (is_marked) AS marked,
            count(*) FILTER (is_flagged AND is_marked) AS hits,
            coalesce(2 * hits / nullif(flagged + marked, 0), 0) AS f1
        FROM settings LEFT JOIN buckets USING (fence_width, window_rows) GROUP BY 1, 2)"""

DETECTION_DELAYS = f"""
    SELECT incident_id, kind, started_at, end_assumed, count(ts) AS alerts,
        first(metric ORDER BY ts, metric) AS first_metric,
        (epoch_us(min(ts)) - epoch_us(started_at)) / 6e7 + 15 AS minutes_to_detect
    FROM (SELECT *, (ended_at > started_at) IS NOT TRUE AS end_assumed FROM incident_labels)
    LEFT JOIN (SELECT * FROM {verdicts(_points())} WHERE is_alert)
        ON started_at < ts + INTERVAL 15 MINUTE AND (end_assumed OR ts < ended_at)
    GROUP BY 1, 2, 3, 4"""

ACCOUNT_CONTRIBUTIONS = f"""
    WITH alerts AS (
        SELECT metric, ts, lag(ts) OVER series AS previous_ts, value - lag(value) OVER series AS move
        FROM ({BUCKET_VERDICTS}) WINDOW series AS (PARTITION BY metric ORDER BY ts) QUALIFY is_alert),
    counted AS (
        SELECT action || 's' AS metric, user_id, {BUCKET} AS bucket FROM feed_actions WHERE action IN ('view', 'like')
        UNION ALL
        SELECT 'sent', user_id, {BUCKET} FROM message_actions WHERE receiver_id IS NOT NULL),
    movers AS (
        SELECT metric, ts, user_id, count(*) FILTER (bucket = ts) AS events,
            count(*) FILTER (bucket = previous_ts) AS previous_events,
            events - previous_events AS delta, delta / nullif(move, 0) AS share
        FROM (SELECT *, unnest([ts, previous_ts]) AS bucket FROM alerts) JOIN counted USING (metric, bucket)
        WHERE user_id IS NOT NULL GROUP BY metric, ts, move, user_id)
    SELECT metric, ts, row_number() OVER (PARTITION BY metric, ts ORDER BY share DESC, user_id)::INTEGER AS place,
        user_id, events, previous_events, delta, share
    FROM movers WHERE share > 0 QUALIFY place <= 3"""
