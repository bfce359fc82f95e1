"""DuckDB SQL equivalents of the plans in :mod:`feedgauge.plans.nodes`, excluding message bodies."""

from feedgauge.plans.common_sql import (
    IS_ALERT,
    NODE_POINTS,
    verdicts,
    verdicts_with_settings,
)

_SERIES_KEYS = "node_id, metric"
_VERDICTS = verdicts(NODE_POINTS, _SERIES_KEYS)

CENTRED_BANDS = f"""
    SELECT node_id, metric, ts, value, q25, q75, iqr, up, down
    FROM {verdicts(NODE_POINTS, _SERIES_KEYS, centred=True)}"""

LATEST_VERDICTS = f"""
    WITH points AS (
        SELECT node_id, metric, ts, CASE WHEN isfinite(value) THEN value END AS value
        FROM metric_readings
        WHERE received_at <= '2025-04-06 11:07' AND ts >= '2025-04-05' AND ts < '2025-04-06 11:00'
        QUALIFY row_number() OVER (PARTITION BY node_id, metric, ts ORDER BY received_at DESC) = 1)
    SELECT node_id, metric, ts, value, up, down, is_alert FROM {verdicts("points", _SERIES_KEYS)}
    QUALIFY ts = max(ts) OVER (PARTITION BY node_id, metric)"""

ROUTED_ALERTS = f"""
    SELECT node_id, metric, ts, coalesce(display_name, metric) AS display_name,
        coalesce(channel, 'default') AS channel, dashboard_url,
        round_even(value * 1000, 0) / 1000 AS shown_value, pct
    FROM {_VERDICTS} LEFT JOIN metric_catalog USING (metric) WHERE is_alert"""

CONFIGURED_ALERTS = f"""
    WITH points AS (
        SELECT node_id, metric, ts, value,
            if(isfinite(fence_width) AND fence_width > 0, fence_width, 5) AS fence_width,
            if(window_rows > 0, window_rows, 5) AS window_rows
        FROM {NODE_POINTS} LEFT JOIN metric_catalog USING (metric))
    SELECT node_id, metric, ts, value, up, down, fence_width, window_rows
    FROM {verdicts_with_settings("points", _SERIES_KEYS)} WHERE is_alert"""

ALERT_EPISODES = f"""
    SELECT node_id, metric, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS alerts,
        max(if(value > up, value - up, down - value)) AS peak_excess
    FROM (
        SELECT *, count(*) FILTER (starts) OVER (PARTITION BY node_id, metric ORDER BY ts) AS episode
        FROM (
            SELECT *, ts > lag(ts) OVER (PARTITION BY node_id, metric ORDER BY ts) + INTERVAL 1 HOUR AS starts
            FROM {_VERDICTS} WHERE is_alert))
    GROUP BY node_id, metric, episode"""

EWMA_VERDICTS = f"""
    WITH RECURSIVE points AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY node_id, metric ORDER BY ts) AS place
        FROM {NODE_POINTS} WHERE value IS NOT NULL),
    walk AS (
        SELECT *, NULL::DOUBLE AS expected, NULL::DOUBLE AS spread, value AS m, 0::DOUBLE AS v
        FROM points WHERE place = 1
        UNION ALL
        SELECT p.*, m, sqrt(v), m + 0.2 * (p.value - m), 0.8 * (v + 0.2 * (p.value - m) * (p.value - m))
        FROM walk w JOIN points p ON (p.node_id, p.metric, p.place) = (w.node_id, w.metric, w.place + 1))
    SELECT node_id, metric, ts, value, expected, spread,
        place > 5 AND abs(value - expected) > 5 * spread + 1e-9 AS is_alert
    FROM walk"""

TRIMMED_BASELINES = f"""
    WITH RECURSIVE passes AS (
        SELECT node_id, metric, 0 AS rounds, count(*) AS points, list(value) AS rest
        FROM {NODE_POINTS} WHERE value IS NOT NULL GROUP BY node_id, metric
        UNION ALL
        SELECT node_id, metric, rounds + 1, points, trimmed
        FROM (
            SELECT *, [x FOR x IN rest
                       IF x BETWEEN q25 - 5 * (q75 - q25) - 1e-9 AND q75 + 5 * (q75 - q25) + 1e-9] AS trimmed
            FROM (
                SELECT *, list_aggregate(rest, 'quantile_cont', 0.25) AS q25,
                    list_aggregate(rest, 'quantile_cont', 0.75) AS q75
                FROM passes))
        WHERE len(trimmed) < len(rest))
    SELECT node_id, metric, rounds, len(rest) AS kept, points - len(rest) AS removed,
        list_aggregate(rest, 'quantile_cont', 0.25) AS q25, list_aggregate(rest, 'quantile_cont', 0.75) AS q75,
        list_avg(rest) AS mean_value
    FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY node_id, metric)"""

STUCK_GAUGES = f"""
    SELECT node_id, metric, value, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS points, value = 0 AS is_idle
    FROM (
        SELECT *, count(*) FILTER (starts) OVER (PARTITION BY node_id, metric ORDER BY ts) AS run
        FROM (
            SELECT *, value <> lag(value) OVER (PARTITION BY node_id, metric ORDER BY ts) AS starts
            FROM {NODE_POINTS} WHERE value IS NOT NULL))
    GROUP BY node_id, metric, value, run HAVING points >= 8"""

FLEET_OUTLIERS = f"""
    SELECT node_id, metric, ts, value, nodes, q75 + 5 * (q75 - q25) AS up, q25 - 5 * (q75 - q25) AS down
    FROM (
        SELECT *, count(value) OVER peers AS nodes,
            quantile_cont(value, 0.25) OVER peers AS q25, quantile_cont(value, 0.75) OVER peers AS q75
        FROM {NODE_POINTS} WINDOW peers AS (PARTITION BY metric, ts))
    WHERE nodes >= 5 AND {IS_ALERT}"""
