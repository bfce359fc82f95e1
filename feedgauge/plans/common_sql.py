"""DuckDB SQL fragments shared by the ``*_sql`` modules. Table arguments accept a table name or a subquery."""

FEED_COUNTS = """
    count(DISTINCT user_id) AS dau,
    count(*) FILTER (action = 'view') AS views,
    count(*) FILTER (action = 'like') AS likes"""

LOGS_UNION = """(
    SELECT 'feed' AS log_name, user_id, time, country, received_at FROM feed_actions
    UNION ALL
    SELECT 'message', user_id, time, country, received_at FROM message_actions)"""

NODE_POINTS = """(
    SELECT node_id, metric, ts, CASE WHEN isfinite(value) THEN value END AS value
    FROM metric_readings
    QUALIFY row_number() OVER (PARTITION BY node_id, metric, ts ORDER BY received_at DESC) = 1)"""

BUCKET = "time_bucket(INTERVAL 15 MINUTE, time)"
HISTORY_FILTER = "time >= TIMESTAMP '2025-03-03' AND time < TIMESTAMP '2025-04-07'"
HISTORY_GRID = (
    "range(TIMESTAMP '2025-03-03', TIMESTAMP '2025-04-07', INTERVAL 15 MINUTE) grid(ts)"
)
IS_ALERT = "coalesce(value > up + 1e-9 OR value < down - 1e-9, false)"
DEVIATION = (
    "round_even((value - previous) * 100 / nullif(previous, 0) * 100, 0) / 100 + 0.0"
)


def ratio(numerator: str, denominator: str) -> str:
    """Build a ratio expression, rounded half to even to three decimal places and null if the denominator is zero."""
    return (
        f"round_even({numerator}::DOUBLE / nullif({denominator}, 0) * 1000, 0) / 1000"
    )


def where(table: str, condition: str) -> str:
    """Build a subquery that filters ``table`` by ``condition``."""
    return f"(SELECT * FROM {table} WHERE {condition})"


def unpivot(
    table: str, id_columns: str, metrics: str = "dau likes views ctr sent"
) -> str:
    """Build a subquery that unpivots the space-separated metric columns into ``id_columns, metric, value``."""
    metric_names = metrics.split()
    values = ", ".join(f"{name}::DOUBLE" for name in metric_names)
    return f"(SELECT {id_columns}, unnest({metric_names}) AS metric, unnest([{values}]) AS value FROM {table})"


def daily_kpis(feed: str = "feed_actions") -> str:
    """Build a subquery for the daily feed KPIs: ``day, dau, views, likes, ctr``."""
    return f"""(
        SELECT time::DATE AS day, {FEED_COUNTS}, {ratio("likes", "views")} AS ctr
        FROM {feed} WHERE time IS NOT NULL GROUP BY 1)"""


def bucket_metrics(
    feed: str = "feed_actions", messages: str = "message_actions", keys: str = ""
) -> str:
    """Build a subquery for the five alert metrics per bucket with feed rows, grouped by space-separated ``keys``."""
    key_columns = "".join(f"{key}, " for key in keys.split())
    join_conditions = "".join(
        f" AND f.{key} IS NOT DISTINCT FROM m.{key}" for key in keys.split()
    )
    return f"""(
        SELECT f.*, likes::DOUBLE / nullif(views, 0) AS ctr, coalesce(sent, 0) AS sent
        FROM (SELECT {key_columns}{BUCKET} AS ts, {FEED_COUNTS} FROM {feed} WHERE time IS NOT NULL GROUP BY ALL) f
        LEFT JOIN (SELECT {key_columns}{BUCKET} AS ts, count(receiver_id) AS sent FROM {messages} GROUP BY ALL) m
            ON f.ts = m.ts{join_conditions})"""


def verdicts(points: str, keys: str = "metric", centred: bool = False) -> str:
    """Build a subquery that adds each point's quartiles, band, verdict and deviation, using the default settings."""
    return f"""(
        SELECT *, {IS_ALERT} AS is_alert, {DEVIATION} AS pct
        FROM (
            SELECT *, q75 - q25 AS iqr,
                avg(q75 + 5 * (q75 - q25)) OVER nearby AS up,
                avg(q25 - 5 * (q75 - q25)) OVER nearby AS down
            FROM (
                SELECT *, lag(value) OVER (PARTITION BY {keys} ORDER BY ts) AS previous,
                    if(count(value) OVER earlier = 5, quantile_cont(value, 0.25) OVER earlier, NULL) AS q25,
                    if(count(value) OVER earlier = 5, quantile_cont(value, 0.75) OVER earlier, NULL) AS q75
                FROM {points}
                WINDOW earlier AS (PARTITION BY {keys} ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
            WINDOW nearby AS (
                PARTITION BY {keys} ORDER BY ts ROWS BETWEEN 2 PRECEDING AND {2 * centred} FOLLOWING)))"""


def verdicts_with_settings(points: str, keys: str) -> str:
    """Build a subquery for the trailing-window detector, reading ``fence_width`` and ``window_rows`` from each row."""
    return f"""(
        SELECT *, {IS_ALERT} AS is_alert
        FROM (
            SELECT *,
                avg(q75 + fence_width * (q75 - q25)) FILTER (complete) OVER nearby AS up,
                avg(q25 - fence_width * (q75 - q25)) FILTER (complete) OVER nearby AS down
            FROM (
                SELECT *, count(value) OVER earlier = window_rows AS complete,
                    quantile_cont(value, 0.25) OVER earlier AS q25,
                    quantile_cont(value, 0.75) OVER earlier AS q75
                FROM {points}
                WINDOW earlier AS (
                    PARTITION BY {keys} ORDER BY ts ROWS BETWEEN window_rows PRECEDING AND 1 PRECEDING))
            WINDOW nearby AS (
                PARTITION BY {keys} ORDER BY ts ROWS BETWEEN window_rows // 2 PRECEDING AND CURRENT ROW)))"""
