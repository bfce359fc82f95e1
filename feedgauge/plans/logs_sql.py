"""DuckDB SQL equivalents of the plans in :mod:`feedgauge.plans.logs`."""

from feedgauge.plans.common_sql import (
    LOGS_UNION,
    BUCKET,
    FEED_COUNTS,
    HISTORY_FILTER,
    HISTORY_GRID,
    daily_kpis,
    ratio,
)

VALIDATED_LINES = r"""(
    WITH objects AS (
        SELECT DISTINCT *, if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL) AS object
        FROM collector_lines),
    texts AS (
        SELECT *, object ->> '$.user_id' AS user_text, object ->> '$.time' AS time_text,
            if(topic = 'message', object ->> '$.receiver_id', NULL) AS receiver_text,
            if(topic = 'feed', object ->> '$.action', NULL) AS action
        FROM objects),
    typed AS (
        SELECT *,
            if(regexp_full_match(user_text, '-?\d+'), TRY_CAST(user_text AS BIGINT), NULL) AS user_id,
            if(regexp_full_match(receiver_text, '-?\d+'), TRY_CAST(receiver_text AS BIGINT), NULL) AS receiver_id,
            try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS time
        FROM texts)
    SELECT *, CASE
        WHEN topic IS NULL OR topic NOT IN ('feed', 'message') THEN 'bad_topic'
        WHEN object IS NULL THEN 'bad_json'
        WHEN (year(time) > 0 AND strftime(time, '%Y-%m-%d %H:%M:%S') = time_text) IS NOT TRUE THEN 'bad_time'
        WHEN user_text IS NOT NULL AND user_id IS NULL THEN 'bad_id'
        WHEN receiver_text IS NOT NULL AND receiver_id IS NULL THEN 'bad_id'
        ELSE 'ok' END AS status
    FROM typed)"""

LINE_OUTCOMES = f"""
    SELECT line_id, topic, status,
        if(status = 'ok', user_id, NULL) AS user_id, if(status = 'ok', action, NULL) AS action,
        if(status = 'ok', receiver_id, NULL) AS receiver_id, if(status = 'ok', time, NULL) AS time
    FROM {VALIDATED_LINES}"""

CLICKSTREAM_KPIS = f"""
    WITH feed AS (SELECT user_id, ts AS time, if(event_type = 'click', 'like', event_type) AS action FROM events)
    SELECT * FROM {daily_kpis("feed")}"""

CLEANED_KPIS = f"""
    SELECT time::DATE AS day, count(*) AS events, (sum(copies) - count(*))::BIGINT AS removed,
        {FEED_COUNTS}, {ratio("likes", "views")} AS ctr
    FROM (
        SELECT user_id, post_id, time,
            translate(trim(action, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS action,
            count(*) AS copies
        FROM feed_actions WHERE time IS NOT NULL GROUP BY 1, 2, 3, 4)
    GROUP BY 1"""


def _build_quality_query(log_name: str, table: str, invalid_condition: str) -> str:
    return f"""
        SELECT '{log_name}' AS log_name, received_at::DATE AS arrival_day, count(*) AS row_count,
            count(*) - count(user_id) AS null_user, count(*) - count(time) AS null_time,
            count(*) FILTER ({invalid_condition}) AS odd_rows, count(*) FILTER (time > received_at) AS future_rows,
            count(*) FILTER (received_at > time + INTERVAL 15 MINUTE) AS late_rows,
            count(*) - count(DISTINCT whole_row) AS repeated_rows
        FROM {table} whole_row GROUP BY 2"""


LOG_QUALITY = f"""
    {_build_quality_query("feed", "feed_actions", "action IS NULL OR action NOT IN ('view', 'like')")}
    UNION ALL
    {_build_quality_query("message", "message_actions", "receiver_id IS NULL")}"""

ACTIVITY_GAPS = f"""
    WITH active AS (SELECT DISTINCT log_name, country, {BUCKET} AS ts FROM {LOGS_UNION} WHERE {HISTORY_FILTER}),
    silent AS (
        SELECT * FROM (SELECT DISTINCT log_name, country FROM active), {HISTORY_GRID}
        EXCEPT SELECT * FROM active)
    SELECT log_name, country, min(ts) AS gap_start, max(ts) + INTERVAL 15 MINUTE AS gap_end, count(*) AS buckets
    FROM (
        SELECT *, ts - to_minutes(15 * row_number() OVER (PARTITION BY log_name, country ORDER BY ts)) AS run
        FROM silent)
    GROUP BY log_name, country, run"""
