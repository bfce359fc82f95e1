"""DuckDB SQL equivalents of the plans in :mod:`feedgauge.plans.reports`, excluding message bodies and images."""

from feedgauge.plans.common_sql import (
    LOGS_UNION,
    FEED_COUNTS,
    bucket_metrics,
    daily_kpis,
    unpivot,
    ratio,
)
from feedgauge.plans.daily_sql import ORIGINAL_CHANGE_LABELS

_LAST_WEEK_FILTER = "day BETWEEN DATE '2025-03-30' AND DATE '2025-04-05'"

YESTERDAYS_CHANGES = (
    f"SELECT * FROM ({ORIGINAL_CHANGE_LABELS}) WHERE day = DATE '2025-04-05'"
)

FEED_CHART = f"""
    SELECT 'feed' AS kind, '20250405' AS period, metric AS panel,
        MAP {{'views': 'Views', 'likes': 'Likes', 'dau': 'Active users', 'ctr': 'Click-through rate'}}[metric]
            AS series,
        day::TIMESTAMP AS x, value AS y
    FROM {unpivot(daily_kpis(), "day", "views likes dau ctr")} WHERE {_LAST_WEEK_FILTER}"""

_APP_WEEK = f"""(
    SELECT day, nullif(members, 0) AS shared, nullif(feed_users - members, 0) AS feed_only,
        if(has_feed, {ratio("feed_users", "senders")}, NULL) AS user_ratio,
        if(has_feed, {ratio("feed_events", "messages")}, NULL) AS event_ratio,
        {ratio("feed_events", "feed_users")} AS feed_per_user,
        {ratio("messages", "senders")} AS messages_per_user
    FROM (
        SELECT time::DATE AS day, bool_or(in_feed) AS has_feed,
            count(DISTINCT user_id) FILTER (in_feed) AS feed_users,
            count(DISTINCT user_id) FILTER (in_feed AND is_member) AS members,
            count(DISTINCT user_id) FILTER (NOT in_feed) AS senders,
            count(user_id) FILTER (in_feed) AS feed_events,
            count(user_id) FILTER (NOT in_feed) AS messages
        FROM (
            SELECT *, log_name = 'feed' AS in_feed,
                user_id IN (SELECT user_id FROM message_actions WHERE time < '2025-04-06 11:00') AS is_member
            FROM {LOGS_UNION})
        GROUP BY 1)
    WHERE {_LAST_WEEK_FILTER})"""

LATEST_APP_METRICS = f"SELECT * FROM {_APP_WEEK} ORDER BY day DESC LIMIT 1"

_APP_PANELS = "shared feed_only user_ratio event_ratio feed_per_user messages_per_user"

APP_CHART = f"""
    SELECT 'app' AS kind, '20250405' AS period, metric AS panel,
        MAP {{
            'shared': 'Users of both feed and messenger', 'feed_only': 'Users of the feed only',
            'user_ratio': 'Feed users per messenger user', 'event_ratio': 'Feed events per message',
            'feed_per_user': 'Events per feed user', 'messages_per_user': 'Messages per sender'
        }}[metric] AS series,
        day::TIMESTAMP AS x, value AS y
    FROM {unpivot(_APP_WEEK, "day", _APP_PANELS)}"""

FINAL_DIGESTS = """
    SELECT kind, strftime(day, '%Y%m%d') AS period, run_id, attempts,
        (SELECT count(DISTINCT f.user_id) FROM feed_actions f
         WHERE f.time::DATE = day AND f.received_at <= started_at AND (kind = 'feed' OR f.user_id IN (
            SELECT m.user_id FROM message_actions m WHERE m.received_at <= started_at AND m.time < started_at))
        ) AS users,
        'html' AS format, true AS silent
    FROM (
        SELECT job_name AS kind, started_at::DATE - 1 AS day, run_id, started_at,
            count(*) OVER (PARTITION BY kind, day) AS attempts
        FROM job_runs WHERE job_name IN ('feed', 'app')
        QUALIFY row_number() OVER (PARTITION BY kind, day ORDER BY started_at DESC, run_id DESC) = 1)"""

DIGEST_CHART_POINTS = f"""
    WITH winners AS (
        SELECT job_name AS kind, started_at::DATE - 1 AS report_day, run_id, started_at
        FROM job_runs WHERE job_name IN ('feed', 'app')
        QUALIFY row_number() OVER (PARTITION BY kind, report_day ORDER BY started_at DESC, run_id DESC) = 1),
    seen AS (
        SELECT *, EXISTS (
            FROM message_actions m WHERE m.user_id = e.user_id AND m.received_at <= started_at AND m.time < started_at
        ) AS is_member
        FROM (SELECT *, report_day - unnest([0, 1, 2, 3, 4, 5, 6]) AS day FROM winners)
        JOIN (
            SELECT *, true AS in_feed FROM feed_actions
            UNION ALL BY NAME SELECT *, false AS in_feed FROM message_actions
        ) e ON time::DATE = day AND received_at <= started_at),
    counts AS (
        SELECT kind, run_id, day, bool_or(in_feed) AS has_feed, count(DISTINCT user_id) FILTER (in_feed) AS dau,
            count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
            count(DISTINCT user_id) FILTER (in_feed AND is_member) AS members,
            count(DISTINCT user_id) FILTER (NOT in_feed) AS senders,
            count(user_id) FILTER (in_feed) AS feed_events, count(user_id) FILTER (NOT in_feed) AS messages
        FROM seen GROUP BY 1, 2, 3),
    figures AS (
        SELECT *, {ratio("likes", "views")} AS ctr, nullif(members, 0) AS shared, nullif(dau - members, 0) AS feed_only,
            if(has_feed, {ratio("dau", "senders")}, NULL) AS user_ratio,
            if(has_feed, {ratio("feed_events", "messages")}, NULL) AS event_ratio,
            {ratio("feed_events", "dau")} AS feed_per_user, {ratio("messages", "senders")} AS messages_per_user
        FROM counts WHERE has_feed OR kind = 'app'),
    points AS (
        FROM {unpivot("figures", "kind, run_id, day", "dau views likes ctr")} WHERE kind = 'feed'
        UNION ALL FROM {unpivot("figures", "kind, run_id, day", _APP_PANELS)} WHERE kind = 'app')
    SELECT kind, strftime(report_day, '%Y%m%d') AS period, run_id,
        coalesce(list({{'panel': metric, 'day': day, 'y': value}} ORDER BY metric, day) FILTER (day NOTNULL), [])
            AS points
    FROM winners LEFT JOIN points USING (kind, run_id) GROUP BY 1, 2, 3"""


def _at_last_intraday_refresh(table: str) -> str:
    return f"""(
        SELECT *, CASE WHEN time >= '2025-04-05' THEN TIMESTAMP '2025-04-06 11:07'
                       WHEN time >= '2025-04-04' THEN TIMESTAMP '2025-04-05 11:07'
                       ELSE TIMESTAMP '2025-04-04 11:07' END AS refreshed_at
        FROM {table} WHERE received_at <= refreshed_at AND time < '2025-04-06 11:00')"""


_REFRESHED_BUCKETS = bucket_metrics(
    _at_last_intraday_refresh("feed_actions"),
    _at_last_intraday_refresh("message_actions"),
    "refreshed_at",
)

REFRESHED_INTRADAY_TABLE = f"""
    SELECT ts, ts::DATE AS date, dau, likes, views, ctr, sent, refreshed_at FROM {_REFRESHED_BUCKETS}"""

_LAST_DAILY_REFRESH = """
    CASE WHEN time >= '2025-04-06' THEN NULL
         WHEN time >= '2025-03-30' THEN TIMESTAMP '2025-04-06 11:00'
         WHEN time >= '2025-03-26' THEN TIMESTAMP '2025-04-02 11:00'
         WHEN time IS NOT NULL THEN TIMESTAMP '2025-03-30 11:00' END"""

REFRESHED_DAILY_TABLE = f"""
    WITH feed AS (SELECT *, {_LAST_DAILY_REFRESH} AS refreshed_at FROM feed_actions),
    feed_days AS (
        SELECT time::DATE AS day, refreshed_at, {FEED_COUNTS}, count(user_id) AS feed_events,
            count(DISTINCT user_id) FILTER (is_member) AS shared
        FROM (
            SELECT *, EXISTS (
                SELECT 1 FROM message_actions m
                WHERE m.user_id = f.user_id AND m.received_at <= refreshed_at AND m.time < refreshed_at
            ) AS is_member
            FROM feed f WHERE received_at <= refreshed_at)
        GROUP BY 1, 2),
    message_days AS (
        SELECT time::DATE AS day, count(DISTINCT user_id) AS senders, count(user_id) AS messages
        FROM message_actions WHERE received_at <= {_LAST_DAILY_REFRESH} GROUP BY 1)
    SELECT day, dau, views, likes, shared, feed_events,
        coalesce(senders, 0) AS senders, coalesce(messages, 0) AS messages, refreshed_at
    FROM feed_days LEFT JOIN message_days USING (day)"""
