"""DuckDB SQL equivalents of the plans in :mod:`feedgauge.plans.engagement`."""

from feedgauge.plans.common_sql import LOGS_UNION, ratio, where

_HAS_USER_AND_TIME = "user_id IS NOT NULL AND time IS NOT NULL"
_FEED = where("feed_actions", _HAS_USER_AND_TIME)
_EVENTS = where(LOGS_UNION, _HAS_USER_AND_TIME)
_VISITS = f"(SELECT DISTINCT user_id, time::DATE AS day FROM {_FEED})"
_USER_DAYS = f"(SELECT log_name, time::DATE AS day, user_id, count(*) AS events FROM {_EVENTS} GROUP BY ALL)"

ROLLING_AUDIENCES = f"""
    SELECT d.day,
        count(DISTINCT user_id) FILTER (v.day = d.day) AS dau,
        count(DISTINCT user_id) FILTER (v.day > d.day - 7) AS wau,
        count(DISTINCT user_id) AS mau, dau / mau AS stickiness
    FROM (SELECT DISTINCT day FROM {_VISITS}) d JOIN {_VISITS} v ON v.day BETWEEN d.day - 29 AND d.day
    GROUP BY 1"""

COHORT_RETENTION = f"""
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY cohort_day, acquired_via) AS cohort_users
        FROM (SELECT user_id, min(day) AS cohort_day FROM {_VISITS} GROUP BY 1)
        LEFT JOIN app_users USING (user_id))
    SELECT cohort_day, acquired_via, (day - cohort_day)::INTEGER AS day_offset, count(*) AS active_users,
        cohort_users, active_users / cohort_users AS retention
    FROM {_VISITS} JOIN members USING (user_id) GROUP BY 1, 2, 3, 5"""

WEEKLY_GROWTH_ACCOUNTING = f"""
    WITH weeks AS (
        SELECT *, min(week_start) OVER (PARTITION BY user_id) AS first_week
        FROM (SELECT DISTINCT user_id, date_trunc('week', time)::DATE AS week_start FROM {_EVENTS}))
    SELECT week_start, count(first_week) AS active_users,
        count(*) FILTER (first_week = week_start) AS new_users,
        count(first_week) FILTER (was_active) AS retained_users,
        active_users - new_users - retained_users AS returned_users,
        count(*) FILTER (first_week IS NULL) AS lost_users
    FROM weeks
    FULL JOIN (SELECT user_id, week_start + 7 AS week_start, true AS was_active FROM weeks)
        USING (user_id, week_start)
    GROUP BY 1"""

USER_ACTIVITY = f"""
    SELECT user_id, count(*) FILTER (log_name = 'feed') AS feed_events,
        count(*) FILTER (log_name = 'message') AS messages, min(time) AS first_time, max(time) AS last_time,
        CASE WHEN messages = 0 THEN 'feed_only' WHEN feed_events = 0 THEN 'messenger_only' ELSE 'both' END
            AS segment
    FROM {_EVENTS} GROUP BY 1"""

ACTIVITY_QUANTILES = f"""
    SELECT log_name, day, count(*) AS users,
        quantile_cont(events, 0.25) AS q25, quantile_cont(events, 0.5) AS q50,
        quantile_cont(events, 0.75) AS q75, quantile_cont(events, 0.99) AS q99, max(events) AS max_events
    FROM {_USER_DAYS} GROUP BY 1, 2"""

KPIS_WITHOUT_OUTLIERS = f"""
    WITH users AS (SELECT * FROM {_USER_DAYS} WHERE log_name = 'feed'),
    fences AS (
        SELECT day, quantile_cont(events, 0.25) AS q25, quantile_cont(events, 0.75) AS q75,
            q75 + 5 * (q75 - q25) AS fence
        FROM users GROUP BY 1)
    SELECT day, fence,
        count(DISTINCT user_id) FILTER (events > fence) AS excluded_users,
        count(*) FILTER (events > fence) AS excluded_events,
        count(DISTINCT user_id) FILTER (events <= fence) AS dau,
        count(*) FILTER (events <= fence AND action = 'view') AS views,
        count(*) FILTER (events <= fence AND action = 'like') AS likes, {ratio("likes", "views")} AS ctr
    FROM (SELECT *, time::DATE AS day FROM {_FEED}) JOIN users USING (day, user_id) JOIN fences USING (day)
    GROUP BY 1, 2"""

FEED_SESSIONS = f"""
    SELECT user_id, min(time) AS first_time, max(time) AS last_time, count(*) AS events,
        count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes
    FROM (
        SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY time) AS visit
        FROM (
            SELECT *, time > lag(time) OVER (PARTITION BY user_id ORDER BY time) + INTERVAL 30 MINUTE AS starts
            FROM {_FEED}))
    GROUP BY user_id, visit"""

TOP_ACCOUNTS = f"""
    SELECT log_name, day,
        row_number() OVER (PARTITION BY log_name, day ORDER BY events DESC, user_id)::INTEGER AS place,
        user_id, events, events / sum(events) OVER (PARTITION BY log_name, day) AS share
    FROM {_USER_DAYS} QUALIFY place <= 10"""

TOP_POSTS = f"""
    SELECT day, row_number() OVER (PARTITION BY day ORDER BY views DESC, post_id)::INTEGER AS place,
        post_id, views, likes, viewers, {ratio("likes", "views")} AS ctr
    FROM (
        SELECT time::DATE AS day, post_id,
            count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
            count(DISTINCT user_id) FILTER (action = 'view') AS viewers
        FROM feed_actions WHERE time IS NOT NULL AND post_id IS NOT NULL GROUP BY 1, 2)
    WHERE views > 0 QUALIFY place <= 10"""

LIKE_ATTRIBUTION = """
    SELECT time::DATE AS day, count(*) AS likes, count(viewed) AS matched, likes - matched AS unmatched,
        avg((epoch_us(time) - epoch_us(viewed)) / 1e6) AS mean_seconds
    FROM (
        SELECT time, (
            SELECT max(v.time) FROM feed_actions v
            WHERE v.action = 'view' AND v.user_id = l.user_id AND v.post_id = l.post_id
                AND v.time BETWEEN l.time - INTERVAL 30 MINUTE AND l.time) AS viewed
        FROM feed_actions l WHERE action = 'like' AND time IS NOT NULL)
    GROUP BY 1"""

REPLY_TIMES = """
    SELECT time::DATE AS day, count(*) AS messages, count(replied) AS answered,
        answered / messages AS answered_share,
        median((epoch_us(replied) - epoch_us(time)) / 1e6) AS median_seconds
    FROM (
        SELECT time, (
            SELECT min(r.time) FROM message_actions r
            WHERE r.user_id = m.receiver_id AND r.receiver_id = m.user_id
                AND r.time > m.time AND r.time <= m.time + INTERVAL 24 HOUR) AS replied
        FROM message_actions m WHERE user_id <> receiver_id AND time IS NOT NULL)
    GROUP BY 1"""
