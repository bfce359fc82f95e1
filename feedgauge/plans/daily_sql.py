"""DuckDB reference queries for :mod:`feedgauge.plans.daily`."""

from feedgauge.plans.common_sql import (
    LOGS_UNION,
    FEED_COUNTS,
    daily_kpis,
    unpivot,
    ratio,
)

DAILY_FEED_KPIS = f"SELECT * FROM {daily_kpis()} ORDER BY day"

_WITH_PREVIOUS_DAY = f"""(
    WITH points AS {unpivot(daily_kpis(), "day", "dau views likes ctr")}
    SELECT today.*, before.value AS previous
    FROM points today LEFT JOIN points before ON before.metric = today.metric AND before.day = today.day - 1)"""

_LABELS = """
    day, metric, value, previous,
    CASE WHEN moved THEN if(value > previous, 'up', 'down') WHEN NOT moved THEN 'flat' END AS status,
    if(moved, round_even(move * 100, 0) / 100, NULL) AS pct"""

ORIGINAL_CHANGE_LABELS = f"""
    SELECT {_LABELS}
    FROM (
        SELECT *, abs(value - previous) * 100 / nullif(value, 0) AS move,
            CASE WHEN metric = 'ctr'
                THEN abs(floor((trunc(value * 10000) - trunc(previous * 10000)) / nullif(trunc(value * 100), 0)))
                ELSE floor(100 * (value - previous) / nullif(value, 0))
            END > 10 AS moved
        FROM {_WITH_PREVIOUS_DAY})"""

SYMMETRIC_CHANGE_LABELS = f"""
    SELECT {_LABELS}
    FROM (
        SELECT *, abs(value - previous) * 100 / nullif(previous, 0) AS move, move > 10 + 1e-9 AS moved
        FROM {_WITH_PREVIOUS_DAY})"""

CTR_EFFECTS = """
    WITH slices AS (
        SELECT day, dimension, slice,
            count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes
        FROM (
            SELECT time::DATE AS day, action, unnest(['os', 'country', 'app_version']) AS dimension,
                unnest([os, country, app_version]) AS slice
            FROM feed_actions)
        GROUP BY ALL),
    days AS (
        SELECT day, sum(views) AS all_views, sum(likes) / all_views AS rate
        FROM slices WHERE dimension = 'os' GROUP BY 1 HAVING all_views > 0),
    pairs AS (
        SELECT coalesce(a.day, b.day + 1) AS day, coalesce(a.dimension, b.dimension) AS dimension,
            coalesce(a.slice, b.slice) AS slice, coalesce(a.views, 0) AS views, coalesce(a.likes, 0) AS likes,
            coalesce(b.views, 0) AS previous_views, coalesce(b.likes, 0) AS previous_likes,
            a.likes / nullif(a.views, 0) AS ctr, b.likes / nullif(b.views, 0) AS previous_ctr,
            coalesce((ctr + previous_ctr) / 2, ctr, previous_ctr, 0) AS own_rate
        FROM slices a FULL JOIN slices b
            ON a.day = b.day + 1 AND a.dimension = b.dimension AND a.slice IS NOT DISTINCT FROM b.slice)
    SELECT pairs.day, dimension, slice, views, previous_views, ctr, previous_ctr,
        (views / a.all_views - previous_views / b.all_views) * (own_rate - (a.rate + b.rate) / 2) AS mix_effect,
        (likes - views * own_rate) / a.all_views - (previous_likes - previous_views * own_rate) / b.all_views
            AS rate_effect
    FROM pairs JOIN days a ON a.day = pairs.day JOIN days b ON b.day = pairs.day - 1"""

CTR_SIGNIFICANCE = """
    WITH user_days AS (
        SELECT time::DATE AS day, user_id,
            count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes
        FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL),
    days AS (
        SELECT day, sum(views) AS all_views, sum(likes) / all_views AS ctr
        FROM user_days GROUP BY 1 HAVING all_views > 0),
    pulls AS (SELECT day, user_id, (likes - ctr * views) / all_views AS pull FROM user_days JOIN days USING (day)),
    noise AS (
        SELECT coalesce(a.day, b.day + 1) AS day, count(*) AS users,
            sqrt(sum((coalesce(a.pull, 0) - coalesce(b.pull, 0)) ^ 2)) AS standard_error
        FROM pulls a FULL JOIN pulls b ON a.day = b.day + 1 AND a.user_id = b.user_id GROUP BY 1)
    SELECT a.day, users, a.ctr, b.ctr AS previous_ctr, standard_error,
        abs(a.ctr - b.ctr) > 3 * standard_error + 1e-9 AND users >= 30 AS is_significant
    FROM noise JOIN days a ON a.day = noise.day JOIN days b ON b.day = noise.day - 1"""

AUDIENCE_OVERLAP = """
    SELECT time::DATE AS day, count(DISTINCT user_id) AS dau,
        count(DISTINCT user_id) FILTER (is_member) AS shared,
        count(DISTINCT user_id) FILTER (NOT is_member) AS feed_only
    FROM (
        SELECT *, EXISTS (SELECT 1 FROM message_actions m WHERE m.user_id = f.user_id) AS is_member
        FROM feed_actions f)
    WHERE time IS NOT NULL GROUP BY 1"""

AUDIENCE_BY_ADOPTION = """
    SELECT time::DATE AS day, count(DISTINCT user_id) AS dau,
        count(DISTINCT user_id) FILTER (adopted < time::DATE) AS adopted_before,
        count(DISTINCT user_id) FILTER (adopted = time::DATE) AS adopted_that_day,
        count(DISTINCT user_id) FILTER (adopted > time::DATE) AS adopted_later,
        count(DISTINCT user_id) FILTER (adopted IS NULL) AS never_sent
    FROM feed_actions
    LEFT JOIN (SELECT user_id, min(time)::DATE AS adopted FROM message_actions GROUP BY 1) USING (user_id)
    WHERE time IS NOT NULL AND user_id IS NOT NULL GROUP BY 1"""

EVENTS_PER_USER = f"""
    SELECT log_name, time::DATE AS day, count(user_id) AS events, count(DISTINCT user_id) AS users,
        {ratio("events", "users")} AS ratio
    FROM {LOGS_UNION} WHERE time IS NOT NULL GROUP BY 1, 2"""

SERVICE_RATIOS = f"""
    WITH days AS ({EVENTS_PER_USER})
    SELECT f.day, f.users AS feed_users, coalesce(m.users, 0) AS senders,
        f.events AS feed_events, coalesce(m.events, 0) AS messages,
        {ratio("f.users", "m.users")} AS user_ratio, {ratio("f.events", "m.events")} AS event_ratio
    FROM days f LEFT JOIN days m ON m.day = f.day AND m.log_name = 'message'
    WHERE f.log_name = 'feed'"""

RESTATEMENTS = f"""
    SELECT time::DATE AS day,
        count(DISTINCT user_id) FILTER (in_time) AS reported_dau,
        count(*) FILTER (in_time AND action = 'view') AS reported_views,
        count(*) FILTER (in_time AND action = 'like') AS reported_likes,
        {FEED_COUNTS},
        reported_dau <> dau OR reported_views <> views OR reported_likes <> likes AS restated
    FROM (SELECT *, received_at <= time::DATE + INTERVAL 35 HOUR AS in_time FROM feed_actions)
    WHERE time IS NOT NULL GROUP BY 1"""

KPI_CUBE = f"""
    SELECT time::DATE AS day, grouping(os, country, acquired_via)::INTEGER AS rolled_up,
        os, country, acquired_via, {FEED_COUNTS}, {ratio("likes", "views")} AS ctr
    FROM feed_actions LEFT JOIN app_users USING (user_id)
    WHERE time IS NOT NULL GROUP BY time::DATE, CUBE (os, country, acquired_via)"""
