"""DuckDB SQL equivalents of the plans in :mod:`feedgauge.plans.network`."""

COMPONENTS = """
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT user_id AS node, receiver_id AS neighbour FROM message_actions
        UNION SELECT receiver_id, user_id FROM message_actions),
    labels(node, label) USING KEY (node) AS (
        SELECT DISTINCT node, node FROM links WHERE node IS NOT NULL
        UNION ALL
        SELECT known.node, min(changed.label)
        FROM labels changed JOIN links USING (node) JOIN recurring.labels known ON known.node = neighbour
        WHERE changed.label < known.label GROUP BY 1)
    SELECT label AS component_id, count(*) AS users,
        count(*) FILTER (node IN (SELECT user_id FROM feed_actions)) AS feed_users
    FROM labels GROUP BY 1"""

PAGERANK_SCORES = """
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT user_id, receiver_id, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
        FROM message_actions WHERE user_id <> receiver_id GROUP BY 1, 2),
    users AS MATERIALIZED (SELECT user_id FROM links UNION SELECT receiver_id FROM links),
    ranks AS (
        SELECT 0 AS step, user_id, 1 / count(*) OVER () AS score FROM users
        UNION ALL
        SELECT step + 1, user_id,
            (0.15 + 0.85 * sum(unsent) OVER ()) / count(*) OVER () + 0.85 * coalesce(received, 0)
        FROM (SELECT *, if(user_id IN (SELECT user_id FROM links), 0, score) AS unsent FROM ranks)
        LEFT JOIN (
            SELECT receiver_id AS user_id, sum(score * share) AS received
            FROM ranks JOIN links USING (user_id) GROUP BY 1
        ) USING (user_id)
        WHERE step < 20)
    SELECT user_id, score FROM ranks WHERE step = 20"""

ADOPTION_CHAINS = """
    WITH RECURSIVE senders AS MATERIALIZED (
        SELECT *, (
            SELECT m.user_id FROM message_actions m
            WHERE m.receiver_id = s.user_id AND m.user_id IS NOT NULL AND m.time < first_sent
            ORDER BY m.time DESC, m.user_id LIMIT 1) AS inviter_id
        FROM (
            SELECT user_id, min(time) AS first_sent FROM message_actions
            WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY 1) s),
    chains AS (
        SELECT *, user_id AS root_id, 0 AS depth FROM senders WHERE inviter_id IS NULL
        UNION ALL
        SELECT s.*, root_id, depth + 1 FROM chains c JOIN senders s ON s.inviter_id = c.user_id)
    SELECT * FROM chains"""

CONTACT_BURSTS = """
    WITH openings AS (
        SELECT user_id, time, count(DISTINCT user_id) OVER pair = 2 AS answered
        FROM message_actions WHERE user_id <> receiver_id AND time IS NOT NULL
        WINDOW pair AS (PARTITION BY least(user_id, receiver_id), greatest(user_id, receiver_id))
        QUALIFY row_number() OVER (pair ORDER BY time, user_id) = 1),
    hours AS (
        SELECT user_id, ts, count(*) AS contacts, count(*) FILTER (answered) AS answered,
            ts >= lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 1 HOUR AS starts
        FROM (SELECT DISTINCT user_id, time AS ts FROM openings) JOIN openings USING (user_id)
        WHERE time >= ts AND time < ts + INTERVAL 1 HOUR GROUP BY 1, 2 HAVING contacts >= 3)
    SELECT user_id, ts, contacts, answered
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY ts) AS wave FROM hours)
    QUALIFY row_number() OVER (PARTITION BY user_id, wave ORDER BY contacts DESC, ts) = 1"""
