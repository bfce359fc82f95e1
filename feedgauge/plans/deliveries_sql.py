"""DuckDB reference queries for :mod:`feedgauge.plans.deliveries`."""

_NOTIFICATION_KEY = "o.kind, o.period, o.metric, o.node_id, o.channel"
_JOIN_CONDITION = " AND ".join(
    f"{column} IS NOT DISTINCT FROM r{column[1:]}"
    for column in _NOTIFICATION_KEY.split(", ")
)

UNDELIVERED_NOTIFICATIONS = f"""
    SELECT *, count(*) OVER (PARTITION BY channel, age_hours) AS backlog
    FROM (
        SELECT {_NOTIFICATION_KEY}, min(created_at) AS created_at,
            (epoch_us(TIMESTAMP '2025-04-06 11:07') - epoch_us(min(created_at))) // 3600000000 AS age_hours,
            count(DISTINCT receipt_id) AS attempts
        FROM outbox_messages o LEFT JOIN delivery_receipts r ON {_JOIN_CONDITION} AND delivered_at <= '2025-04-06 11:07'
        WHERE created_at <= '2025-04-06 11:07'
        GROUP BY {_NOTIFICATION_KEY} HAVING count(*) FILTER (outcome = 'delivered') = 0)"""

DUE_RUN_OUTCOMES = f"""
    WITH quarters AS (
        SELECT unnest(generate_series(date_trunc('day', earliest)::TIMESTAMP, latest, INTERVAL 15 MINUTE)) AS due_at,
            earliest
        FROM (SELECT min(scheduled_at) AS earliest, max(scheduled_at) AS latest FROM job_runs)),
    due AS (
        SELECT job_name, due_at,
            if(job_name = 'alert', strftime(due_at - INTERVAL 15 MINUTE, '%Y%m%d%H%M'),
                strftime(due_at - INTERVAL 1 DAY, '%Y%m%d')) AS period
        FROM (SELECT *, unnest(['alert', 'feed', 'app']) AS job_name FROM quarters)
        WHERE due_at >= earliest AND (job_name = 'alert' OR due_at::TIME = '11:00')),
    notifications AS (
        SELECT o.kind AS job_name, o.period, count(DISTINCT receipt_id) AS deliveries, min(delivered_at) AS arrival
        FROM outbox_messages o LEFT JOIN delivery_receipts r ON {_JOIN_CONDITION} AND outcome = 'delivered'
        GROUP BY {_NOTIFICATION_KEY})
    SELECT job_name, due_at, attempts, started_at, count(deliveries) AS published, count(arrival) AS delivered,
        count(*) FILTER (deliveries > 1) AS doubled, max(arrival) AS last_arrival
    FROM (
        SELECT due.*, count(run_id) AS attempts, min(started_at) AS started_at
        FROM due LEFT JOIN job_runs ON job_runs.job_name = due.job_name AND scheduled_at = due_at GROUP BY ALL)
    LEFT JOIN notifications USING (job_name, period) GROUP BY 1, 2, 3, 4"""
