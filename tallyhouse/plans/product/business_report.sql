-- The twelve metrics of the business report.
WITH feed AS (
    SELECT *, event_time::DATE AS day, date_trunc('hour', event_time) AS hour_start
    FROM feed_actions WHERE event_time <= TIMESTAMP '2025-03-12 11:00:00'
), messages AS (
    SELECT *, event_time::DATE AS day, date_trunc('hour', event_time) AS hour_start
    FROM message_actions WHERE event_time <= TIMESTAMP '2025-03-12 11:00:00'
), weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS week_start
    FROM feed_actions
    WHERE user_id IS NOT NULL AND event_time <= TIMESTAMP '2025-03-12 11:00:00'
), statuses AS (
    SELECT coalesce(this.user_id, previous.user_id) AS user_id,
           coalesce(this.week_start, previous.week_start + 7) AS week_start,
           CASE WHEN this.user_id IS NULL THEN 'gone'
                WHEN previous.user_id IS NULL THEN 'new'
                ELSE 'retained' END AS status
    FROM weeks this
    FULL JOIN weeks previous ON this.user_id = previous.user_id AND this.week_start = previous.week_start + 7
), metrics (metric, period_start, segment, amount) AS (
    SELECT 'dau', day::TIMESTAMP, NULL::VARCHAR, count(DISTINCT user_id)
    FROM feed WHERE DATE '2025-03-12' - day BETWEEN 1 AND 30 GROUP BY 2
    UNION ALL
    SELECT 'feed_users', day, NULL, count(DISTINCT user_id)
    FROM feed WHERE DATE '2025-03-12' - day BETWEEN 1 AND 7 GROUP BY 2
    UNION ALL
    SELECT 'wau', date_trunc('week', day), NULL, count(DISTINCT user_id)
    FROM feed WHERE DATE '2025-03-12' - day BETWEEN 1 AND 60 GROUP BY 2
    UNION ALL
    SELECT 'new_users', first_day, NULL, count(user_id)
    FROM (SELECT user_id, min(day) AS first_day FROM feed GROUP BY 1)
    WHERE DATE '2025-03-12' - first_day BETWEEN 1 AND 7 GROUP BY 2
    UNION ALL
    SELECT 'retention', week_start, status, count(*) * if(status = 'gone', -1, 1)
    FROM statuses WHERE week_start <= DATE '2025-03-10' GROUP BY 2, 3
    UNION ALL
    SELECT 'views_by_os', hour_start, os, count(user_id)
    FROM feed WHERE day >= DATE '2025-03-11' AND action_name = 'view' GROUP BY 2, 3
    UNION ALL
    SELECT 'actions', hour_start, action_name, count(user_id)
    FROM feed WHERE day >= DATE '2025-03-11' GROUP BY 2, 3
    UNION ALL
    SELECT 'post_events', hour_start, NULL, count(post_id)
    FROM feed WHERE day >= DATE '2025-03-11' GROUP BY 2
    UNION ALL
    SELECT 'message_users', day, NULL, count(DISTINCT user_id)
    FROM messages WHERE DATE '2025-03-12' - day BETWEEN 1 AND 7 GROUP BY 2
    UNION ALL
    SELECT 'senders_by_os', hour_start, os, count(DISTINCT user_id)
    FROM messages WHERE day >= DATE '2025-03-11' GROUP BY 2, 3
    UNION ALL
    SELECT 'sent', day, NULL, count(user_id) FROM messages GROUP BY 2
    UNION ALL
    SELECT 'received', day, NULL, count(receiver_id) FROM messages GROUP BY 2
)
SELECT * FROM metrics WHERE amount <> 0
