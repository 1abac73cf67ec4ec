-- Each user's status in each week.
WITH weeks AS (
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
)
SELECT * FROM statuses WHERE week_start <= DATE '2025-03-10'
