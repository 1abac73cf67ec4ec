-- Each day's KPIs as the last run that restated it saw them.
WITH runs (refreshed_on) AS (
    VALUES (DATE '2025-03-07'), (DATE '2025-03-10'), (DATE '2025-03-11'), (DATE '2025-03-12')
), restated AS (
    SELECT event_time::DATE AS day, refreshed_on,
           count(*) FILTER (action_name = 'view') AS views,
           count(*) FILTER (action_name = 'like') AS likes,
           count(DISTINCT user_id) AS dau
    FROM feed_actions
    JOIN runs ON refreshed_on - event_time::DATE BETWEEN 1 AND 7
             AND loaded_at <= refreshed_on + INTERVAL 11 HOUR
    GROUP BY 1, 2
)
SELECT day, views, likes, dau, likes / nullif(views, 0) AS ctr, refreshed_on
FROM restated
QUALIFY refreshed_on = max(refreshed_on) OVER (PARTITION BY day)
