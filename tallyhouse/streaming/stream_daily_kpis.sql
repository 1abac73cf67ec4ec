-- Daily feed KPIs over all history.
WITH daily AS (
    SELECT event_time::DATE AS day,
           count(*) FILTER (action_name = 'view') AS views,
           count(*) FILTER (action_name = 'like') AS likes,
           count(DISTINCT user_id) AS dau
    FROM feed_actions
    GROUP BY 1
)
SELECT *, likes / nullif(views, 0) AS ctr FROM daily
