-- The daily click-through rate against the seven rates before it.
WITH daily AS (
    SELECT event_time::DATE AS day,
           count(*) FILTER (action_name = 'view') AS views,
           count(*) FILTER (action_name = 'like') AS likes
    FROM feed_actions
    GROUP BY 1
), baselines AS (
    SELECT *, likes / views AS ctr,
           avg(likes / views) OVER earlier AS centre,
           CASE WHEN count(*) OVER earlier = 7 THEN 1.96 * stddev_samp(likes / views) OVER earlier END AS reach
    FROM daily
    WHERE views > 0
    WINDOW earlier AS (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT day, views, likes, ctr, centre - reach AS lower_bound, centre + reach AS upper_bound,
       CASE WHEN ctr < centre - reach THEN 'low'
            WHEN ctr > centre + reach THEN 'high'
            WHEN reach IS NOT NULL THEN 'none' END AS alert
FROM baselines
