-- Seven days of feed KPIs, with the message for the last of them.
WITH daily AS (
    SELECT event_time::DATE AS day,
           count(*) FILTER (action_name = 'view') AS views,
           count(*) FILTER (action_name = 'like') AS likes,
           count(DISTINCT user_id) AS dau
    FROM feed_actions
    WHERE event_time::DATE BETWEEN DATE '2025-03-05' AND DATE '2025-03-11'
    GROUP BY 1
), divided AS (
    SELECT *, likes * 100000 // nullif(views, 0) AS whole, 2 * (likes * 100000 % nullif(views, 0)) AS twice_rest
    FROM daily
), rounded AS (
    SELECT *, whole + (twice_rest > views OR (twice_rest = views AND whole % 2 = 1))::INT AS rate
    FROM divided
)
SELECT day, views, likes, dau, likes / nullif(views, 0) AS ctr,
       CASE WHEN day = DATE '2025-03-11' THEN concat_ws(
           chr(10),
           'METRICS FOR LAST DAY',
           'Key metrics for *' || day || '*',
           format('Views - {:,}', views),
           format('Likes - {:,}', likes),
           format('DAU - {:,}', dau),
           'CTR - ' || coalesce(printf('%d.%05d', rate // 100000, rate % 100000), 'n/a')
       ) END AS message
FROM rounded
