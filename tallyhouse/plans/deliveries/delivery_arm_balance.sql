-- The size and spread of both arms in each district.
SELECT district, experiment_group AS arm, count(*) AS order_count, count(x) AS timed_count,
       avg(x) AS mean_time, stddev_pop(x) AS stddev_time,
       abs(count(*) - lead(count(*)) OVER (PARTITION BY district ORDER BY experiment_group)) AS size_gap
FROM (SELECT *, if(isfinite(delivery_time), delivery_time, NULL) AS x FROM deliveries)
WHERE experiment_group IN ('control', 'test')
GROUP BY 1, 2
