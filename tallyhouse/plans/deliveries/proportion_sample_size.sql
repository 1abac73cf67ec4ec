-- The orders needed to know the share of slow deliveries within one point.
SELECT district, experiment_group AS arm, count(*) AS n, count(*) FILTER (delivery_time > 45) / n AS slow_share,
       ceil((1.959963984540054 / 0.01) ** 2 * slow_share * (1 - slow_share))::BIGINT AS needed_n,
       n >= needed_n AS enough
FROM deliveries
WHERE isfinite(delivery_time) AND experiment_group IN ('control', 'test') AND district IS NOT NULL
GROUP BY 1, 2
