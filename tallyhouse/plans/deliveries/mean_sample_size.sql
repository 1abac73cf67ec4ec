-- The orders per arm needed to detect a change of 1.5 minutes.
SELECT district, experiment_group AS arm, count(*) AS n, var_pop(delivery_time) AS variance,
       floor(2 * (1.959963984540054 + 0.8416212335729143) ** 2 * variance / 1.5 ** 2)::BIGINT AS needed_n,
       n >= needed_n AS enough
FROM deliveries
WHERE isfinite(delivery_time) AND experiment_group IN ('control', 'test') AND district IS NOT NULL
GROUP BY 1, 2
