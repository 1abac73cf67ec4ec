-- The box plot of each arm.
WITH observed AS (
    SELECT experiment_group AS arm, delivery_time AS x
    FROM deliveries
    WHERE isfinite(delivery_time) AND experiment_group IN ('control', 'test')
), boxes AS (
    SELECT arm, quantile_cont(x::DOUBLE, 0.25) AS q1, quantile_cont(x::DOUBLE, 0.5) AS median,
           quantile_cont(x::DOUBLE, 0.75) AS q3
    FROM observed
    GROUP BY ALL
), fenced AS (
    SELECT *, x::DOUBLE BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM observed JOIN boxes USING (arm)
)
SELECT arm, count(*) AS n, q1, median, q3,
       min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY ALL
