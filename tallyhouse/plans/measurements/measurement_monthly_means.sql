-- The mean of every calendar month, empty ones included.
WITH timed AS (
    SELECT *, if(isfinite(numeric_value), numeric_value, NULL) AS x
    FROM measurements
    WHERE measured_at IS NOT NULL
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(measured_at)), max(measured_at), INTERVAL 1 MONTH))
           AS month_start
    FROM timed
)
SELECT last_day(month_start) AS month_end, count(x) AS n, avg(x) AS mean_value
FROM months LEFT JOIN timed ON date_trunc('month', measured_at) = month_start
GROUP BY 1
