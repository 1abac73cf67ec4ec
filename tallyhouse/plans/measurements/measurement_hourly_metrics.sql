-- Metrics of every hour, empty ones included.
WITH timed AS (
    SELECT *, if(isfinite(numeric_value), numeric_value, NULL) AS x
    FROM measurements
    WHERE measured_at IS NOT NULL
), hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(measured_at)), max(measured_at), INTERVAL 1 HOUR))
           AS hour_start
    FROM timed
)
SELECT hour_start, count(measured_at) AS row_count, count(DISTINCT string_value) AS distinct_strings,
       avg(x) AS mean_value, median(x) AS median_value
FROM hours LEFT JOIN timed ON date_trunc('hour', measured_at) = hour_start
GROUP BY 1
