-- The medians of the ten latest hours with data.
SELECT date_trunc('hour', measured_at) AS hour_start, round(median(numeric_value), 2) AS median_value
FROM measurements
WHERE measured_at IS NOT NULL AND isfinite(numeric_value)
GROUP BY 1
ORDER BY 1 DESC
LIMIT 10
