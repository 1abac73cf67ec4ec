-- The means of the last five hours of the day with data.
SELECT hour(measured_at)::INT AS hour_of_day, round(avg(numeric_value), 2) AS mean_value
FROM measurements
WHERE measured_at IS NOT NULL AND isfinite(numeric_value)
GROUP BY 1
ORDER BY 1 DESC
LIMIT 5
