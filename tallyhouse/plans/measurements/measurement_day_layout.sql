-- The rows and time range of each day.
SELECT measured_at::DATE AS day, count(*) AS row_count, min(measured_at) AS first_time,
       max(measured_at) AS last_time
FROM measurements
GROUP BY 1
