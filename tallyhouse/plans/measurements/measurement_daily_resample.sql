-- Distinct values and totals of every day, empty ones included.
WITH timed AS (
    SELECT *, if(isfinite(numeric_value), numeric_value, NULL) AS x
    FROM measurements
    WHERE measured_at IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(measured_at)::DATE, max(measured_at), INTERVAL 1 DAY))::DATE AS day
    FROM timed
), daily AS (
    SELECT day, count(DISTINCT x) AS distinct_numbers, count(DISTINCT string_value) AS distinct_strings,
           count(DISTINCT user_id) AS distinct_users, coalesce(sum(x), 0) AS total
    FROM days LEFT JOIN timed ON measured_at::DATE = day
    GROUP BY 1
)
SELECT *, (lag(total, 2) OVER by_day + lag(total) OVER by_day + total) / 3 AS total_mean_3d
FROM daily
WINDOW by_day AS (ORDER BY day)
