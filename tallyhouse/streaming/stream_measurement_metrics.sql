-- Daily metrics of the distinct daytime measurements.
WITH cleaned AS (
    SELECT DISTINCT * REPLACE (if(isfinite(numeric_value), numeric_value, NULL) AS numeric_value)
    FROM measurements
    WHERE hour(measured_at) NOT BETWEEN 1 AND 3
)
SELECT measured_at::DATE AS day, count(*) AS row_count, count(DISTINCT string_value) AS distinct_strings,
       avg(numeric_value) AS mean_value
FROM cleaned
GROUP BY 1
