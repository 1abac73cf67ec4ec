-- Every cleaned measurement beside its day's mean and median.
WITH cleaned AS (
    SELECT DISTINCT * REPLACE (if(isfinite(numeric_value), numeric_value, NULL) AS numeric_value),
           measured_at::DATE AS day
    FROM measurements
    WHERE coalesce(hour(measured_at), 0) NOT BETWEEN 1 AND 3
), figures AS (
    SELECT day, avg(numeric_value) AS day_mean, median(numeric_value) AS day_median FROM cleaned GROUP BY 1
)
SELECT * FROM cleaned LEFT JOIN figures USING (day)
