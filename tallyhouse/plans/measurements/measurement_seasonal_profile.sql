-- Metrics by hour of day, day of month and month of year.
WITH timed AS (
    SELECT *, if(isfinite(numeric_value), numeric_value, NULL) AS x
    FROM measurements
    WHERE measured_at IS NOT NULL
), slotted (unit, slot, string_value, x) AS (
    SELECT 'hour_of_day', hour(measured_at), string_value, x FROM timed
    UNION ALL
    SELECT 'day_of_month', dayofmonth(measured_at), string_value, x FROM timed
    UNION ALL
    SELECT 'month_of_year', month(measured_at), string_value, x FROM timed
)
SELECT unit, slot::INT AS slot, count(*) AS row_count, count(DISTINCT string_value) AS distinct_strings,
       avg(x) AS mean_value
FROM slotted
GROUP BY 1, 2
