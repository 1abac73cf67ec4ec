-- The count and mean of the 24 hours up to each measurement.
SELECT measured_at, numeric_value, count(*) OVER last_day AS span_count,
       avg(numeric_value) OVER last_day AS rolling_mean
FROM measurements
WHERE measured_at IS NOT NULL AND isfinite(numeric_value)
WINDOW last_day AS (ORDER BY epoch_us(measured_at) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
