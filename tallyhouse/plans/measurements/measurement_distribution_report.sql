-- The histogram and two 95% ranges of the cleaned measurements.
WITH observed AS (
    SELECT numeric_value AS x
    FROM (SELECT DISTINCT * FROM measurements)
    WHERE isfinite(numeric_value) AND coalesce(hour(measured_at), 0) NOT BETWEEN 1 AND 3
), binned AS (
    SELECT x, if(low = high, 0, least(floor(36 * (x - low) / (high - low)), 35))::INT AS bin
    FROM (SELECT x, min(x) OVER () AS low, max(x) OVER () AS high FROM observed)
), every_bin AS (
    SELECT unnest(range(36))::INT AS bin, min(x) AS low, max(x) AS high,
           quantile_cont(x, 0.025) AS quantile_low, quantile_cont(x, 0.975) AS quantile_high,
           avg(x) - 1.959963984540054 * stddev_pop(x) AS normal_low,
           avg(x) + 1.959963984540054 * stddev_pop(x) AS normal_high
    FROM observed
    HAVING count(*) > 0
)
SELECT bin, low + (high - low) * bin / 36 AS bin_low, low + (high - low) * (bin + 1) / 36 AS bin_high,
       count(x) AS row_count, quantile_low, quantile_high, normal_low, normal_high
FROM every_bin LEFT JOIN binned USING (bin)
GROUP BY ALL
