-- A histogram of each district in each arm.
WITH observed AS (
    SELECT experiment_group AS arm, district, delivery_time AS x
    FROM deliveries
    WHERE isfinite(delivery_time) AND experiment_group IN ('control', 'test') AND district IS NOT NULL
), ranges AS (
    SELECT arm, district, min(x) AS low, max(x) AS high FROM observed GROUP BY ALL
), binned AS (
    SELECT arm, district, x, if(low = high, 0, least(floor(10 * (x - low) / (high - low)), 9)) AS bin
    FROM observed JOIN ranges USING (arm, district)
), every_bin AS (
    SELECT *, unnest(range(10))::INT AS bin FROM ranges
)
SELECT arm, district, every_bin.bin,
       low + (high - low) * every_bin.bin / 10 AS bin_low,
       low + (high - low) * (every_bin.bin + 1) / 10 AS bin_high,
       count(x) AS order_count
FROM every_bin LEFT JOIN binned USING (arm, district, bin)
GROUP BY ALL
