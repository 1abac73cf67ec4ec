-- A histogram of every double column.
WITH observed AS (
    SELECT column_name, x
    FROM cars UNPIVOT (x FOR column_name IN (
        symboling, wheelbase, carlength, carwidth, carheight, curbweight, enginesize, boreratio, stroke,
        compressionratio, horsepower, peakrpm, citympg, highwaympg, price
    ))
    WHERE isfinite(x)
), ranges AS (
    SELECT column_name, min(x) AS low, max(x) AS high FROM observed GROUP BY ALL
), binned AS (
    SELECT column_name, x, if(low = high, 0, least(floor(25 * (x - low) / (high - low)), 24)) AS bin
    FROM observed JOIN ranges USING (column_name)
), every_bin AS (
    SELECT *, unnest(range(25))::INT AS bin FROM ranges
)
SELECT column_name, every_bin.bin,
       low + (high - low) * every_bin.bin / 25 AS bin_low,
       low + (high - low) * (every_bin.bin + 1) / 25 AS bin_high,
       count(x) AS car_count
FROM every_bin LEFT JOIN binned USING (column_name, bin)
GROUP BY ALL
