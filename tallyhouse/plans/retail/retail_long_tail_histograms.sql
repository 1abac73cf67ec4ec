-- Histograms of log quantity, everyday quantities and high prices.
WITH observed (series, bins, x) AS (
    SELECT 'log_quantity', 20, ln(quantity) FROM retail_lines WHERE quantity > 0
    UNION ALL
    SELECT 'usual_quantity', 20, quantity FROM retail_lines WHERE quantity > 0 AND quantity < 29
    UNION ALL
    SELECT 'tail_price', 25, unit_price FROM retail_lines WHERE unit_price > 18
), ranges AS (
    SELECT series, bins, min(x) AS low, max(x) AS high FROM observed GROUP BY ALL
), binned AS (
    SELECT series, x, if(low = high, 0, least(floor(bins * (x - low) / (high - low)), bins - 1)) AS bin
    FROM observed JOIN ranges USING (series, bins)
), every_bin AS (
    SELECT *, unnest(range(bins))::INT AS bin FROM ranges
)
SELECT series, every_bin.bin,
       low + (high - low) * every_bin.bin / bins AS bin_low,
       low + (high - low) * (every_bin.bin + 1) / bins AS bin_high,
       count(x) AS line_count
FROM every_bin LEFT JOIN binned USING (series, bin)
GROUP BY ALL
