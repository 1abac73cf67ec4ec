-- Box plots of prices and quantities.
WITH observed (series, x) AS (
    SELECT 'unit_price', unit_price::DOUBLE FROM retail_lines WHERE unit_price IS NOT NULL
    UNION ALL
    SELECT 'sold_quantity', quantity FROM retail_lines WHERE quantity > 0
    UNION ALL
    SELECT 'usual_quantity', quantity FROM retail_lines WHERE quantity > 0 AND quantity < 29
), boxes AS (
    SELECT series, quantile_cont(x::DOUBLE, 0.25) AS q1, quantile_cont(x::DOUBLE, 0.5) AS median,
           quantile_cont(x::DOUBLE, 0.75) AS q3
    FROM observed
    GROUP BY ALL
), fenced AS (
    SELECT *, x::DOUBLE BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM observed JOIN boxes USING (series)
)
SELECT series, count(*) AS n, q1, median, q3,
       min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY ALL
