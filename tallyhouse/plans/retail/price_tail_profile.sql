-- The lines priced above the 99th percentile.
WITH threshold AS (
    SELECT round(quantile_cont(unit_price::DOUBLE, 0.99), 6) AS p99 FROM retail_lines
), tail AS (
    SELECT * FROM retail_lines WHERE unit_price > (SELECT p99 FROM threshold)
)
SELECT (SELECT p99 FROM threshold) AS price_p99,
       count(*) AS tail_lines,
       count(*) FILTER (unit_price < 25) AS lines_below_25,
       count(DISTINCT stock_code) AS tail_products,
       (SELECT unit_price FROM tail GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS modal_price
FROM tail
