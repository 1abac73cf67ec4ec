SELECT stock_code, unit_price, count(*) AS line_count, count(*) OVER (PARTITION BY stock_code) AS distinct_prices
FROM retail_lines
WHERE stock_code IS NOT NULL AND unit_price IS NOT NULL
GROUP BY stock_code, unit_price
