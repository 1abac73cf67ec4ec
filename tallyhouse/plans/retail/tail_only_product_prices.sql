-- The prices of the products that are never sold cheaply.
SELECT stock_code, count(DISTINCT unit_price) AS distinct_prices, list(unit_price ORDER BY unit_price) AS prices
FROM retail_lines
WHERE stock_code IS NOT NULL AND unit_price IS NOT NULL
GROUP BY 1
HAVING bool_or(unit_price > 18 AND unit_price < 999.999) AND NOT bool_or(unit_price <= 18)
