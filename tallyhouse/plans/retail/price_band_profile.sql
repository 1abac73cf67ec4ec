-- The codes and quantities above two prices.
SELECT threshold,
       count(DISTINCT stock_code) AS code_count, list_sort(list_distinct(list(stock_code))) AS stock_codes,
       count(DISTINCT quantity) AS quantity_count, list_sort(list_distinct(list(quantity))) AS quantities
FROM (VALUES (1000), (5000)) bands (threshold) LEFT JOIN retail_lines ON unit_price > threshold
GROUP BY 1
