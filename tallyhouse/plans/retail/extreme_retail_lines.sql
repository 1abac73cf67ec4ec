-- The lines with the most extreme quantities and prices.
WITH candidates AS (
    SELECT 'lowest_quantity' AS list_name, 5 AS places, quantity::DECIMAL(38, 2) AS sort_key, * FROM retail_lines
    UNION ALL
    SELECT 'highest_quantity', 1, -quantity::DECIMAL(38, 2), * FROM retail_lines
    UNION ALL
    SELECT 'highest_price', 10, -unit_price, * FROM retail_lines
)
SELECT list_name,
       row_number() OVER (
           PARTITION BY list_name
           ORDER BY sort_key, invoice_no, stock_code, quantity, invoice_date, unit_price, customer_id, country
       )::INT AS rank_no,
       invoice_no, stock_code, quantity, invoice_date, unit_price, customer_id, country
FROM candidates
WHERE sort_key IS NOT NULL
QUALIFY rank_no <= places
