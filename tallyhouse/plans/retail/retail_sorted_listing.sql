-- All lines numbered by falling quantity. Nulls sort last.
SELECT row_number() OVER (
           ORDER BY quantity DESC, invoice_no, stock_code, invoice_date, unit_price, customer_id, country
       ) AS position_no,
       invoice_no, stock_code, quantity, invoice_date, unit_price, customer_id, country
FROM retail_lines
