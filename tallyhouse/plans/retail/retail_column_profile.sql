-- Nulls, distinct values and repeats of every column.
WITH counted (column_name, data_type, row_count, filled, distinct_count) AS (
    SELECT 'invoice_no', 'string', count(*), count(invoice_no), count(DISTINCT invoice_no) FROM retail_lines
    UNION ALL
    SELECT 'stock_code', 'string', count(*), count(stock_code), count(DISTINCT stock_code) FROM retail_lines
    UNION ALL
    SELECT 'description', 'string', count(*), count(description), count(DISTINCT description) FROM retail_lines
    UNION ALL
    SELECT 'quantity', 'bigint', count(*), count(quantity), count(DISTINCT quantity) FROM retail_lines
    UNION ALL
    SELECT 'invoice_date', 'string', count(*), count(invoice_date), count(DISTINCT invoice_date) FROM retail_lines
    UNION ALL
    SELECT 'unit_price', 'decimal(18,2)', count(*), count(unit_price), count(DISTINCT unit_price) FROM retail_lines
    UNION ALL
    SELECT 'customer_id', 'bigint', count(*), count(customer_id), count(DISTINCT customer_id) FROM retail_lines
    UNION ALL
    SELECT 'country', 'string', count(*), count(country), count(DISTINCT country) FROM retail_lines
)
SELECT column_name, data_type, row_count, row_count - filled AS null_count,
       (row_count - filled) / nullif(row_count, 0) AS null_share, distinct_count,
       row_count - distinct_count - (filled < row_count)::INT AS repeated_count
FROM counted
