-- The monthly dashboard.
WITH lines AS (
    SELECT *, quantity::DECIMAL(19, 0) * unit_price AS line_revenue,
           CASE WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
                THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')::DATE END AS day
    FROM retail_lines
)
SELECT month(day)::INT AS month_no,
       count(DISTINCT customer_id) AS customers,
       count(*) FILTER (customer_id IS NULL) / count(*) AS anonymous_share,
       count(invoice_no) AS invoice_lines,
       avg(line_revenue) AS mean_line_revenue,
       invoice_lines / nullif(customers, 0) AS lines_per_customer,
       count(DISTINCT stock_code) AS products
FROM lines
WHERE day IS NOT NULL
GROUP BY 1
