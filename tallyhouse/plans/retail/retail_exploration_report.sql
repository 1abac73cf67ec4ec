-- The headline findings on all lines.
WITH lines AS (
    SELECT *, quantity::DECIMAL(19, 0) * unit_price AS line_revenue,
           CASE WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
                THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')::DATE END AS day
    FROM retail_lines
), top_ten AS (
    SELECT count(*) AS line_count FROM lines WHERE country IS NOT NULL GROUP BY country ORDER BY 1 DESC LIMIT 10
)
SELECT count(*) AS line_count,
       count(DISTINCT invoice_no) AS invoices,
       count(DISTINCT stock_code) AS products,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT country) AS countries,
       count(*) FILTER (customer_id IS NULL) / nullif(count(*), 0) AS anonymous_share,
       count(*) FILTER (customer_id IS NULL AND country = 'Unspecified') AS anonymous_unspecified,
       count(*) FILTER (invoice_no NOT LIKE '5%') / nullif(count(*), 0) AS cancelled_share,
       count(DISTINCT country) FILTER (invoice_no NOT LIKE '5%') AS cancelling_countries,
       (SELECT sum(line_count) FROM top_ten) / nullif(count(country), 0) AS top10_country_share,
       quantile_cont(unit_price::DOUBLE, 0.99) AS price_p99,
       quantile_cont(quantity::DOUBLE, 0.95) AS quantity_p95,
       coalesce(sum(line_revenue), 0) AS revenue,
       count(DISTINCT day) AS trading_days,
       count(*) - count(day) AS undated_lines
FROM lines
