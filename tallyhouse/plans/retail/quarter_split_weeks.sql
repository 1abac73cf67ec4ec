-- Both sides of each week with sales in two quarters.
WITH lines AS (
    SELECT *, quantity::DECIMAL(19, 0) * unit_price AS line_revenue,
           CASE WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
                THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')::DATE END AS day
    FROM retail_lines
), sides AS (
    SELECT date_trunc('week', day)::DATE AS week_start, quarter(day)::INT AS quarter_no,
           count(DISTINCT day) AS trading_days, sum(coalesce(line_revenue, 0)) AS revenue
    FROM lines
    WHERE day IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, sum(revenue) OVER (PARTITION BY week_start) AS week_revenue
FROM sides
QUALIFY count(*) OVER (PARTITION BY week_start) = 2
