-- Weekly revenue and its four-week mean.
WITH lines AS (
    SELECT *, quantity::DECIMAL(19, 0) * unit_price AS line_revenue,
           CASE WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
                THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')::DATE END AS day
    FROM retail_lines
), weekly AS (
    SELECT year(day)::INT AS calendar_year, weekofyear(day)::INT AS iso_week,
           sum(coalesce(line_revenue, 0)) AS revenue
    FROM lines
    WHERE day IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, CASE WHEN count(*) OVER last_four = 4 THEN avg(revenue) OVER last_four END AS rolling_mean
FROM weekly
WINDOW last_four AS (ORDER BY calendar_year, iso_week ROWS 3 PRECEDING)
