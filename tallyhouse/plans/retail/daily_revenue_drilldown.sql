-- Each day's revenue beside that of its week within its quarter.
WITH lines AS (
    SELECT *, quantity::DECIMAL(19, 0) * unit_price AS line_revenue,
           CASE WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
                THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')::DATE END AS day
    FROM retail_lines
), daily AS (
    SELECT day, year(day)::INT AS calendar_year, quarter(day)::INT AS quarter_no,
           weekofyear(day)::INT AS iso_week, sum(coalesce(line_revenue, 0)) AS revenue
    FROM lines
    WHERE day IS NOT NULL
    GROUP BY day
)
SELECT *, sum(revenue) OVER (PARTITION BY calendar_year, quarter_no, iso_week) AS week_revenue FROM daily
