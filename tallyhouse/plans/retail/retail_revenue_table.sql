-- Every line with its revenue and calendar fields.
WITH lines AS (
    SELECT *, quantity::DECIMAL(19, 0) * unit_price AS line_revenue,
           CASE WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
                THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')::DATE END AS day
    FROM retail_lines
)
SELECT invoice_no, stock_code, quantity, unit_price, coalesce(lines.customer_id, 0) AS customer_id,
       lines.customer_id IS NULL AS is_anonymous, country, line_revenue::DECIMAL(38, 2) AS revenue, day,
       year(day)::INT AS calendar_year, quarter(day)::INT AS quarter_no, month(day)::INT AS month_no,
       dayofmonth(day)::INT AS day_of_month, weekofyear(day)::INT AS iso_week,
       (isodow(day) - 1)::INT AS weekday_no
FROM lines
