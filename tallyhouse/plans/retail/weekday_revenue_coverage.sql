-- Lines, trading days and revenue of all seven weekdays.
WITH lines AS (
    SELECT *, quantity::DECIMAL(19, 0) * unit_price AS line_revenue,
           CASE WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
                THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')::DATE END AS day
    FROM retail_lines
)
SELECT weekday_no::INT AS weekday_no, count(day) AS line_count, count(DISTINCT day) AS trading_days,
       sum(coalesce(line_revenue, 0)) AS revenue
FROM range(7) weekdays (weekday_no) LEFT JOIN lines ON isodow(day) - 1 = weekday_no
GROUP BY 1
