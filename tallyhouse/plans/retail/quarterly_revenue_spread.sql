-- Each quarter's revenue and the box plot of its weekly totals.
WITH lines AS (
    SELECT *, quantity::DECIMAL(19, 0) * unit_price AS line_revenue,
           CASE WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
                THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')::DATE END AS day
    FROM retail_lines
), observed AS (
    SELECT quarter(day)::INT AS quarter_no, sum(coalesce(line_revenue, 0)) AS x
    FROM lines
    WHERE day IS NOT NULL
    GROUP BY 1, weekofyear(day)
), boxes AS (
    SELECT quarter_no, quantile_cont(x::DOUBLE, 0.25) AS q1, quantile_cont(x::DOUBLE, 0.5) AS median,
           quantile_cont(x::DOUBLE, 0.75) AS q3
    FROM observed
    GROUP BY ALL
), fenced AS (
    SELECT *, x::DOUBLE BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM observed JOIN boxes USING (quarter_no)
)
SELECT quarter_no, sum(x) AS revenue, count(*) AS week_count, q1, median, q3,
       min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY ALL
