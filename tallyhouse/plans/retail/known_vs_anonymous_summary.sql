-- Summary statistics of quantity and price by kind of customer.
WITH cells (segment, measure) AS (
    VALUES ('all', 'quantity'), ('all', 'unit_price'), ('known', 'quantity'), ('known', 'unit_price'),
           ('anonymous', 'quantity'), ('anonymous', 'unit_price')
), observed AS (
    SELECT segment, measure, if(measure = 'quantity', quantity::DOUBLE, unit_price::DOUBLE) AS x
    FROM cells LEFT JOIN retail_lines ON segment IN ('all', if(customer_id IS NULL, 'anonymous', 'known'))
)
SELECT segment, measure, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS minimum,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
       max(x) AS maximum
FROM observed
GROUP BY 1, 2
