-- A z-test of means on each of 1,000 hash splits of the control arm.
WITH sided AS (
    SELECT split_no, delivery_time AS x, ('0x' || right(md5(order_id || '-' || split_no), 1))::INT % 2 AS side
    FROM (
        SELECT *, unnest(range(1, 1001)) AS split_no
        FROM deliveries
        WHERE isfinite(delivery_time) AND experiment_group = 'control'
    )
), moments AS (
    SELECT split_no, side, count(*) AS n, avg(x) AS mean, var_samp(x) / count(*) AS squared_error
    FROM sided
    GROUP BY 1, 2
), tests AS (
    SELECT splits.split_no::INT AS split_no, coalesce(a.n, 0) AS n_0, coalesce(b.n, 0) AS n_1,
           (b.mean - a.mean) / nullif(sqrt(a.squared_error + b.squared_error), 0) AS z_statistic,
           coalesce(abs(z_statistic) > 1.959963984540054, false) AS reject
    FROM range(1, 1001) splits (split_no)
    LEFT JOIN moments a ON a.split_no = splits.split_no AND a.side = 0
    LEFT JOIN moments b ON b.split_no = splits.split_no AND b.side = 1
)
SELECT *, avg(reject::INT) OVER () AS false_positive_rate FROM tests
