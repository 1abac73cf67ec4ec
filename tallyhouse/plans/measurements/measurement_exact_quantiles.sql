-- Eight exact quantiles of all measurements.
SELECT unnest([25, 250, 500, 750, 900, 950, 975, 990]) AS per_mille,
       unnest(quantile_cont(numeric_value, [0.025, 0.25, 0.5, 0.75, 0.9, 0.95, 0.975, 0.99])) AS quantile,
       count(*) AS n
FROM measurements
WHERE isfinite(numeric_value)
