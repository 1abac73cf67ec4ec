-- The empirical distribution function of all measurements.
SELECT numeric_value, count(*) AS copies, (sum(count(*)) OVER (ORDER BY numeric_value))::BIGINT AS rank_no,
       rank_no / (sum(count(*)) OVER () + 1) AS ecdf
FROM measurements
WHERE isfinite(numeric_value)
GROUP BY 1
