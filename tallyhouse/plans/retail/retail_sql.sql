-- The cancelled share of each country that has cancellations.
SELECT country, count(*) AS line_count, count(*) FILTER (invoice_no NOT LIKE '5%') AS cancelled_count,
       cancelled_count / line_count AS cancelled_share
FROM retail_lines
WHERE country IS NOT NULL
GROUP BY 1
HAVING cancelled_count > 0
