-- The countries that never cancelled.
SELECT country, count(*) AS line_count
FROM retail_lines ANTI JOIN (SELECT country FROM retail_lines WHERE invoice_no NOT LIKE '5%') USING (country)
WHERE country IS NOT NULL
GROUP BY 1
