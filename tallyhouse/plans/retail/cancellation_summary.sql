-- Cancelled lines by prefix.
SELECT count(*) AS line_count,
       count(*) FILTER (invoice_no NOT LIKE '5%') AS cancelled_lines,
       count(*) FILTER (invoice_no LIKE 'C%') AS c_lines,
       cancelled_lines - c_lines AS other_lines,
       count(*) - count(invoice_no) AS unnumbered_lines,
       cancelled_lines / nullif(line_count, 0) AS cancelled_share
FROM retail_lines
