-- The size and the repeated rows of every source table.
WITH sources (table_name, column_count) AS (
    VALUES ('feed_actions', 6), ('message_actions', 5), ('retail_lines', 8), ('measurements', 4),
           ('deliveries', 4), ('cars', 26)
), counted (table_name, copies) AS (
    SELECT 'feed_actions', copies FROM (SELECT *, count(*) AS copies FROM feed_actions GROUP BY ALL)
    UNION ALL
    SELECT 'message_actions', copies FROM (SELECT *, count(*) AS copies FROM message_actions GROUP BY ALL)
    UNION ALL
    SELECT 'retail_lines', copies FROM (SELECT *, count(*) AS copies FROM retail_lines GROUP BY ALL)
    UNION ALL
    SELECT 'measurements', copies FROM (SELECT *, count(*) AS copies FROM measurements GROUP BY ALL)
    UNION ALL
    SELECT 'deliveries', copies FROM (SELECT *, count(*) AS copies FROM deliveries GROUP BY ALL)
    UNION ALL
    SELECT 'cars', copies FROM (SELECT *, count(*) AS copies FROM cars GROUP BY ALL)
)
SELECT table_name, column_count, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies - 1), 0)::BIGINT AS repeated_rows, coalesce(max(copies), 0) AS max_copies
FROM sources LEFT JOIN counted USING (table_name)
GROUP BY 1, 2
