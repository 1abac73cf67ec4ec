-- The twenty countries with the most lines.
SELECT (row_number() OVER ranking)::INT AS rank_no, country, line_count,
       line_count / sum(line_count) OVER () AS line_share,
       sum(line_count) OVER ranking / sum(line_count) OVER () AS cumulative_share
FROM (SELECT country, count(*) AS line_count FROM retail_lines WHERE country IS NOT NULL GROUP BY 1)
WINDOW ranking AS (ORDER BY line_count DESC, country)
QUALIFY rank_no <= 20
