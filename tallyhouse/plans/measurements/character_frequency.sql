-- Occurrences of each character in the tags. DuckDB lower-cases letter by letter, so Unicode's two
-- context rules, for the dotted capital I and the final sigma, are applied first.
WITH lowered AS (
    SELECT lower(regexp_replace(
               replace(string_value, 'İ', 'i' || chr(775)), '([\p{Lu}\p{Ll}])Σ([^\p{Lu}\p{Ll}]|$)', '\1ς\2', 'g'
           )) AS tag
    FROM measurements
    WHERE string_value <> ''
)
SELECT symbol, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(tag, '(?s).')) AS symbol FROM lowered)
GROUP BY 1
