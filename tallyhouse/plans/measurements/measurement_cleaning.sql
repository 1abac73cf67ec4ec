-- The measurements after the four cleaning rules.
WITH complete AS (
    SELECT DISTINCT *
    FROM measurements
    WHERE isfinite(numeric_value) AND measured_at IS NOT NULL AND replace(string_value, ' ', '') <> ''
)
SELECT * REPLACE (if(regexp_matches(string_value, '[0-9]'), string_value, '') AS string_value)
FROM complete
WHERE hour(measured_at) NOT BETWEEN 1 AND 3
