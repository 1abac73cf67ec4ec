-- The records of a JSON export.
SELECT if(isfinite(numeric_value), numeric_value, NULL) AS numeric_value,
       strftime(measured_at, '%Y-%m-%d %H:%M:%S') AS date_text,
       string_value
FROM measurements
