-- Every measure under three scalings.
WITH observed AS (
    SELECT car_id, feature, x
    FROM cars UNPIVOT (x FOR feature IN (
        symboling, wheelbase, carlength, carwidth, carheight, curbweight, enginesize, boreratio, stroke,
        compressionratio, horsepower, peakrpm, citympg, highwaympg
    ))
    WHERE isfinite(x)
), figures AS (
    SELECT feature, median(x) AS middle, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,
           avg(x) AS mean, stddev_pop(x) AS deviation, min(x) AS low, max(x) - min(x) AS span
    FROM observed
    GROUP BY 1
)
SELECT car_id, feature, x AS raw_value,
       (x - middle) / if(iqr = 0, 1, iqr) AS robust_scaled,
       (x - mean) / if(span = 0, 1, deviation) AS standard_scaled,
       (x - low) / if(span = 0, 1, span) AS minmax_scaled
FROM observed JOIN figures USING (feature)
