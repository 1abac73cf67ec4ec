-- Cars per cell of each measure against price.
WITH observed AS (
    SELECT feature, x, price
    FROM cars UNPIVOT (x FOR feature IN (
        symboling, wheelbase, carlength, carwidth, carheight, curbweight, enginesize, boreratio, stroke,
        compressionratio, horsepower, peakrpm, citympg, highwaympg
    ))
    WHERE isfinite(x) AND isfinite(price)
), ranges AS (
    SELECT feature, min(x) AS low, max(x) AS high, min(price) AS cheapest, max(price) AS dearest
    FROM observed
    GROUP BY 1
)
SELECT feature,
       if(low = high, 0, least(floor(10 * (x - low) / (high - low)), 9))::INT AS feature_bin,
       if(cheapest = dearest, 0, least(floor(10 * (price - cheapest) / (dearest - cheapest)), 9))::INT AS price_bin,
       count(*) AS car_count
FROM observed JOIN ranges USING (feature)
GROUP BY 1, 2, 3
