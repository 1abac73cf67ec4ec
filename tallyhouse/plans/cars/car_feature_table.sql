-- Every car as numeric features and a label.
WITH decoded AS (
    SELECT *, lower(string_split(carname, ' ')[1]) AS maker,
           CASE doornumber WHEN 'two' THEN 2 WHEN 'four' THEN 4 END AS doors,
           CASE cylindernumber WHEN 'two' THEN 2 WHEN 'three' THEN 3 WHEN 'four' THEN 4 WHEN 'five' THEN 5
                               WHEN 'six' THEN 6 WHEN 'eight' THEN 8 WHEN 'twelve' THEN 12 END AS cylinders
    FROM cars
), listed AS (
    SELECT *, list_sort(list_distinct([
        'maker_' || maker, 'fueltype_' || fueltype, 'aspiration_' || aspiration, 'carbody_' || carbody,
        'drivewheel_' || drivewheel, 'enginelocation_' || enginelocation, 'enginetype_' || enginetype,
        'fuelsystem_' || fuelsystem
    ])) AS indicators, [
        symboling, wheelbase, carlength, carwidth, carheight, curbweight, enginesize, boreratio, stroke,
        compressionratio, horsepower, peakrpm, citympg, highwaympg, doors, cylinders
    ] AS numbers
    FROM decoded
), known AS (
    SELECT *, (SELECT list_sort(list_distinct(flatten(list(indicators)))) FROM listed) AS levels FROM listed
)
SELECT car_id, maker, doors, cylinders, indicators,
       [if(isfinite(x), x, NULL) FOR x IN numbers]
           || [list_contains(indicators, name)::DOUBLE FOR name IN levels] AS features,
       if(isfinite(price), price, NULL) AS price
FROM known
