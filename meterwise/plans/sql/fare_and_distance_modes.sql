WITH rounded AS (
    SELECT 'fare_amount' AS measure, fare_cents / 100 AS mode FROM labelled WHERE wide8_moving
    UNION ALL
    SELECT 'distance', round(distance, 3) FROM labelled WHERE wide8_moving
)
SELECT measure, mode, count(*) AS trips
FROM rounded
GROUP BY measure, mode
QUALIFY row_number() OVER (PARTITION BY measure ORDER BY count(*) DESC, mode) = 1
