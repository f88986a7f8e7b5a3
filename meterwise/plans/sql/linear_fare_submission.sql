WITH line AS (
    SELECT CASE WHEN min(distance) < max(distance) THEN regr_slope(fare_amount, distance) END AS slope,
           avg(fare_amount) - slope * avg(distance) AS intercept
    FROM labelled
    WHERE wide8_moving
)
SELECT DISTINCT trip_key, (SELECT intercept FROM line) + (SELECT slope FROM line) * distance AS fare_amount
FROM scoring
