SELECT 'passenger_count' AS predictor, count(*) AS trips,
       CASE WHEN min(passenger_count) < max(passenger_count) THEN regr_slope(fare_amount, passenger_count) END AS slope,
       avg(fare_amount) - slope * avg(passenger_count) AS intercept
FROM labelled
WHERE minimal
UNION ALL
SELECT 'distance', count(*),
       CASE WHEN min(distance) < max(distance) THEN regr_slope(fare_amount, distance) END AS slope,
       avg(fare_amount) - slope * avg(distance) AS intercept
FROM labelled
WHERE wide8_moving
