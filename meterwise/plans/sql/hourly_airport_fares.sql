SELECT hour, is_airport, count(*) AS trips, avg(fare_amount) AS mean_fare, avg(distance) AS mean_distance
FROM labelled
WHERE wide AND timed
GROUP BY hour, is_airport
