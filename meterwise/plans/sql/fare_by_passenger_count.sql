SELECT passenger_count, count(*) AS trips,
       min(fare_amount) AS min_fare, avg(fare_amount) AS mean_fare, max(fare_amount) AS max_fare
FROM labelled
WHERE minimal
GROUP BY passenger_count
