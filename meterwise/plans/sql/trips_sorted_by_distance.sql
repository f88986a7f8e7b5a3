SELECT row_number() OVER (ORDER BY positive_distance, trip_key) - 1 AS position,
       trip_key, fare_cents,
       row_number() OVER (PARTITION BY fare_cents ORDER BY positive_distance, trip_key) - 1 AS fare_position,
       positive_distance AS distance
FROM labelled
WHERE wide8
