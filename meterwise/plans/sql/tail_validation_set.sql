SELECT trip_key, fare_amount, pickup_datetime, pickup_longitude, pickup_latitude,
       dropoff_longitude, dropoff_latitude, passenger_count
FROM labelled
WHERE tight
QUALIFY row_number() OVER (ORDER BY trip_key DESC) <= (SELECT count(DISTINCT trip_key) FROM scoring WHERE located)
