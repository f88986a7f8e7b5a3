SELECT trip_key, pickup_datetime, pickup_longitude, pickup_latitude,
       dropoff_longitude, dropoff_latitude, passenger_count
FROM featured
WHERE source = 'scoring_line' AND status = 'accepted'
