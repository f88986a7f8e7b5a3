SELECT trip_key, fare_amount, pickup_datetime, pickup_longitude, pickup_latitude,
       dropoff_longitude, dropoff_latitude, passenger_count
FROM (SELECT * FROM newest_deliveries UNION ALL SELECT * FROM labelled ANTI JOIN trip_feed USING (trip_key))
