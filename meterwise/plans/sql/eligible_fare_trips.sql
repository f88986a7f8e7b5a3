SELECT trip_key, fare_cents, fare_trips
FROM studied
