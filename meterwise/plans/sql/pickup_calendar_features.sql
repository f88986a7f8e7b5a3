SELECT trip_key, pickup_time, hour, day, month, weekday, year, rush_time
FROM labelled
