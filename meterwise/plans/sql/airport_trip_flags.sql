SELECT trip_key, is_airport
FROM labelled
