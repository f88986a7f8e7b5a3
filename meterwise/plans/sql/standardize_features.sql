WITH sides AS (
    SELECT source, trip_key,
           pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count,
           hour, day, month, weekday, year, distance
    FROM (SELECT * FROM labelled WHERE wide AND timed UNION ALL SELECT DISTINCT * FROM scoring)
)
SELECT source, trip_key,
       (COLUMNS(* EXCLUDE (source, trip_key))
           - avg(COLUMNS(* EXCLUDE (source, trip_key))) FILTER (source = 'labelled') OVER ())
       / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (source, trip_key))) FILTER (source = 'labelled') OVER (), 0), 1)
FROM sides
