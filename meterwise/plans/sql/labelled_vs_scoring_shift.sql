WITH names AS (
    SELECT unnest(['pickup_longitude', 'pickup_latitude', 'dropoff_longitude', 'dropoff_latitude',
                   'passenger_count', 'hour', 'day', 'month', 'weekday', 'year', 'distance']) AS feature
), kept AS (
    SELECT DISTINCT source, trip_key,
           pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count,
           hour, day, month, weekday, year, distance
    FROM featured
    WHERE passenger_count BETWEEN 1 AND 5 AND in_city AND timed
)
SELECT feature,
       count(value) FILTER (source = 'labelled') AS labelled_rows,
       avg(value) FILTER (source = 'labelled') AS labelled_mean,
       stddev_pop(value) FILTER (source = 'labelled') AS labelled_std,
       count(value) FILTER (source = 'scoring') AS scoring_rows,
       avg(value) FILTER (source = 'scoring') AS scoring_mean,
       stddev_pop(value) FILTER (source = 'scoring') AS scoring_std,
       (scoring_mean - labelled_mean) / nullif(labelled_std, 0) AS shift
FROM names
LEFT JOIN (UNPIVOT kept ON COLUMNS(* EXCLUDE (source, trip_key)) INTO NAME feature VALUE value) USING (feature)
GROUP BY feature
