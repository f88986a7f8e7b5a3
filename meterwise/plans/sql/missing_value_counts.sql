WITH in_trips AS (
    SELECT count(*) - count(COLUMNS(*))
    FROM (SELECT trip_key, fare_amount, pickup_datetime, pickup_longitude, pickup_latitude,
                 dropoff_longitude, dropoff_latitude, passenger_count FROM labelled)
), in_scoring AS (
    SELECT count(*) - count(COLUMNS(*))
    FROM (SELECT trip_key, pickup_datetime, pickup_longitude, pickup_latitude,
                 dropoff_longitude, dropoff_latitude, passenger_count FROM scoring)
), counts AS (
    SELECT 'trips' AS table_name, * FROM (UNPIVOT in_trips ON COLUMNS(*) INTO NAME column_name VALUE missing)
    UNION ALL
    SELECT 'scoring_trips', * FROM (UNPIVOT in_scoring ON COLUMNS(*) INTO NAME column_name VALUE missing)
)
SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY missing DESC, column_name)::INT AS position
FROM counts
