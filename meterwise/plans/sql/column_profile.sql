WITH filled AS (
    SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM labelled
), declared (column_name, position, data_type) AS (
    VALUES ('trip_key', 0, 'string'),
           ('fare_amount', 1, 'double'),
           ('pickup_datetime', 2, 'string'),
           ('pickup_longitude', 3, 'double'),
           ('pickup_latitude', 4, 'double'),
           ('dropoff_longitude', 5, 'double'),
           ('dropoff_latitude', 6, 'double'),
           ('passenger_count', 7, 'bigint'),
           ('hour', 8, 'int'),
           ('day', 9, 'int'),
           ('month', 10, 'int'),
           ('weekday', 11, 'int'),
           ('year', 12, 'int'),
           ('distance', 13, 'double')
)
SELECT column_name, position, data_type, non_null, total_rows
FROM declared
JOIN (UNPIVOT filled ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE non_null) USING (column_name)
