-- Common table expressions that precede every other file: the trips of each table, with NaN and infinity as
-- null, their features, and one flag for each cleaning preset.
WITH raw_lines AS NOT MATERIALIZED (
    SELECT 'labelled_line' AS source, 8 AS width, file_name, regexp_replace(line_text, '\r$', '') AS line
    FROM trip_lines
    UNION ALL
    SELECT 'scoring_line', 7, file_name, regexp_replace(line_text, '\r$', '') FROM scoring_lines
), split_lines AS NOT MATERIALIZED (
    SELECT *,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*)?,)*') AS quotes_close,
           [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM raw_lines
), parsed_lines AS NOT MATERIALIZED (
    SELECT source, file_name,
           CASE
               WHEN line = '' OR fields[1] = 'key' THEN 'skipped'
               WHEN NOT quotes_close OR len(fields) <> width THEN 'wrong_width'
               WHEN fields[1] <> ''
                   AND list_bool_and([
                       trim(field) IN ('', 'NaN')
                       OR regexp_full_match(trim(field), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                           AND coalesce(isfinite(try_cast(field AS DOUBLE)), false)
                       FOR field IN fields[2:width - 6] || fields[-5:-2]])
                   AND (trim(fields[-1]) = ''
                       OR regexp_full_match(trim(fields[-1]), '[+-]?\d+')
                           AND try_cast(fields[-1] AS BIGINT) IS NOT NULL)
                   THEN 'accepted'
               ELSE 'bad_value'
           END AS status,
           fields[1] AS trip_key,
           CASE WHEN width = 8 THEN try_cast(fields[2] AS DOUBLE) END AS fare_amount,
           nullif(fields[-6], '') AS pickup_datetime,
           try_cast(fields[-5] AS DOUBLE) AS pickup_longitude,
           try_cast(fields[-4] AS DOUBLE) AS pickup_latitude,
           try_cast(fields[-3] AS DOUBLE) AS dropoff_longitude,
           try_cast(fields[-2] AS DOUBLE) AS dropoff_latitude,
           try_cast(fields[-1] AS BIGINT) AS passenger_count
    FROM split_lines
), every_trip AS NOT MATERIALIZED (
    SELECT 'labelled' AS source, * FROM trips
    UNION ALL BY NAME SELECT 'scoring' AS source, * FROM scoring_trips
    UNION ALL BY NAME SELECT 'feed' AS source, * EXCLUDE (received_at) FROM trip_feed
    UNION ALL BY NAME SELECT * FROM parsed_lines
), finite AS NOT MATERIALIZED (
    SELECT * REPLACE (
               CASE WHEN isfinite(fare_amount) THEN fare_amount END AS fare_amount,
               CASE WHEN isfinite(pickup_longitude) THEN pickup_longitude END AS pickup_longitude,
               CASE WHEN isfinite(pickup_latitude) THEN pickup_latitude END AS pickup_latitude,
               CASE WHEN isfinite(dropoff_longitude) THEN dropoff_longitude END AS dropoff_longitude,
               CASE WHEN isfinite(dropoff_latitude) THEN dropoff_latitude END AS dropoff_latitude
           ),
           CASE WHEN strftime(try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S UTC'), '%Y-%m-%d %H:%M:%S UTC')
                    = pickup_datetime AND pickup_datetime NOT LIKE '0000%'
               THEN try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S UTC')
           END AS pickup_time
    FROM every_trip
), featured AS NOT MATERIALIZED (
    SELECT *,
           hour(pickup_time)::INT AS hour, day(pickup_time)::INT AS day, month(pickup_time)::INT AS month,
           (isodow(pickup_time) - 1)::INT AS weekday, year(pickup_time)::INT AS year,
           CASE WHEN hour(pickup_time) BETWEEN 16 AND 20 THEN 1 ELSE 0 END AS rush_time,
           try_cast(try_cast(fare_amount::VARCHAR AS DECIMAL(30, 2)) * 100 AS BIGINT) AS fare_cents,
           (pickup_longitude + pickup_latitude + dropoff_longitude + dropoff_latitude) IS NOT NULL AS located,
           pickup_longitude <> dropoff_longitude OR pickup_latitude <> dropoff_latitude AS moves,
           CASE WHEN NOT located THEN NULL WHEN NOT moves THEN 0 ELSE 6378.137 * acos(least(1, greatest(-1,
               sin(radians(pickup_latitude)) * sin(radians(dropoff_latitude))
               + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
                   * cos(radians(dropoff_longitude) - radians(pickup_longitude)))))
           END AS distance,
           CASE WHEN located THEN greatest(distance, 0.000095) END AS positive_distance,
           coalesce(
               pickup_latitude BETWEEN 40.639901 AND 40.660645
                   AND pickup_longitude BETWEEN -73.806465 AND -73.777591
               OR dropoff_latitude BETWEEN 40.639901 AND 40.660645
                   AND dropoff_longitude BETWEEN -73.806465 AND -73.777591
               OR pickup_latitude BETWEEN 40.687314 AND 40.697815
                   AND pickup_longitude BETWEEN -74.187967 AND -74.176204
               OR dropoff_latitude BETWEEN 40.687314 AND 40.697815
                   AND dropoff_longitude BETWEEN -74.187967 AND -74.176204,
               false) AS is_airport,
           least(pickup_longitude, dropoff_longitude) AS west, greatest(pickup_longitude, dropoff_longitude) AS east,
           least(pickup_latitude, dropoff_latitude) AS south, greatest(pickup_latitude, dropoff_latitude) AS north,
           located AND west > -80 AND east < -70 AND south > 35 AND north < 45 AS in_region,
           located AND west > -75 AND east < -72 AND south > 40 AND north < 42 AS in_city,
           pickup_time IS NOT NULL AS timed,
           fare_amount > 0 AND passenger_count > 0 AS minimal,
           minimal AND passenger_count < 7 AND in_region AS wide,
           minimal AND passenger_count < 8 AND in_region AS wide8,
           wide8 AND moves AS wide8_moving,
           wide8_moving AND pickup_longitude > -73.8 AND pickup_longitude < -73.75
               AND pickup_latitude > 40.62 AND pickup_latitude < 40.66 AS airport_pickup,
           minimal AND passenger_count < 6 AND in_city AS tight
    FROM finite
), labelled AS NOT MATERIALIZED (
    SELECT * FROM featured WHERE source = 'labelled'
), scoring AS NOT MATERIALIZED (
    SELECT * FROM featured WHERE source = 'scoring'
), deliveries AS NOT MATERIALIZED (
    SELECT DISTINCT * FROM featured WHERE source = 'feed'
), newest_deliveries AS NOT MATERIALIZED (
    SELECT * FROM deliveries QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY trip_key)
), studied AS NOT MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY fare_cents) AS fare_trips
    FROM labelled
    WHERE wide8_moving AND fare_cents % 50 = 0 AND fare_cents <= 30000
    QUALIFY fare_trips >= 3
)
