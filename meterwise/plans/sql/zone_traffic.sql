WITH boxes AS (
    SELECT * FROM zone_boxes
    WHERE isfinite(lat_min) AND isfinite(lat_max) AND isfinite(lon_min) AND isfinite(lon_max)
), starts AS (
    SELECT DISTINCT trip_key, zone_name
    FROM labelled
    JOIN boxes ON pickup_latitude BETWEEN lat_min AND lat_max AND pickup_longitude BETWEEN lon_min AND lon_max
), ends AS (
    SELECT DISTINCT trip_key, zone_name
    FROM labelled
    JOIN boxes ON dropoff_latitude BETWEEN lat_min AND lat_max AND dropoff_longitude BETWEEN lon_min AND lon_max
), touches AS (
    SELECT zone_name, fare_amount, starts.trip_key AS started, ends.trip_key AS ended
    FROM starts FULL JOIN ends USING (trip_key, zone_name) JOIN labelled USING (trip_key)
    WHERE minimal
)
SELECT zone_name, count(started) AS pickups, count(ended) AS dropoffs,
       count(fare_amount) AS trips, avg(fare_amount) AS mean_fare
FROM (SELECT DISTINCT zone_name FROM zone_boxes) LEFT JOIN touches USING (zone_name)
GROUP BY zone_name
