WITH ends AS (
    SELECT pickup_longitude AS lon, pickup_latitude AS lat, true AS is_pickup FROM labelled WHERE minimal
    UNION ALL
    SELECT dropoff_longitude, dropoff_latitude, false FROM labelled WHERE minimal
)
SELECT floor(lon * 200)::INT AS cell_x, floor(lat * 200)::INT AS cell_y,
       count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs, count(*) AS points
FROM ends
WHERE abs(lon) <= 180 AND abs(lat) <= 90
GROUP BY ALL
