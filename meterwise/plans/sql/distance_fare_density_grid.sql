SELECT floor(2 * distance)::INT AS distance_cell, floor(fare_amount)::BIGINT AS fare_cell, count(*) AS trips
FROM labelled
WHERE wide8_moving
GROUP BY ALL
