SELECT trip_key,
       row_number() OVER (ORDER BY trip_key) - 1 AS position,
       CASE WHEN position < 50000 THEN 'train' ELSE 'test' END AS split
FROM trips
