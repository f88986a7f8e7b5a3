WITH history AS (
    SELECT fare_cents, avg(positive_distance) AS mean, stddev_samp(positive_distance) AS std
    FROM labelled
    WHERE tight AND fare_cents > 1410 AND fare_cents < 6000
    GROUP BY fare_cents
    HAVING min(positive_distance) < max(positive_distance)
)
SELECT delivery_id, trip_key, fare_cents, positive_distance AS distance, (positive_distance - mean) / std AS z
FROM deliveries JOIN history USING (fare_cents)
WHERE tight AND z >= 3
