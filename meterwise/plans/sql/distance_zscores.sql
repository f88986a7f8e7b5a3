WITH scored AS (
    SELECT trip_key, fare_amount, fare_cents, positive_distance AS distance,
           CASE WHEN count(*) OVER same_fare = 1 THEN 0
                WHEN min(positive_distance) OVER same_fare < max(positive_distance) OVER same_fare
                THEN (positive_distance - avg(positive_distance) OVER same_fare)
                    / stddev_samp(positive_distance) OVER same_fare
           END AS z
    FROM labelled
    WHERE tight
    WINDOW same_fare AS (PARTITION BY fare_cents)
)
SELECT trip_key, fare_cents, distance, CASE WHEN fare_cents > 1410 AND fare_cents < 6000 THEN z ELSE 0 END AS z
FROM scored
