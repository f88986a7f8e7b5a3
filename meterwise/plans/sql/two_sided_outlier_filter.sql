WITH scored AS (
    SELECT trip_key, fare_amount, fare_cents, distance,
           CASE WHEN count(*) OVER same_fare = 1 THEN 0
                WHEN min(distance) OVER same_fare < max(distance) OVER same_fare
                THEN (distance - avg(distance) OVER same_fare)
                    / stddev_samp(distance) OVER same_fare
           END AS z
    FROM labelled
    WHERE minimal AND located
    WINDOW same_fare AS (PARTITION BY fare_cents)
)
SELECT trip_key, fare_cents, distance
FROM scored
WHERE abs(z) < 3 OR fare_cents <= 0 OR fare_cents >= 999900
