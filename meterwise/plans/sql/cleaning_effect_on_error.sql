WITH parts AS (
    SELECT *,
           CASE WHEN row_number() OVER (ORDER BY trip_key DESC) <= ceil(count(*) OVER () / 5)
               THEN 'test' ELSE 'train'
           END AS split
    FROM labelled
    WHERE wide
), scored AS (
    SELECT trip_key, fare_amount, fare_cents, distance,
           CASE WHEN count(*) OVER same_fare = 1 THEN 0
                WHEN min(distance) OVER same_fare < max(distance) OVER same_fare
                THEN (distance - avg(distance) OVER same_fare)
                    / stddev_samp(distance) OVER same_fare
           END AS z
    FROM parts
    WHERE split = 'train'
    WINDOW same_fare AS (PARTITION BY fare_cents)
), lines AS (
    SELECT cleaner, count(trip_key) AS train_rows,
           CASE WHEN min(distance) < max(distance) THEN regr_slope(fare_amount, distance) END AS slope,
           avg(fare_amount) - slope * avg(distance) AS intercept
    FROM (VALUES ('none'), ('two_sided'), ('upper_tail')) AS cleaners (cleaner)
    LEFT JOIN scored ON CASE cleaner
        WHEN 'two_sided' THEN abs(z) < 3 OR fare_cents >= 999900
        WHEN 'upper_tail' THEN z < 3 OR fare_cents <= 1410 OR fare_cents >= 6000
        ELSE true
    END
    GROUP BY cleaner
), tested AS (
    SELECT cleaner, train_rows, fare_amount, fare_amount - intercept - slope * distance AS miss
    FROM lines LEFT JOIN parts ON split = 'test'
)
SELECT cleaner, train_rows, count(fare_amount) AS test_rows,
       CASE WHEN min(fare_amount) < max(fare_amount) THEN 1 - avg(miss * miss) / var_pop(fare_amount) END AS r2,
       avg(abs(miss)) AS mae, avg(miss * miss) AS mse, sqrt(avg(miss * miss)) AS rmse
FROM tested
GROUP BY cleaner, train_rows
