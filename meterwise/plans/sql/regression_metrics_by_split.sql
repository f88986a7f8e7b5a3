WITH parts AS (
    SELECT *,
           CASE WHEN row_number() OVER (ORDER BY trip_key DESC) <= ceil(count(*) OVER () / 5)
               THEN 'test' ELSE 'train'
           END AS split
    FROM labelled
    WHERE wide
), line AS (
    SELECT CASE WHEN min(distance) < max(distance) THEN regr_slope(fare_amount, distance) ELSE 0 END AS slope,
           avg(fare_amount) - slope * avg(distance) AS intercept
    FROM parts
    WHERE split = 'train'
), scored AS (
    SELECT *, fare_amount - (SELECT intercept FROM line) - (SELECT slope FROM line) * distance AS miss FROM parts
)
SELECT split, count(*) AS trips,
       CASE WHEN min(fare_amount) < max(fare_amount) THEN 1 - avg(miss * miss) / var_pop(fare_amount) END AS r2,
       avg(abs(miss)) AS mae, avg(miss * miss) AS mse, sqrt(avg(miss * miss)) AS rmse
FROM scored
WHERE miss IS NOT NULL
GROUP BY split
