WITH kept AS (
    SELECT * FROM labelled WHERE wide AND timed
), line AS (
    SELECT CASE WHEN min(distance) < max(distance) THEN regr_slope(fare_amount, distance) ELSE 0 END AS slope,
           avg(fare_amount) - slope * avg(distance) AS intercept
    FROM kept
), scored AS (
    SELECT *, fare_amount - (SELECT intercept FROM line) - (SELECT slope FROM line) * distance AS miss FROM kept
)
SELECT year, rush_time, is_airport, count(*) AS trips,
       avg(miss) AS mean_residual, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM scored
GROUP BY ALL
