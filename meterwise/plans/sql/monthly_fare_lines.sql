SELECT year, month, count(*) AS trips, avg(fare_amount) AS mean_fare,
       CASE WHEN min(distance) < max(distance) THEN regr_slope(fare_amount, distance) END AS slope,
       avg(fare_amount) - slope * avg(distance) AS intercept
FROM labelled
WHERE wide AND timed
GROUP BY year, month
