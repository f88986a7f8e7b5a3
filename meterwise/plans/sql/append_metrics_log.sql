WITH runs AS (
    SELECT 1 AS run, distance AS x, fare_amount FROM labelled WHERE wide
    UNION ALL
    SELECT 2, passenger_count, fare_amount FROM labelled WHERE wide
), lines AS (
    SELECT run, CASE WHEN min(x) < max(x) THEN regr_slope(fare_amount, x) ELSE 0 END AS slope,
           avg(fare_amount) - slope * avg(x) AS intercept
    FROM runs
    GROUP BY run
    HAVING min(fare_amount) < max(fare_amount)
), metrics AS (
    SELECT 1 - avg(miss * miss) / var_pop(fare_amount) AS "R2", avg(abs(miss)) AS "MAE",
           sqrt(avg(miss * miss)) AS "RMSE"
    FROM (SELECT *, fare_amount - intercept - slope * x AS miss FROM runs JOIN lines USING (run))
    GROUP BY run
)
SELECT replace(printf('%s : %.3f', title, value), '-0.000', '0.000') AS log_line
FROM (UNPIVOT metrics ON COLUMNS(*) INTO NAME title VALUE value)
