WITH complete AS (
    SELECT *,
           nullif(max(hour) OVER (), 0) AS hour_period, max(day) OVER () AS day_period,
           nullif(max(weekday) OVER (), 0) AS weekday_period, max(month) OVER () AS month_period
    FROM labelled
    WHERE timed AND located AND fare_amount IS NOT NULL AND passenger_count IS NOT NULL
)
SELECT trip_key,
       round(cos(2 * pi() * hour / hour_period), 9) AS hour_cos,
       round(sin(2 * pi() * hour / hour_period), 9) AS hour_sin,
       round(cos(2 * pi() * day / day_period), 9) AS day_cos,
       round(sin(2 * pi() * day / day_period), 9) AS day_sin,
       round(cos(2 * pi() * weekday / weekday_period), 9) AS weekday_cos,
       round(sin(2 * pi() * weekday / weekday_period), 9) AS weekday_sin,
       round(cos(2 * pi() * month / month_period), 9) AS month_cos,
       round(sin(2 * pi() * month / month_period), 9) AS month_sin
FROM complete
