WITH with_periods AS (
    SELECT *,
           (SELECT max(hour) + 1 FROM labelled) AS hour_period,
           (SELECT max(day) + 1 FROM labelled) AS day_period,
           (SELECT max(weekday) + 1 FROM labelled) AS weekday_period,
           (SELECT max(month) + 1 FROM labelled) AS month_period
    FROM scoring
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
FROM with_periods
