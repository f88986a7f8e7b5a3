WITH written AS (
    SELECT fare_amount::VARCHAR::DECIMAL(38, 20) AS fare FROM labelled WHERE abs(fare_amount) < 1e16
)
SELECT round(fare, 1)::DECIMAL(18, 1) AS rounded_fare,
       count(*) AS trips,
       count(*) FILTER (round(fare, 1) <> fare) AS changed
FROM written
GROUP BY rounded_fare
