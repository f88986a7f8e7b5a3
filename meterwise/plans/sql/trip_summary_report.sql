WITH numbers AS (
    SELECT fare_amount, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
           passenger_count::DOUBLE AS passenger_count, distance
    FROM labelled
    WHERE minimal
)
SELECT 'count' AS statistic, count(COLUMNS(*))::DOUBLE FROM numbers
UNION ALL SELECT 'mean', avg(COLUMNS(*)) FROM numbers
UNION ALL SELECT 'std', stddev_samp(COLUMNS(*)) FROM numbers
UNION ALL SELECT 'min', min(COLUMNS(*)) FROM numbers
UNION ALL SELECT '25%', quantile_cont(COLUMNS(*), 0.25) FROM numbers
UNION ALL SELECT '50%', quantile_cont(COLUMNS(*), 0.5) FROM numbers
UNION ALL SELECT '75%', quantile_cont(COLUMNS(*), 0.75) FROM numbers
UNION ALL SELECT 'max', max(COLUMNS(*)) FROM numbers
