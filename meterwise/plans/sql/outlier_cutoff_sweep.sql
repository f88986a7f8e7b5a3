WITH scored AS (
    SELECT trip_key, fare_amount, fare_cents, positive_distance AS distance,
           CASE WHEN count(*) OVER same_fare = 1 THEN 0
                WHEN min(positive_distance) OVER same_fare < max(positive_distance) OVER same_fare
                THEN (positive_distance - avg(positive_distance) OVER same_fare)
                    / stddev_samp(positive_distance) OVER same_fare
           END AS z
    FROM labelled
    WHERE tight
    WINDOW same_fare AS (PARTITION BY fare_cents)
), rules AS (
    SELECT *, unnest([1.65, 1.96, 2.58, 3]::DOUBLE[]) AS cutoff
    FROM (VALUES ('two_sided', -1, 999900), ('upper_tail', 1410, 6000)) AS bands (rule, above, below)
)
SELECT rule, cutoff,
       count(trip_key) FILTER (z >= cutoff) AS too_long,
       count(trip_key) FILTER (z <= -cutoff AND rule = 'two_sided') AS too_short,
       count(trip_key) FILTER (z IS NULL) AS no_spread,
       (SELECT count(*) FROM scored) - too_long - too_short - no_spread AS rows_after
FROM rules LEFT JOIN scored ON fare_cents > above AND fare_cents < below
GROUP BY rule, cutoff
