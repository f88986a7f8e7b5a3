WITH passing AS (
    SELECT count(*) AS rows_before,
           count(*) FILTER (located AND fare_amount IS NOT NULL AND pickup_datetime IS NOT NULL
                            AND passenger_count IS NOT NULL) AS complete,
           count(*) FILTER (located) AS has_distance,
           count(*) FILTER (minimal) AS minimal,
           count(*) FILTER (wide) AS wide,
           count(*) FILTER (wide8) AS wide8,
           count(*) FILTER (wide8_moving) AS wide8_moving,
           count(*) FILTER (airport_pickup) AS airport_pickup,
           count(*) FILTER (tight) AS tight
    FROM labelled
)
SELECT preset, rows_before, rows_after, rows_before - rows_after AS rows_removed
FROM (UNPIVOT passing ON COLUMNS(* EXCLUDE (rows_before)) INTO NAME preset VALUE rows_after)
