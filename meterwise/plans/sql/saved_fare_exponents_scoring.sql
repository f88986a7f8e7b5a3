-- With centred logarithms, the most likely exponent is the one that leaves the least variance. It is sought in
-- ten-thousandths, on grids that each cover the neighbours of the last one's best point.
WITH exponents AS (
    WITH RECURSIVE logarithms AS (
        SELECT coalesce(fare_cents, 9223372036854775807) AS cents,
               ln(positive_distance) - avg(ln(positive_distance)) OVER fare AS centred
        FROM labelled
        WHERE wide8_moving
        WINDOW fare AS (PARTITION BY fare_cents)
        QUALIFY count(*) OVER fare >= 3 AND min(positive_distance) OVER fare < max(positive_distance) OVER fare
    ), narrowed AS (
        SELECT DISTINCT cents, 10000 AS step, 0::BIGINT AS best FROM logarithms
        UNION ALL
        SELECT cents, step // 10, arg_min(tried, spread)
        FROM (
            SELECT cents, step, tried,
                   var_pop(CASE WHEN tried = 0 THEN centred ELSE (exp(centred * tried / 1e4) - 1) * 1e4 / tried END)
                       AS spread
            FROM (SELECT *, best + step * unnest(range(-10, 11)) AS tried FROM narrowed WHERE step > 0)
            JOIN logarithms USING (cents)
            WHERE abs(tried) <= 50000
            GROUP BY cents, step, tried
        )
        GROUP BY cents, step
    )
    SELECT cents, best / 1e4 AS box_cox_lambda FROM narrowed WHERE step = 0
)
SELECT delivery_id, trip_key, cents AS fare_cents, positive_distance AS distance, box_cox_lambda,
       CASE WHEN box_cox_lambda = 0 THEN ln(positive_distance)
           ELSE (pow(positive_distance, box_cox_lambda) - 1) / box_cox_lambda
       END AS transformed
FROM (SELECT *, coalesce(fare_cents, 9223372036854775807) AS cents FROM deliveries WHERE wide8_moving)
LEFT JOIN exponents USING (cents)
