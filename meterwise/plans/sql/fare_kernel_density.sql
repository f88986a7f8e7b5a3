WITH kept AS (
    SELECT fare_amount, min(fare_amount) OVER () AS low, max(fare_amount) OVER () AS high,
           stddev_samp(fare_amount) OVER () * pow(count(*) OVER (), -0.2) AS bandwidth
    FROM labelled
    WHERE wide
), kernels AS (
    SELECT *, unnest(range(200)) AS point FROM kept WHERE low < high
), curve AS (
    SELECT point, low + (high - low) / 199 * point AS fare,
           avg(exp(-pow((low + (high - low) / 199 * point - fare_amount) / bandwidth, 2) / 2)
               / bandwidth / sqrt(2 * pi())) AS height
    FROM kernels
    GROUP BY ALL
)
SELECT point::INT AS point, fare, CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density
FROM curve
