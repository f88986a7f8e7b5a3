WITH ranges AS (
    SELECT fare_cents, count(*) AS n, min(distance) AS low, (max(distance) - min(distance)) / 200 AS width
    FROM studied
    GROUP BY fare_cents
    HAVING min(distance) < max(distance)
), counts AS (
    SELECT fare_cents, least(floor((distance - low) / width), 199) AS bin, count(*) AS inside
    FROM studied JOIN ranges USING (fare_cents)
    GROUP BY ALL
)
SELECT fare_cents, bin::INT AS bin, low + width * bin AS bin_low, low + width * (bin + 1) AS bin_high,
       coalesce(inside, 0) AS trips, coalesce(inside, 0) / n / width AS density
FROM (SELECT *, unnest(range(200)) AS bin FROM ranges) LEFT JOIN counts USING (fare_cents, bin)
