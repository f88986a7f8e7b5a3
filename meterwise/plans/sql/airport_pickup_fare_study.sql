WITH kept AS (
    SELECT fare_cents::HUGEINT AS cents,
           CASE WHEN min(fare_cents) OVER () = max(fare_cents) OVER () THEN 50 ELSE 0 END AS padding,
           min(fare_cents) OVER () - padding AS low,
           max(fare_cents) OVER () + padding AS high
    FROM labelled
    WHERE airport_pickup
), bins AS (
    SELECT low, high, unnest(range(100)) AS bin FROM (SELECT DISTINCT low, high FROM kept)
), counts AS (
    SELECT least(100 * (cents - low) // (high - low), 99) AS bin, count(*) AS trips FROM kept GROUP BY bin
)
SELECT bin::INT AS bin,
       (low + (high - low) / 100 * bin) / 100 AS bin_low,
       (low + (high - low) / 100 * (bin + 1)) / 100 AS bin_high,
       coalesce(counts.trips, 0) AS trips
FROM bins LEFT JOIN counts USING (bin)
