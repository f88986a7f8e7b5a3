SELECT percentile::INT AS percentile,
       (SELECT quantile_cont(fare_amount, [0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.55,
                                           0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 1])
        FROM labelled
        WHERE wide8_moving)[percentile // 5 - 1] AS value
FROM range(10, 101, 5) AS wanted (percentile)
