SELECT trip_key, distance, positive_distance
FROM labelled
WHERE minimal
