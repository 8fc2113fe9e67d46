, counts AS (
    SELECT count(*) AS all_trips,
           count(*) FILTER (WHERE duration_seconds < 0) AS negative_duration,
           count(*) FILTER (WHERE duration_seconds = 0) AS zero_duration,
           count(*) FILTER (WHERE trip_distance < 0) AS negative_distance,
           count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
           count(*) FILTER (WHERE pickup_location_id IS NULL) AS unknown_pickup_zone,
           count(*) FILTER (WHERE dropoff_location_id IS NULL) AS unknown_dropoff_zone
    FROM fact
),
rules AS (
    SELECT 'all_trips' AS rule, all_trips AS trips, all_trips AS total FROM counts
    UNION ALL SELECT 'negative_duration', negative_duration, all_trips FROM counts
    UNION ALL SELECT 'zero_duration', zero_duration, all_trips FROM counts
    UNION ALL SELECT 'negative_distance', negative_distance, all_trips FROM counts
    UNION ALL SELECT 'zero_distance', zero_distance, all_trips FROM counts
    UNION ALL SELECT 'unknown_pickup_zone', unknown_pickup_zone, all_trips FROM counts
    UNION ALL SELECT 'unknown_dropoff_zone', unknown_dropoff_zone, all_trips FROM counts
)
SELECT rule, CAST(trips AS BIGINT) AS trips,
       CAST(CAST(CASE WHEN total > 0 THEN (2 * trips * 10000 + total) // (2 * total) END AS DECIMAL(20,0)) * 0.01
            AS DECIMAL(18,2)) AS share
FROM rules
