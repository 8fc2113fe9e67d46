, agg AS (
    SELECT sum(CAST(round(trip_distance * 100) AS BIGINT)) AS s, count(trip_distance) AS n FROM fact
)
SELECT CAST(CAST(CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + n) // (2 * n)) END AS DECIMAL(20,0)) * 0.01
            AS DECIMAL(18,2)) AS avg_distance_per_trip
FROM agg
