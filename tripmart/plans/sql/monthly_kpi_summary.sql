, agg AS (
    SELECT count(*) AS n, sum(revenue_cents) AS rev,
           sum(CAST(round(trip_distance * 100) AS BIGINT)) AS dist, count(trip_distance) AS nd,
           sum(passenger_count) * 100 AS pass, count(passenger_count) AS np,
           sum(duration_seconds // 60) * 100 AS mins, count(duration_seconds) AS nm
    FROM fact
)
SELECT CAST(n AS BIGINT) AS total_trips,
       CAST(CAST(rev AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS total_revenue,
       CAST(CAST(CASE WHEN n > 0 THEN sign(rev) * ((2 * abs(rev) + n) // (2 * n)) END AS DECIMAL(20,0)) * 0.01
            AS DECIMAL(18,2)) AS avg_revenue_per_trip,
       CAST(CAST(CASE WHEN nd > 0 THEN sign(dist) * ((2 * abs(dist) + nd) // (2 * nd)) END AS DECIMAL(20,0)) * 0.01
            AS DECIMAL(18,2)) AS avg_distance_per_trip,
       CAST(CAST(CASE WHEN np > 0 THEN sign(pass) * ((2 * abs(pass) + np) // (2 * np)) END AS DECIMAL(20,0)) * 0.01
            AS DECIMAL(18,2)) AS avg_passenger_count,
       CAST(CAST(CASE WHEN nm > 0 THEN sign(mins) * ((2 * abs(mins) + nm) // (2 * nm)) END AS DECIMAL(20,0)) * 0.01
            AS DECIMAL(18,2)) AS avg_trip_duration_minutes
FROM agg
