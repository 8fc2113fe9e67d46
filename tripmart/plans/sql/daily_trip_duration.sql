, per_day AS (
    SELECT trip_date, sum(duration_seconds // 60) * 100 AS s, count(duration_seconds) AS n
    FROM fact GROUP BY trip_date
)
SELECT trip_date,
       CAST(CAST(CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + n) // (2 * n)) END AS DECIMAL(20,0)) * 0.01
            AS DECIMAL(18,2)) AS avg_trip_duration_minutes
FROM per_day
ORDER BY avg_trip_duration_minutes DESC
