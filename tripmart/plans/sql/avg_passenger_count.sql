, agg AS (
    SELECT sum(passenger_count) * 100 AS s, count(passenger_count) AS n FROM fact
)
SELECT CAST(CAST(CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + n) // (2 * n)) END AS DECIMAL(20,0)) * 0.01
            AS DECIMAL(18,2)) AS avg_passenger_count
FROM agg
