, daily AS (
    SELECT trip_date, count(*) AS total_trips, sum(revenue_cents) AS rev
    FROM fact GROUP BY trip_date
),
framed AS (
    SELECT *,
           sum(rev) OVER (ORDER BY trip_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rev7,
           count(rev) OVER (ORDER BY trip_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7
    FROM daily
),
rounded AS (
    SELECT trip_date, total_trips, rev,
           CAST(rev AS DOUBLE) / total_trips AS exact_per_trip,
           CAST(CAST(sign(rev) * ((2 * abs(rev) + total_trips) // (2 * total_trips)) AS DECIMAL(20,0)) * 0.01
                AS DECIMAL(18,2)) AS avg_revenue_per_trip,
           CAST(CAST(sign(rev7) * ((2 * abs(rev7) + n7) // (2 * n7)) AS DECIMAL(20,0)) * 0.01
                AS DECIMAL(18,2)) AS avg_revenue_last_7_days
    FROM framed
)
SELECT trip_date,
       CAST(CAST(rev AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS daily_total_revenue,
       CAST(total_trips AS BIGINT) AS total_trips,
       avg_revenue_per_trip,
       avg_revenue_last_7_days,
       CAST(rank() OVER (ORDER BY exact_per_trip DESC) AS INTEGER) AS avg_revenue_per_trip_rank,
       CAST(rank() OVER (ORDER BY avg_revenue_last_7_days DESC) AS INTEGER) AS avg_revenue_last_7_days_rank
FROM rounded
ORDER BY trip_date
