SELECT trip_date, CAST(hour_of_day AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS total_trips,
       CAST(CAST(sum(revenue_cents) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS total_revenue
FROM fact
GROUP BY trip_date, hour_of_day
ORDER BY trip_date, hour_of_day
