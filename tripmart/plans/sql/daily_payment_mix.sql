, per_desc AS (
    SELECT f.trip_date, p.payment_description, count(*) AS n
    FROM fact f JOIN payment_type_dim p ON f.payment_type_id = p.payment_type_id
    GROUP BY f.trip_date, p.payment_description
),
totals AS (SELECT *, sum(n) OVER (PARTITION BY trip_date) AS day_trips FROM per_desc)
SELECT trip_date, payment_description, CAST(n AS BIGINT) AS total_trips,
       CAST(CAST((2 * n * 10000 + day_trips) // (2 * day_trips) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2))
           AS percentage_of_day
FROM totals
ORDER BY trip_date, total_trips DESC
