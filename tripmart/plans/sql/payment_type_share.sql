, per_desc AS (
    SELECT p.payment_description, count(*) AS total_trips
    FROM fact f JOIN payment_type_dim p ON f.payment_type_id = p.payment_type_id
    GROUP BY p.payment_description
),
totals AS (SELECT *, sum(total_trips) OVER () AS all_trips FROM per_desc)
SELECT payment_description, CAST(total_trips AS BIGINT) AS total_trips,
       CAST(CAST((2 * total_trips * 10000 + all_trips) // (2 * all_trips) AS DECIMAL(20,0)) * 0.01
            AS DECIMAL(18,2)) AS percentage_usage
FROM totals
ORDER BY total_trips DESC
