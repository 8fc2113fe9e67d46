, per_vendor AS (
    SELECT trip_date, vendor_id, count(*) AS n, sum(revenue_cents) AS rev
    FROM fact GROUP BY trip_date, vendor_id
)
SELECT p.trip_date, CAST(p.vendor_id AS INTEGER) AS vendor_id, v.vendor_name, CAST(p.n AS BIGINT) AS total_trips,
       CAST(CAST(p.rev AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS total_revenue,
       CAST(CAST(sign(p.rev) * ((2 * abs(p.rev) + p.n) // (2 * p.n)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2))
           AS avg_revenue_per_trip
FROM per_vendor p LEFT JOIN vendor_dim v ON p.vendor_id = v.vendor_id
ORDER BY p.trip_date, p.vendor_id
