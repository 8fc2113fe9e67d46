, per_desc AS (
    SELECT r.rate_code_description, count(*) AS n, sum(f.revenue_cents) AS s
    FROM fact f LEFT JOIN rate_code_dim r ON f.rate_code_id = r.rate_code_id
    GROUP BY r.rate_code_description
)
SELECT rate_code_description, CAST(n AS BIGINT) AS total_trips,
       CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS avg_revenue
FROM per_desc
ORDER BY avg_revenue DESC
