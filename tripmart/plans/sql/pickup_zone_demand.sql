, zones AS (
    SELECT pickup_location_id, count(*) AS n, sum(revenue_cents) AS rev
    FROM fact GROUP BY pickup_location_id
),
totals AS (SELECT *, sum(n) OVER () AS all_trips FROM zones)
SELECT pickup_location_id, CAST(n AS BIGINT) AS total_trips,
       CAST(CAST(rev AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS total_revenue,
       CAST(CAST((2 * n * 10000 + all_trips) // (2 * all_trips) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2))
           AS share_of_trips,
       CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS demand_rank
FROM totals
ORDER BY demand_rank, pickup_location_id
