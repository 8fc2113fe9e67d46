, pairs AS (
    SELECT pickup_location_id, dropoff_location_id, count(*) AS n, sum(revenue_cents) AS rev
    FROM fact GROUP BY pickup_location_id, dropoff_location_id
)
SELECT pickup_location_id, dropoff_location_id, CAST(n AS BIGINT) AS total_trips,
       CAST(CAST(rev AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS total_revenue
FROM pairs
ORDER BY n DESC, pickup_location_id ASC NULLS LAST, dropoff_location_id ASC NULLS LAST
LIMIT 10
