, routes AS (
    SELECT l1.borough AS pickup_location, l2.borough AS dropoff_location, count(*) AS total_trips
    FROM fact f
    LEFT JOIN location_dim l1 ON f.pickup_location_id = l1.location_id
    LEFT JOIN location_dim l2 ON f.dropoff_location_id = l2.location_id
    GROUP BY l1.borough, l2.borough
)
SELECT pickup_location, dropoff_location, CAST(total_trips AS BIGINT) AS total_trips
FROM routes
ORDER BY total_trips DESC, pickup_location ASC NULLS LAST, dropoff_location ASC NULLS LAST
LIMIT 10
