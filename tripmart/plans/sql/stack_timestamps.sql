SELECT 0 AS role, tpep_pickup_datetime AS ts FROM trip_records
UNION ALL
SELECT 1 AS role, tpep_dropoff_datetime AS ts FROM trip_records
