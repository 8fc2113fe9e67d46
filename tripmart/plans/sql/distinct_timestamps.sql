SELECT DISTINCT ts FROM (
    SELECT date_trunc('second', pickup_datetime) AS ts FROM staged
    UNION ALL
    SELECT date_trunc('second', dropoff_datetime) AS ts FROM staged) AS s
WHERE ts IS NOT NULL
