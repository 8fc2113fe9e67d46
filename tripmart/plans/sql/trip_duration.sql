SELECT pickup_datetime, dropoff_datetime,
       CAST(date_diff('second', pickup_datetime, dropoff_datetime) AS BIGINT) AS duration_seconds,
       CAST(date_diff('second', pickup_datetime, dropoff_datetime) // 60 AS BIGINT) AS duration_minutes
FROM staged
