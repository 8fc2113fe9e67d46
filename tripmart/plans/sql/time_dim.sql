, seconds AS (
    SELECT DISTINCT ts FROM (
        SELECT date_trunc('second', pickup_datetime) AS ts FROM staged
        UNION ALL
        SELECT date_trunc('second', dropoff_datetime) AS ts FROM staged) AS s
    WHERE ts IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY ts) - 1 AS BIGINT) AS time_id,
       CAST(ts AS DATE) AS date,
       CAST(year(ts) AS INTEGER) AS year,
       CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day,
       dayname(ts) AS day_of_week,
       CAST(hour(ts) AS INTEGER) AS hour,
       CAST(minute(ts) AS INTEGER) AS minute,
       CAST(second(ts) AS INTEGER) AS second,
       CASE WHEN hour(ts) BETWEEN 5 AND 11 THEN 'Morning'
            WHEN hour(ts) BETWEEN 12 AND 17 THEN 'Afternoon'
            WHEN hour(ts) BETWEEN 18 AND 21 THEN 'Evening'
            ELSE 'Night' END AS part_of_day
FROM seconds
