, late_cleaned AS (
    SELECT l.tpep_pickup_datetime AS pickup_datetime, l.tpep_dropoff_datetime AS dropoff_datetime
    FROM late_trip_records l, bounds b
    WHERE l.fare_amount > 0 AND NOT isnan(l.fare_amount) AND l.passenger_count > 0
      AND l.tpep_pickup_datetime >= b.lower_bound AND l.tpep_pickup_datetime < b.upper_bound
      AND l.tpep_dropoff_datetime > b.month_start AND l.tpep_dropoff_datetime <= b.upper_bound
),
first_seconds AS (
    SELECT DISTINCT ts FROM (
        SELECT date_trunc('second', pickup_datetime) AS ts FROM staged
        UNION ALL SELECT date_trunc('second', dropoff_datetime) FROM staged) AS s
    WHERE ts IS NOT NULL
),
first_ids AS (SELECT ts, row_number() OVER (ORDER BY ts) - 1 AS time_id FROM first_seconds),
new_seconds AS (
    SELECT DISTINCT ts FROM (
        SELECT date_trunc('second', pickup_datetime) AS ts FROM late_cleaned
        UNION ALL SELECT date_trunc('second', dropoff_datetime) FROM late_cleaned) AS s
    WHERE ts IS NOT NULL AND ts NOT IN (SELECT ts FROM first_seconds)
),
all_ids AS (
    SELECT ts, time_id FROM first_ids
    UNION ALL
    SELECT ts, (SELECT count(*) FROM first_seconds) + row_number() OVER (ORDER BY ts) - 1 FROM new_seconds
)
SELECT CAST(time_id AS BIGINT) AS time_id,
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
FROM all_ids
