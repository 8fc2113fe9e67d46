SELECT pickup_datetime,
       CAST(pickup_datetime AS DATE) AS date,
       CAST(year(pickup_datetime) AS INTEGER) AS year,
       CAST(month(pickup_datetime) AS INTEGER) AS month,
       CAST(day(pickup_datetime) AS INTEGER) AS day,
       dayname(pickup_datetime) AS day_of_week,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       CAST(minute(pickup_datetime) AS INTEGER) AS minute,
       CAST(second(pickup_datetime) AS INTEGER) AS second,
       CASE WHEN hour(pickup_datetime) BETWEEN 5 AND 11 THEN 'Morning'
            WHEN hour(pickup_datetime) BETWEEN 12 AND 17 THEN 'Afternoon'
            WHEN hour(pickup_datetime) BETWEEN 18 AND 21 THEN 'Evening'
            ELSE 'Night' END AS part_of_day
FROM staged
