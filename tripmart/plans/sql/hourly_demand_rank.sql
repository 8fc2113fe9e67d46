, hourly AS (SELECT hour_of_day, count(*) AS total_trips FROM fact GROUP BY hour_of_day)
SELECT CAST(hour_of_day AS INTEGER) AS hour_of_day, CAST(total_trips AS BIGINT) AS total_trips,
       CAST(rank() OVER (ORDER BY total_trips DESC) AS INTEGER) AS demand_rank
FROM hourly
ORDER BY demand_rank, hour_of_day
