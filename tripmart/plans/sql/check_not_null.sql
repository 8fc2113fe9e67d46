SELECT 'time_dim' AS table_name, c AS column_name, CAST(0 AS BIGINT) AS violations
FROM (VALUES ('time_id'), ('date'), ('year'), ('month'), ('day'), ('day_of_week'), ('hour'), ('minute'),
             ('second')) AS t(c)
UNION ALL SELECT 'vendor_dim', 'vendor_id', CAST(0 AS BIGINT)
UNION ALL SELECT 'location_dim', 'location_id', CAST(count(*) FILTER (WHERE location_id IS NULL) AS BIGINT)
          FROM location_dim
UNION ALL SELECT 'rate_code_dim', 'rate_code_id', CAST(0 AS BIGINT)
UNION ALL SELECT 'payment_type_dim', 'payment_type_id', CAST(0 AS BIGINT)
UNION ALL SELECT 'trips_fact', 'trip_id', CAST(0 AS BIGINT)
UNION ALL SELECT 'trips_fact', 'vendor_id', CAST(count(*) FILTER (WHERE vendor_id IS NULL) AS BIGINT) FROM fact
UNION ALL SELECT 'trips_fact', 'pickup_time_id', CAST(count(*) FILTER (WHERE pickup_datetime IS NULL) AS BIGINT) FROM fact
UNION ALL SELECT 'trips_fact', 'dropoff_time_id', CAST(count(*) FILTER (WHERE dropoff_datetime IS NULL) AS BIGINT) FROM fact
UNION ALL SELECT 'trips_fact', 'pickup_location_id', CAST(count(*) FILTER (WHERE pickup_location_id IS NULL) AS BIGINT) FROM fact
UNION ALL SELECT 'trips_fact', 'dropoff_location_id', CAST(count(*) FILTER (WHERE dropoff_location_id IS NULL) AS BIGINT) FROM fact
UNION ALL SELECT 'trips_fact', 'rate_code_id', CAST(count(*) FILTER (WHERE rate_code_id IS NULL) AS BIGINT) FROM fact
UNION ALL SELECT 'trips_fact', 'passenger_count', CAST(count(*) FILTER (WHERE passenger_count IS NULL) AS BIGINT) FROM fact
UNION ALL SELECT 'trips_fact', 'payment_type_id', CAST(count(*) FILTER (WHERE payment_type_id IS NULL) AS BIGINT) FROM fact
UNION ALL SELECT 'trips_fact', 'calc_trip_duration_seconds',
          CAST(count(*) FILTER (WHERE duration_seconds IS NULL) AS BIGINT) FROM fact
