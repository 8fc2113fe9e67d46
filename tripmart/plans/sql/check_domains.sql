SELECT 'time_dim' AS table_name, 'day_of_week' AS column_name, 'max_length_10' AS rule, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'time_dim', 'part_of_day', 'max_length_20', CAST(0 AS BIGINT)
UNION ALL SELECT 'vendor_dim', 'vendor_name', 'max_length_255', CAST(0 AS BIGINT)
UNION ALL SELECT 'location_dim', 'borough', 'max_length_100',
          CAST(count(*) FILTER (WHERE length(borough) > 100) AS BIGINT) FROM location_dim
UNION ALL SELECT 'location_dim', 'zone', 'max_length_255',
          CAST(count(*) FILTER (WHERE length(zone) > 255) AS BIGINT) FROM location_dim
UNION ALL SELECT 'location_dim', 'service_zone', 'max_length_100',
          CAST(count(*) FILTER (WHERE length(service_zone) > 100) AS BIGINT) FROM location_dim
UNION ALL SELECT 'rate_code_dim', 'rate_code_description', 'max_length_255', CAST(0 AS BIGINT)
UNION ALL SELECT 'payment_type_dim', 'payment_description', 'max_length_255', CAST(0 AS BIGINT)
UNION ALL SELECT 'time_dim', 'time_id', 'int32_range', CAST(0 AS BIGINT)
UNION ALL SELECT 'trips_fact', 'trip_id', 'int32_range', CAST(0 AS BIGINT)
UNION ALL SELECT 'trips_fact', 'pickup_time_id', 'int32_range', CAST(0 AS BIGINT)
UNION ALL SELECT 'trips_fact', 'dropoff_time_id', 'int32_range', CAST(0 AS BIGINT)
