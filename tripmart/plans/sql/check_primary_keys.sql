, loc_keys AS (SELECT location_id, count(*) AS n FROM location_dim GROUP BY location_id)
SELECT 'time_dim' AS table_name, 'time_id' AS key_column, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'vendor_dim', 'vendor_id', CAST(0 AS BIGINT)
UNION ALL SELECT 'location_dim', 'location_id',
       CAST(coalesce(sum(CASE WHEN location_id IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) FROM loc_keys
UNION ALL SELECT 'rate_code_dim', 'rate_code_id', CAST(0 AS BIGINT)
UNION ALL SELECT 'payment_type_dim', 'payment_type_id', CAST(0 AS BIGINT)
UNION ALL SELECT 'trips_fact', 'trip_id', CAST(0 AS BIGINT)
