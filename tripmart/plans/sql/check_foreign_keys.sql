, names AS (
    SELECT * FROM (VALUES ('fk_vendor', 'vendor_id'), ('fk_pickup_time', 'pickup_time_id'),
                          ('fk_dropoff_time', 'dropoff_time_id'), ('fk_pickup_location', 'pickup_location_id'),
                          ('fk_dropoff_location', 'dropoff_location_id'), ('fk_rate_code', 'rate_code_id'),
                          ('fk_payment_type', 'payment_type_id')) AS n(constraint_name, column_name)
),
orphans AS (
    SELECT 'fk_vendor' AS constraint_name, count(*) AS v FROM fact
    WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM vendor_dim)
    UNION ALL
    SELECT 'fk_rate_code', count(*) FROM fact
    WHERE rate_code_id IS NOT NULL AND rate_code_id NOT IN (SELECT rate_code_id FROM rate_code_dim)
    UNION ALL
    SELECT 'fk_payment_type', count(*) FROM fact
    WHERE payment_type_id IS NOT NULL AND payment_type_id NOT IN (SELECT payment_type_id FROM payment_type_dim)
)
SELECT n.constraint_name, n.column_name, CAST(coalesce(o.v, 0) AS BIGINT) AS violations
FROM names n LEFT JOIN orphans o ON n.constraint_name = o.constraint_name
