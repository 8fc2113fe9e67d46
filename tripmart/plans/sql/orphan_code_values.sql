, refs AS (
    SELECT 'fk_vendor' AS constraint_name, CAST(vendor_id AS BIGINT) AS value FROM fact
    WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM vendor_dim)
    UNION ALL
    SELECT 'fk_pickup_location', CAST(pickup_location_id AS BIGINT) FROM fact
    WHERE pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (SELECT location_id FROM known_zones)
    UNION ALL
    SELECT 'fk_dropoff_location', CAST(dropoff_location_id AS BIGINT) FROM fact
    WHERE dropoff_location_id IS NOT NULL AND dropoff_location_id NOT IN (SELECT location_id FROM known_zones)
    UNION ALL
    SELECT 'fk_rate_code', CAST(rate_code_id AS BIGINT) FROM fact
    WHERE rate_code_id IS NOT NULL AND rate_code_id NOT IN (SELECT rate_code_id FROM rate_code_dim)
    UNION ALL
    SELECT 'fk_payment_type', CAST(payment_type_id AS BIGINT) FROM fact
    WHERE payment_type_id IS NOT NULL AND payment_type_id NOT IN (SELECT payment_type_id FROM payment_type_dim)
)
SELECT constraint_name, value, CAST(count(*) AS BIGINT) AS trips
FROM refs GROUP BY constraint_name, value
