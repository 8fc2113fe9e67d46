, keyed AS (SELECT *, count(*) OVER (PARTITION BY location_id) AS rows_with_id FROM location_dim)
SELECT location_id, borough, zone, service_zone, CAST(rows_with_id AS BIGINT) AS rows_with_id
FROM keyed WHERE location_id IS NULL OR rows_with_id > 1
