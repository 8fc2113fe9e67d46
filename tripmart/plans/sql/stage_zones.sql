SELECT CAST(location_id AS BIGINT) AS location_id, borough, zone, service_zone FROM staged_zones
