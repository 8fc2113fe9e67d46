-- Common table expressions shared by the reference queries: the month is
-- detected from the most voted timestamp, raw trips are cleaned, zones are
-- cleaned and de-duplicated, and every cleaned trip carries its pickup
-- calendar parts, known zone ids, duration and revenue in whole cents.
WITH trip_votes AS (
    SELECT ts, count(*) AS votes
    FROM (SELECT tpep_pickup_datetime AS ts FROM trip_records
          UNION ALL
          SELECT tpep_dropoff_datetime AS ts FROM trip_records) AS stacked
    WHERE ts IS NOT NULL
    GROUP BY ts
),
reporting_month AS (
    SELECT ts AS mode_timestamp, votes, CAST(date_trunc('month', ts) AS DATE) AS period_start
    FROM trip_votes
    ORDER BY votes DESC, ts ASC
    LIMIT 1
),
bounds AS (
    SELECT period_start,
           CAST(period_start AS TIMESTAMP) AS month_start,
           CAST(period_start - INTERVAL 1 DAY AS TIMESTAMP) AS lower_bound,
           CAST(period_start + INTERVAL 1 MONTH AS TIMESTAMP) AS upper_bound
    FROM reporting_month
),
raw_checked AS (
    SELECT t.*,
           coalesce(t.fare_amount > 0 AND NOT isnan(t.fare_amount), false) AS fare_ok,
           coalesce(t.passenger_count > 0, false) AS passengers_ok,
           coalesce(t.tpep_pickup_datetime >= b.lower_bound AND t.tpep_pickup_datetime < b.upper_bound
                    AND t.tpep_dropoff_datetime > b.month_start
                    AND t.tpep_dropoff_datetime <= b.upper_bound, false) AS period_ok
    FROM trip_records t, bounds b
),
staged AS (
    SELECT CASE WHEN VendorID = 6 THEN 2 ELSE VendorID END AS vendor_id,
           tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime,
           passenger_count,
           trip_distance,
           CASE WHEN RatecodeID IS NULL OR RatecodeID = 99 THEN 1 ELSE RatecodeID END AS rate_code_id,
           coalesce(store_and_fwd_flag, 'N') AS store_and_fwd_flag,
           PULocationID AS pu_location_id,
           DOLocationID AS do_location_id,
           CASE WHEN payment_type = 0 THEN 5 ELSE payment_type END AS payment_type_id,
           fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
           total_amount, congestion_surcharge, Airport_fee AS airport_fee
    FROM raw_checked
    WHERE fare_ok AND passengers_ok AND period_ok
),
zone_tokens AS (
    SELECT LocationID AS location_id,
           CASE WHEN Borough = 'N/A' THEN NULL ELSE Borough END AS borough,
           CASE WHEN Zone = 'N/A' THEN NULL ELSE Zone END AS zone,
           CASE WHEN service_zone = 'N/A' THEN NULL ELSE service_zone END AS service_zone
    FROM zone_lookup
),
staged_zones AS (
    SELECT location_id,
           coalesce(borough, fill) AS borough,
           coalesce(zone, fill) AS zone,
           coalesce(service_zone, fill) AS service_zone
    FROM (SELECT *, CASE WHEN borough = 'Unknown' THEN 'Unknown'
                         WHEN zone = 'Outside of NYC' THEN 'Outside of NYC' END AS fill
          FROM zone_tokens) AS z
),
location_dim AS (
    SELECT DISTINCT CAST(location_id AS INTEGER) AS location_id, borough, zone, service_zone
    FROM staged_zones
),
known_zones AS (
    SELECT DISTINCT location_id FROM location_dim WHERE location_id IS NOT NULL
),
vendor_dim AS (
    SELECT * FROM (VALUES (1, 'Creative Mobile Technologies, LLC'), (2, 'VeriFone Inc'))
        AS v(vendor_id, vendor_name)
),
rate_code_dim AS (
    SELECT * FROM (VALUES (1, 'Standard rate'), (2, 'JFK'), (3, 'Newark'),
                          (4, 'Nassau or Westchester'), (5, 'Negotiated fare'), (6, 'Group ride'))
        AS r(rate_code_id, rate_code_description)
),
payment_type_dim AS (
    SELECT * FROM (VALUES (1, 'Credit Card'), (2, 'Cash'), (3, 'No Charge'), (4, 'Dispute'),
                          (5, 'Unknown'), (6, 'Voided Trip'))
        AS p(payment_type_id, payment_description)
),
fact AS (
    SELECT s.*,
           CAST(s.pickup_datetime AS DATE) AS trip_date,
           hour(s.pickup_datetime) AS hour_of_day,
           dayname(s.pickup_datetime) AS day_of_week,
           CASE WHEN hour(s.pickup_datetime) BETWEEN 5 AND 11 THEN 'Morning'
                WHEN hour(s.pickup_datetime) BETWEEN 12 AND 17 THEN 'Afternoon'
                WHEN hour(s.pickup_datetime) BETWEEN 18 AND 21 THEN 'Evening'
                ELSE 'Night' END AS part_of_day,
           pz.location_id AS pickup_location_id,
           dz.location_id AS dropoff_location_id,
           CAST(date_diff('second', s.pickup_datetime, s.dropoff_datetime) AS BIGINT) AS duration_seconds,
           CAST(round(s.total_amount * 100) AS BIGINT) AS revenue_cents
    FROM staged s
    LEFT JOIN known_zones pz ON s.pu_location_id = pz.location_id
    LEFT JOIN known_zones dz ON s.do_location_id = dz.location_id
)
