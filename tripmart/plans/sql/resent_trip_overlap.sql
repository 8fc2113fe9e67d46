, late AS (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, CAST(passenger_count AS BIGINT) AS passenger_count,
           trip_distance, CAST(ratecodeid AS BIGINT) AS ratecodeid, store_and_fwd_flag, pulocationid, dolocationid,
           payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
           total_amount, congestion_surcharge, airport_fee
    FROM late_trip_records
),
delivered AS (
    SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
           RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
           tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee
    FROM trip_records
),
matched AS (
    SELECT count(*) AS resent FROM late l WHERE EXISTS (
        SELECT 1 FROM delivered d
        WHERE d.VendorID IS NOT DISTINCT FROM l.vendorid
          AND d.tpep_pickup_datetime IS NOT DISTINCT FROM l.tpep_pickup_datetime
          AND d.tpep_dropoff_datetime IS NOT DISTINCT FROM l.tpep_dropoff_datetime
          AND d.passenger_count IS NOT DISTINCT FROM l.passenger_count
          AND d.trip_distance IS NOT DISTINCT FROM l.trip_distance
          AND d.RatecodeID IS NOT DISTINCT FROM l.ratecodeid
          AND d.store_and_fwd_flag IS NOT DISTINCT FROM l.store_and_fwd_flag
          AND d.PULocationID IS NOT DISTINCT FROM l.pulocationid
          AND d.DOLocationID IS NOT DISTINCT FROM l.dolocationid
          AND d.payment_type IS NOT DISTINCT FROM l.payment_type
          AND d.fare_amount IS NOT DISTINCT FROM l.fare_amount
          AND d.extra IS NOT DISTINCT FROM l.extra
          AND d.mta_tax IS NOT DISTINCT FROM l.mta_tax
          AND d.tip_amount IS NOT DISTINCT FROM l.tip_amount
          AND d.tolls_amount IS NOT DISTINCT FROM l.tolls_amount
          AND d.improvement_surcharge IS NOT DISTINCT FROM l.improvement_surcharge
          AND d.total_amount IS NOT DISTINCT FROM l.total_amount
          AND d.congestion_surcharge IS NOT DISTINCT FROM l.congestion_surcharge
          AND d.Airport_fee IS NOT DISTINCT FROM l.airport_fee)
)
SELECT CAST((SELECT count(*) FROM late) AS BIGINT) AS late_rows, CAST(resent AS BIGINT) AS resent_rows,
       CAST((SELECT count(*) FROM late) - resent AS BIGINT) AS new_rows
FROM matched
