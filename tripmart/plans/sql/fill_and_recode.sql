SELECT CASE WHEN VendorID = 6 THEN 2 ELSE VendorID END AS vendor_id,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       coalesce(passenger_count, 1) AS passenger_count, trip_distance,
       CASE WHEN RatecodeID IS NULL OR RatecodeID = 99 THEN 1 ELSE RatecodeID END AS rate_code_id,
       coalesce(store_and_fwd_flag, 'N') AS store_and_fwd_flag,
       PULocationID AS pu_location_id, DOLocationID AS do_location_id,
       CASE WHEN payment_type = 0 THEN 5 ELSE payment_type END AS payment_type_id,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, Airport_fee AS airport_fee
FROM trip_records
