, flags AS (
    SELECT *, fare_ok AND passengers_ok AND period_ok AS kept FROM raw_checked
),
counts AS (
    SELECT count(*) AS input_rows,
           count(*) FILTER (WHERE NOT fare_ok) AS fare_not_positive,
           count(*) FILTER (WHERE NOT passengers_ok) AS passengers_not_positive,
           count(*) FILTER (WHERE NOT period_ok) AS outside_period,
           count(*) FILTER (WHERE kept) AS kept_rows,
           count(*) FILTER (WHERE kept AND RatecodeID IS NULL) AS rate_code_null_filled,
           count(*) FILTER (WHERE kept AND RatecodeID = 99) AS rate_code_99_recoded,
           count(*) FILTER (WHERE kept AND store_and_fwd_flag IS NULL) AS flag_null_filled,
           count(*) FILTER (WHERE kept AND VendorID = 6) AS vendor_6_recoded,
           count(*) FILTER (WHERE kept AND payment_type = 0) AS payment_0_recoded
    FROM flags
)
SELECT rule, CAST(rows AS BIGINT) AS rows FROM counts
UNPIVOT (rows FOR rule IN (input_rows, fare_not_positive, passengers_not_positive, outside_period, kept_rows,
                           rate_code_null_filled, rate_code_99_recoded, flag_null_filled, vendor_6_recoded,
                           payment_0_recoded))
