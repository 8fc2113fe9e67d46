"""Layouts of the raw inputs, the staging tables and the star schema."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw trip file as vendors deliver it: names keep their source capitalisation.
RAW_TRIP_SCHEMA = T.StructType([
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.LongType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.LongType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("Airport_fee", T.DoubleType()),
])

# The same layout with lower-cased names: what every landed file is aligned to.
CANONICAL_TRIP_SCHEMA = T.StructType(
    [T.StructField(f.name.lower(), f.dataType) for f in RAW_TRIP_SCHEMA.fields])

# Renames applied after lower-casing the raw names.
TRIP_RENAMES = {
    "vendorid": "vendor_id",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pu_location_id",
    "dolocationid": "do_location_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "payment_type": "payment_type_id",
    "tpep_dropoff_datetime": "dropoff_datetime",
}

STAGED_TRIP_COLUMNS = [TRIP_RENAMES.get(f.name, f.name)
                       for f in CANONICAL_TRIP_SCHEMA.fields] + ["load_datetime"]

STAGED_TRIP_SCHEMA = T.StructType(
    [T.StructField(TRIP_RENAMES.get(f.name, f.name), f.dataType)
     for f in CANONICAL_TRIP_SCHEMA.fields]
    + [T.StructField("load_datetime", T.TimestampNTZType())])

ZONE_RENAMES = {"locationid": "location_id"}

RAW_ZONE_SCHEMA = T.StructType([
    T.StructField("LocationID", T.LongType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

# Text the zone file uses for a missing value.
ZONE_NA_TOKENS = ["N/A"]

# Star schema; the first column of each table is its primary key.
TIME_DIM_SCHEMA = T.StructType([
    T.StructField("time_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("minute", T.IntegerType()),
    T.StructField("second", T.IntegerType()),
    T.StructField("part_of_day", T.StringType()),
])

VENDOR_DIM_SCHEMA = T.StructType([
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("vendor_name", T.StringType()),
])

LOCATION_DIM_SCHEMA = T.StructType([
    T.StructField("location_id", T.IntegerType()),
    T.StructField("borough", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

RATE_CODE_DIM_SCHEMA = T.StructType([
    T.StructField("rate_code_id", T.IntegerType()),
    T.StructField("rate_code_description", T.StringType()),
])

PAYMENT_TYPE_DIM_SCHEMA = T.StructType([
    T.StructField("payment_type_id", T.IntegerType()),
    T.StructField("payment_description", T.StringType()),
])

TRIPS_FACT_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("pickup_time_id", T.LongType()),
    T.StructField("dropoff_time_id", T.LongType()),
    T.StructField("pickup_location_id", T.IntegerType()),
    T.StructField("dropoff_location_id", T.IntegerType()),
    T.StructField("rate_code_id", T.IntegerType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("payment_type_id", T.IntegerType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("calc_trip_duration_seconds", T.IntegerType()),
    T.StructField("load_datetime", T.TimestampNTZType()),
])

WAREHOUSE_SCHEMAS = {
    "time_dim": TIME_DIM_SCHEMA,
    "vendor_dim": VENDOR_DIM_SCHEMA,
    "location_dim": LOCATION_DIM_SCHEMA,
    "rate_code_dim": RATE_CODE_DIM_SCHEMA,
    "payment_type_dim": PAYMENT_TYPE_DIM_SCHEMA,
    "trips_fact": TRIPS_FACT_SCHEMA,
}

# Tables in the order a relational load must follow: dimensions before the fact.
LOAD_ORDER = ["vendor_dim", "time_dim", "location_dim", "rate_code_dim",
              "payment_type_dim", "trips_fact"]

PRIMARY_KEYS = {
    "time_dim": "time_id",
    "vendor_dim": "vendor_id",
    "location_dim": "location_id",
    "rate_code_dim": "rate_code_id",
    "payment_type_dim": "payment_type_id",
    "trips_fact": "trip_id",
}

# The seven fact references: (constraint, fact column, dimension, dimension key).
FOREIGN_KEYS = [
    ("fk_vendor", "vendor_id", "vendor_dim", "vendor_id"),
    ("fk_pickup_time", "pickup_time_id", "time_dim", "time_id"),
    ("fk_dropoff_time", "dropoff_time_id", "time_dim", "time_id"),
    ("fk_pickup_location", "pickup_location_id", "location_dim", "location_id"),
    ("fk_dropoff_location", "dropoff_location_id", "location_dim", "location_id"),
    ("fk_rate_code", "rate_code_id", "rate_code_dim", "rate_code_id"),
    ("fk_payment_type", "payment_type_id", "payment_type_dim", "payment_type_id"),
]

# Columns declared NOT NULL, either explicitly or by being integer keys and counts.
NOT_NULL_COLUMNS = {
    "time_dim": ["time_id", "date", "year", "month", "day", "day_of_week",
                 "hour", "minute", "second"],
    "vendor_dim": ["vendor_id"],
    "location_dim": ["location_id"],
    "rate_code_dim": ["rate_code_id"],
    "payment_type_dim": ["payment_type_id"],
    "trips_fact": ["trip_id", "vendor_id", "pickup_time_id", "dropoff_time_id",
                   "pickup_location_id", "dropoff_location_id", "rate_code_id",
                   "passenger_count", "payment_type_id", "calc_trip_duration_seconds"],
}

# Declared text limits, in characters: (table, column, max length).
TEXT_LIMITS = [
    ("time_dim", "day_of_week", 10),
    ("time_dim", "part_of_day", 20),
    ("vendor_dim", "vendor_name", 255),
    ("location_dim", "borough", 100),
    ("location_dim", "zone", 255),
    ("location_dim", "service_zone", 100),
    ("rate_code_dim", "rate_code_description", 255),
    ("payment_type_dim", "payment_description", 255),
]

# Wide keys that the relational target stores as 32-bit integers.
INT32_COLUMNS = [
    ("time_dim", "time_id"),
    ("trips_fact", "trip_id"),
    ("trips_fact", "pickup_time_id"),
    ("trips_fact", "dropoff_time_id"),
]

# Fixed code lists of the warehouse: vendor codes, rate codes and payment types.
VENDOR_ROWS = [
    (1, "Creative Mobile Technologies, LLC"),
    (2, "VeriFone Inc"),
]
RATE_CODE_ROWS = [
    (1, "Standard rate"),
    (2, "JFK"),
    (3, "Newark"),
    (4, "Nassau or Westchester"),
    (5, "Negotiated fare"),
    (6, "Group ride"),
]
PAYMENT_TYPE_ROWS = [
    (1, "Credit Card"),
    (2, "Cash"),
    (3, "No Charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided Trip"),
]
