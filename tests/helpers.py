"""Small helpers shared by the tests: build raw trip and zone frames from rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.schemas import RAW_TRIP_SCHEMA, RAW_ZONE_SCHEMA

DEFAULT_TRIP = dict(VendorID=1, passenger_count=1, trip_distance=2.0, RatecodeID=1,
                    store_and_fwd_flag="N", PULocationID=1, DOLocationID=2, payment_type=1,
                    extra=0.0, mta_tax=0.0, tip_amount=0.0, tolls_amount=0.0,
                    improvement_surcharge=0.0, congestion_surcharge=0.0, Airport_fee=0.0)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def trip(pickup: str, dropoff: str, fare: float, **overrides) -> dict:
    row = dict(DEFAULT_TRIP, tpep_pickup_datetime=ts(pickup), tpep_dropoff_datetime=ts(dropoff),
               fare_amount=fare)
    row.update(overrides)
    row.setdefault("total_amount", fare)
    if "total_amount" not in overrides:
        row["total_amount"] = fare
    return row


def raw_trips(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.name for f in RAW_TRIP_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_TRIP_SCHEMA)


def raw_zones(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_ZONE_SCHEMA)


# The four zone rows used by the hand-worked trips: two ordinary zones and the
# unknown and outside-the-city rows with their not-available tokens.
HAND_ZONES = [
    (1, "EWR", "Newark Airport", "EWR"),
    (2, "Queens", "Jamaica Bay", "Boro Zone"),
    (264, "Unknown", "N/A", "N/A"),
    (265, "N/A", "Outside of NYC", "N/A"),
]
