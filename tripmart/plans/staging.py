"""Staging: clean the month's raw trips and the zone reference list.

Trip cleaning, in order: lower-case and rename columns; detect the reporting
month from the most frequent timestamp of *all* rows (before anything is
dropped); keep trips with a positive fare and passenger count inside the
month's asymmetric window; fill and recode codes; stamp one load time.
Repeated rows and unknown codes stay; they are the integrity checks' business.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.cleaning import (
    fill_and_recode, fill_when_row_matches, load_time, null_tokens, passes, positive,
    stamp_load_time, within_period)
from tripmart.operators.columns import normalize_columns
from tripmart.operators.period import Period, detect_period, detect_period_frame
from tripmart.schemas import TRIP_RENAMES, ZONE_NA_TOKENS, ZONE_RENAMES
from tripmart.sources.tables import records_per_file, write_table

PICKUP, DROPOFF = "pickup_datetime", "dropoff_datetime"

# NULL stand-ins and sentinel recodes of the cleaned trip codes.
TRIP_FILLS = {"passenger_count": 1, "rate_code_id": 1, "store_and_fwd_flag": "N"}
TRIP_RECODES = {"rate_code_id": {99: 1}, "vendor_id": {6: 2}, "payment_type_id": {0: 5}}

ZONE_TEXT_COLUMNS = ["borough", "zone", "service_zone"]
# A zone row whose borough is "Unknown" fills its gaps with "Unknown"; otherwise
# one whose zone is "Outside of NYC" fills them with that.
ZONE_FILL_RULES = [("borough", "Unknown"), ("zone", "Outside of NYC")]


def normalize_trips(raw: DataFrame) -> DataFrame:
    """Lower-case the raw names and rename the seven code and time columns."""
    return normalize_columns(raw, TRIP_RENAMES)


def reporting_period_frame(raw: DataFrame) -> DataFrame:
    """One row describing the detected month of a raw (not yet normalized) trip file."""
    return detect_period_frame(normalize_trips(raw), [PICKUP, DROPOFF])


def reporting_period(raw_normalized: DataFrame) -> Period | None:
    """The detected month, or None when the file holds no timestamp at all."""
    return detect_period(raw_normalized, [PICKUP, DROPOFF])


def keep_rules(df: DataFrame, period: Period | None) -> list[tuple[str, Column]]:
    """The keep rules in the order they are applied, each TRUE when a row passes
    (NULL when an input is NULL, which a filter drops). Without a period (a file
    with no timestamps at all) the period rule fails every row."""
    in_period = (F.lit(False) if period is None
                 else within_period(F.col(PICKUP), F.col(DROPOFF), period))
    return [
        ("fare", positive(df, "fare_amount")),
        ("passengers", positive(df, "passenger_count")),
        ("period", in_period),
    ]


def clean_trips(normalized: DataFrame, period: Period | None, stamp: dt.datetime | Column) -> DataFrame:
    """Apply the keep rules, fills, recodes and load stamp to normalized raw trips.
    Without a period (a file with no timestamps) no trip is kept."""
    kept = normalized
    for _, cond in keep_rules(normalized, period):
        kept = kept.where(cond)
    return stamp_load_time(fill_and_recode(kept, TRIP_FILLS, TRIP_RECODES), stamp)


def stage_trips(raw: DataFrame, staging_path: str | None = None, period: Period | None = None,
                stamp: dt.datetime | None = None) -> tuple[Period, DataFrame]:
    """Clean raw trips; with ``staging_path`` write them there and return the table read back.

    ``period`` skips month detection (for example when a later file of a known
    month is cleaned); ``stamp`` pins the load time, which defaults to now.
    """
    normalized = normalize_trips(raw)
    period = period or reporting_period(normalized)
    cleaned = clean_trips(normalized, period, stamp or load_time())
    if staging_path:
        cleaned = write_table(cleaned, staging_path, max_records_per_file=records_per_file(raw))
    return period, cleaned


def trip_rejects(raw: DataFrame, period: Period | None = None) -> DataFrame:
    """Raw trips the keep rules drop, under the staged names, each with its first failing rule."""
    normalized = normalize_trips(raw)
    period = period or reporting_period(normalized)
    reason = None
    for name, cond in keep_rules(normalized, period):
        failed = ~passes(cond)
        reason = (F.when(failed, F.lit(name)) if reason is None
                  else reason.when(failed, F.lit(name)))
    return (normalized.withColumn("reject_reason", reason)
            .where(F.col("reject_reason").isNotNull()))


def cleaning_rule_counts(raw: DataFrame, period: Period | None = None) -> DataFrame:
    """How many raw rows each rule drops (counted independently) or changes, in one pass."""
    normalized = normalize_trips(raw)
    period = period or reporting_period(normalized)
    rules = {name: passes(cond) for name, cond in keep_rules(normalized, period)}
    kept = rules["fare"] & rules["passengers"] & rules["period"]
    rate, vendor, pay = F.col("rate_code_id"), F.col("vendor_id"), F.col("payment_type_id")
    counts = [
        ("input_rows", F.lit(True)),
        ("fare_not_positive", ~rules["fare"]),
        ("passengers_not_positive", ~rules["passengers"]),
        ("outside_period", ~rules["period"]),
        ("kept_rows", kept),
        ("rate_code_null_filled", kept & rate.isNull()),
        ("rate_code_99_recoded", kept & F.coalesce(rate == 99, F.lit(False))),
        ("flag_null_filled", kept & F.col("store_and_fwd_flag").isNull()),
        ("vendor_6_recoded", kept & F.coalesce(vendor == 6, F.lit(False))),
        ("payment_0_recoded", kept & F.coalesce(pay == 0, F.lit(False))),
    ]
    one_row = normalized.agg(*[F.count_if(c).alias(n) for n, c in counts])
    stack = ", ".join(f"'{n}', {n}" for n, _ in counts)
    return one_row.select(F.expr(f"stack({len(counts)}, {stack}) as (rule, rows)"))


def stage_zones(raw_zones: DataFrame, staging_path: str | None = None) -> DataFrame:
    """Clean the zone list: normalize names, null the ``N/A`` token, fill the two
    special rows. One output row per input row; text is not trimmed or re-cased."""
    df = normalize_columns(raw_zones, ZONE_RENAMES)
    df = null_tokens(df, ZONE_TEXT_COLUMNS, ZONE_NA_TOKENS)
    df = fill_when_row_matches(df, ZONE_TEXT_COLUMNS, ZONE_FILL_RULES)
    df = df.select("location_id", *ZONE_TEXT_COLUMNS)
    return write_table(df, staging_path) if staging_path else df
