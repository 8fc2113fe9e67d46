"""Column expressions at their edges: rounding, currency text, calendar parts."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tripmart.functions.calendar import part_of_day, seconds_between, truncate_to_second, weekday_name, whole_minutes
from tripmart.functions.money import cents, currency_text, rounded_ratio
from tripmart.operators.seconds import epoch_second


def test_rounded_ratio_halves_away_from_zero(spark):
    rows = [(201, 2), (-201, 2), (100, 3), (200, 3), (1, 0), (2002, 2)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [D("1.01"), D("-1.01"), D("0.33"), D("0.67"), None, D("10.01")]


def test_rounded_ratio_exact_for_large_divisors(spark):
    # 2 * 10^9 trips averaging just under a half cent above 1.00 must not round up.
    n, d = 2_000_000_000 * 100 + 999_999_999, 2_000_000_000
    got = spark.range(1).select(rounded_ratio(F.lit(n), F.lit(d))).first()[0]
    assert got == D("1.00")


def test_cents_from_two_decimal_doubles(spark):
    df = spark.createDataFrame([(19.99,), (0.1 + 0.2,), (-5.0,), (1234567.89,), (None,)], "x double")
    assert [r[0] for r in df.select(cents(F.col("x"))).collect()] == [1999, 30, -500, 123456789, None]


def test_currency_text(spark):
    df = spark.createDataFrame([(D("1234.50"),), (D("0.50"),), (D("-5.00"),), (D("1234567.89"),),
                                (D("0.00"),), (D("-0.05"),)], "x decimal(18,2)")
    got = [r[0] for r in df.select(currency_text(F.col("x"))).collect()]
    assert got == ["$1,234.50", "$.50", "$-5.00", "$1,234,567.89", "$.00", "$-.05"]


def test_part_of_day_boundaries(spark):
    hours = [4, 5, 11, 12, 17, 18, 21, 22]
    df = spark.createDataFrame([(h,) for h in hours], "h int")
    got = [r[0] for r in df.select(part_of_day(F.col("h"))).collect()]
    assert got == ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night"]


def test_whole_minutes_truncates_toward_zero(spark):
    df = spark.createDataFrame([(119,), (-90,), (60,), (0,), (None,)], "s int")
    assert [r[0] for r in df.select(whole_minutes(F.col("s"))).collect()] == [1, -1, 1, 0, None]


def test_truncate_to_second_keeps_wall_clock(spark):
    # A time inside the spring-forward gap of New York: no zone may shift it.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 7, 900000),)], "t timestamp_ntz")
        row = df.select(truncate_to_second(F.col("t")).alias("t")).select(
            F.hour("t"), F.second("t"), F.col("t")).first()
        assert (row[0], row[1]) == (2, 7)
        assert row[2] == dt.datetime(2024, 3, 10, 2, 30, 7)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_wall_clock_conversions_ignore_daylight_saving(spark):
    from tripmart.functions.calendar import hour_start, seconds_between, wall_clock_instant
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [(dt.datetime(2024, 3, 10, 1, 30, 0), dt.datetime(2024, 3, 10, 3, 30, 0)),
                (dt.datetime(2024, 11, 3, 0, 30, 0), dt.datetime(2024, 11, 3, 2, 30, 0)),
                (dt.datetime(2025, 3, 9, 1, 36, 24), dt.datetime(2025, 3, 9, 2, 2, 14)),
                (dt.datetime(2025, 3, 9, 2, 30, 0, 700000), dt.datetime(2025, 3, 9, 2, 29, 58, 900000))]
        df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
        out = df.select(seconds_between(F.col("a"), F.col("b")).alias("secs"),
                        (F.unix_seconds(wall_clock_instant(F.col("b")))
                         - F.unix_seconds(wall_clock_instant(F.col("a")))).alias("instant_secs"),
                        hour_start(F.col("b")).alias("hour")).collect()
        # The last two trips touch New York's spring-forward gap (02:00-03:00).
        assert [r.secs for r in out] == [7200, 7200, 1550, -1]
        assert [r.instant_secs for r in out][:3] == [7200, 7200, 1550]
        assert [r.hour for r in out] == [dt.datetime(2024, 3, 10, 3), dt.datetime(2024, 11, 3, 2),
                                         dt.datetime(2025, 3, 9, 2), dt.datetime(2025, 3, 9, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_nan_amount_has_no_cents(spark):
    df = spark.createDataFrame([(float("nan"),), (1.25,), (None,)], "a double")
    assert [r[0] for r in df.select(cents(df["a"])).collect()] == [None, 125, None]


def test_durations_and_weekdays_need_no_calendar_parts(spark):
    """One subtraction and one lookup a row: parts and text patterns take several times as long."""
    times = spark.createDataFrame([(dt.datetime(1969, 12, 31, 23, 59, 58, 500_000), dt.datetime(2024, 3, 10, 2, 30))],
                                  "a timestamp_ntz, b timestamp_ntz")
    out = times.select(epoch_second(F.col("a")).alias("at"), seconds_between(F.col("b"), F.col("a")).alias("back"),
                       weekday_name(F.col("b")).alias("day"))
    assert tuple(out.first()) == (-2, -1710037801, "Sunday")
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "make_timestamp" not in plan and "date_format" not in plan
