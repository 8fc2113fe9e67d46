"""Questions over the trip star: revenue, distance, occupancy, duration, payment mix,
demand and routes.

Conventions shared by every query:

* time means the **pickup** time, revenue means ``total_amount``;
* money is summed as whole cents and rounded to two places, halves away from
  zero, with integer arithmetic (``functions.money``), so results do not depend
  on partition order;
* the fact is aggregated *before* it meets a dimension wherever the grouping
  key allows (zones, codes), so the joins see a few thousand rows, not trips;
  the time dimension, which is needed per trip, is broadcast behind a size
  check;
* windows without a partition key only run over aggregated results whose size
  is bounded by the calendar or the code lists (days, hours, zones).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.calendar import whole_minutes
from tripmart.functions.money import cents, currency_text, hundredths_to_decimal, rounded_ratio
from tripmart.operators.lookups import bounded_broadcast
from tripmart.plans.star import Star

TOP_ROUTES = 10
# Relative standard deviation of the per-date distinct-route sketch; a 5%
# tolerance is five standard deviations away.
ROUTE_SKETCH_RSD = 0.01
# Accuracy of the per-date quantile sketches: rank error at most 1/10,000 of n.
QUANTILE_ACCURACY = 10_000


def with_pickup_calendar(star: Star, *attributes: str) -> DataFrame:
    """The fact with calendar attributes of its pickup second (left join: trips
    whose pickup second is missing keep NULL attributes)."""
    cal = star.lookup("time_dim", F.col("time_id").alias("pickup_time_id"), *attributes)
    return star.trips_fact.join(cal, "pickup_time_id", "left")


def _pickup_dates(star: Star) -> DataFrame:
    return with_pickup_calendar(star, F.col("date").alias("trip_date"))


def _revenue_cents() -> Column:
    return F.sum(cents(F.col("total_amount")))


def _global(order: Column) -> Window:
    """A window over a whole (small, aggregated) result."""
    return Window.orderBy(order)


def daily_revenue(star: Star) -> DataFrame:
    """Per pickup date: trips, revenue, revenue per trip, the seven-row moving
    average of daily revenue and the ranks of both averages.

    The moving frame is seven *rows* (missing dates are not filled); the
    per-trip rank uses the unrounded ratio, the moving-average rank the rounded
    value, so two days may print equal and rank differently.
    """
    daily = (_pickup_dates(star).groupBy("trip_date")
             .agg(F.count("*").alias("total_trips"), _revenue_cents().alias("_rev")))
    by_date = Window.orderBy(F.col("trip_date").asc_nulls_last())
    frame = by_date.rowsBetween(-6, Window.currentRow)
    exact_per_trip = F.col("_rev").cast("decimal(20,0)") / F.col("total_trips").cast("decimal(20,0)")
    out = daily.select(
        "trip_date",
        hundredths_to_decimal(F.col("_rev")).alias("daily_total_revenue"),
        F.col("total_trips").cast("long").alias("total_trips"),
        rounded_ratio(F.col("_rev"), F.col("total_trips")).alias("avg_revenue_per_trip"),
        rounded_ratio(F.sum("_rev").over(frame), F.count("_rev").over(frame))
        .alias("avg_revenue_last_7_days"),
        exact_per_trip.alias("_exact"),
    )
    return (out.select(
        "trip_date", "daily_total_revenue", "total_trips", "avg_revenue_per_trip",
        "avg_revenue_last_7_days",
        F.rank().over(_global(F.col("_exact").desc_nulls_last())).alias("avg_revenue_per_trip_rank"),
        F.rank().over(_global(F.col("avg_revenue_last_7_days").desc_nulls_last()))
        .alias("avg_revenue_last_7_days_rank"))
        .orderBy(F.col("trip_date").asc_nulls_last()))


def avg_trip_distance(star: Star) -> DataFrame:
    """Mean trip distance over the fact, from exact hundredths of a mile."""
    d = F.col("trip_distance")
    return star.trips_fact.agg(
        rounded_ratio(F.sum(cents(d)), F.count(d)).alias("avg_distance_per_trip"))


def avg_passenger_count(star: Star) -> DataFrame:
    """Mean passengers per trip over the fact."""
    p = F.col("passenger_count")
    return star.trips_fact.agg(
        rounded_ratio(F.sum(p.cast("long")) * 100, F.count(p)).alias("avg_passenger_count"))


def daily_trip_duration(star: Star) -> DataFrame:
    """Per pickup date, the mean of whole minutes per trip (truncated toward zero
    before averaging), longest days first."""
    minutes = whole_minutes(F.col("calc_trip_duration_seconds"))
    return (_pickup_dates(star).withColumn("_min", minutes).groupBy("trip_date")
            .agg(rounded_ratio(F.sum("_min") * 100, F.count("_min")).alias("avg_trip_duration_minutes"))
            .orderBy(F.col("avg_trip_duration_minutes").desc_nulls_last()))


def _counts_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("_n"))


def payment_type_share(star: Star) -> DataFrame:
    """Trips and share of trips per payment description; only trips whose code is
    in the payment list count, and unused descriptions are absent."""
    per_code = _counts_by(star.trips_fact, "payment_type_id")
    joined = per_code.join(star.lookup("payment_type_dim"), "payment_type_id", "inner")
    per_desc = joined.groupBy("payment_description").agg(F.sum("_n").alias("total_trips"))
    total = F.sum("total_trips").over(Window.partitionBy())
    return (per_desc.select(
        "payment_description", F.col("total_trips").cast("long"),
        rounded_ratio(F.col("total_trips") * 10000, total).alias("percentage_usage"))
        .orderBy(F.col("total_trips").desc()))


def hourly_demand_rank(star: Star) -> DataFrame:
    """Trips per pickup hour of day over all days, with a demand rank (ties share)."""
    hourly = _counts_by(with_pickup_calendar(star, F.col("hour").alias("hour_of_day")), "hour_of_day")
    return (hourly.select(
        "hour_of_day", F.col("_n").cast("long").alias("total_trips"),
        F.rank().over(_global(F.col("_n").desc())).alias("demand_rank"))
        .orderBy("demand_rank", "hour_of_day"))


def _zone_pairs(star: Star) -> DataFrame:
    return star.trips_fact.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count("*").alias("_n"), _revenue_cents().alias("_rev"))


def top_borough_routes(star: Star) -> DataFrame:
    """The ten busiest directed (pickup borough, dropoff borough) pairs.

    Trips are first counted per zone pair (at most a few hundred squared rows),
    then matched to every zone row listing that id, so a zone id listed twice
    counts its trips twice, as a relational join would.
    """
    pairs = _zone_pairs(star)
    zones = star.lookup("location_dim", "location_id", "borough")
    pu = zones.select(F.col("location_id").alias("_pu"), F.col("borough").alias("pickup_location"))
    do = zones.select(F.col("location_id").alias("_do"), F.col("borough").alias("dropoff_location"))
    routes = (pairs.join(pu, pairs["pickup_location_id"] == pu["_pu"], "left")
              .join(do, pairs["dropoff_location_id"] == do["_do"], "left")
              .groupBy("pickup_location", "dropoff_location")
              .agg(F.sum("_n").cast("long").alias("total_trips")))
    return routes.orderBy(F.col("total_trips").desc(), F.col("pickup_location").asc_nulls_last(),
                          F.col("dropoff_location").asc_nulls_last()).limit(TOP_ROUTES)


def weekday_part_of_day_revenue(star: Star) -> DataFrame:
    """Revenue per pickup weekday and part of day as currency text, highest first
    (sorted by the amount, not by its text)."""
    grouped = (with_pickup_calendar(star, "day_of_week", "part_of_day")
               .groupBy("day_of_week", "part_of_day").agg(_revenue_cents().alias("_rev")))
    return (grouped.orderBy(F.col("_rev").desc_nulls_last())
            .select("day_of_week", "part_of_day",
                    currency_text(hundredths_to_decimal(F.col("_rev"))).alias("total_revenue")))


def rate_code_revenue(star: Star) -> DataFrame:
    """Trips and mean revenue per rate description (NULL for unknown codes), highest mean first."""
    per_code = star.trips_fact.groupBy("rate_code_id").agg(
        F.count("*").alias("_n"), _revenue_cents().alias("_rev"))
    joined = per_code.join(star.lookup("rate_code_dim"), "rate_code_id", "left")
    per_desc = joined.groupBy("rate_code_description").agg(
        F.sum("_n").alias("_n"), F.sum("_rev").alias("_rev"))
    return (per_desc.select(
        "rate_code_description", F.col("_n").cast("long").alias("total_trips"),
        rounded_ratio(F.col("_rev"), F.col("_n")).alias("avg_revenue"))
        .orderBy(F.col("avg_revenue").desc_nulls_last()))


def monthly_kpi_summary(star: Star) -> DataFrame:
    """One row of headline figures over the whole fact."""
    f = star.trips_fact
    d, p = F.col("trip_distance"), F.col("passenger_count")
    m = whole_minutes(F.col("calc_trip_duration_seconds"))
    agg = f.agg(
        F.count("*").alias("total_trips"), _revenue_cents().alias("_rev"),
        F.count("total_amount").alias("_nrev"),
        F.sum(cents(d)).alias("_dist"), F.count(d).alias("_nd"),
        F.sum(p.cast("long")).alias("_pass"), F.count(p).alias("_np"),
        F.sum(m).alias("_min"), F.count(m).alias("_nm"))
    return agg.select(
        F.col("total_trips").cast("long"),
        hundredths_to_decimal(F.col("_rev")).alias("total_revenue"),
        rounded_ratio(F.col("_rev"), F.col("total_trips")).alias("avg_revenue_per_trip"),
        rounded_ratio(F.col("_dist"), F.col("_nd")).alias("avg_distance_per_trip"),
        rounded_ratio(F.col("_pass") * 100, F.col("_np")).alias("avg_passenger_count"),
        rounded_ratio(F.col("_min") * 100, F.col("_nm")).alias("avg_trip_duration_minutes"))


def top_zone_routes(star: Star) -> DataFrame:
    """The ten busiest directed (pickup zone, dropoff zone) id pairs with their revenue."""
    pairs = _zone_pairs(star)
    return (pairs.orderBy(F.col("_n").desc(), F.col("pickup_location_id").asc_nulls_last(),
                          F.col("dropoff_location_id").asc_nulls_last())
            .limit(TOP_ROUTES)
            .select("pickup_location_id", "dropoff_location_id",
                    F.col("_n").cast("long").alias("total_trips"),
                    hundredths_to_decimal(F.col("_rev")).alias("total_revenue")))


def pickup_zone_demand(star: Star) -> DataFrame:
    """Trips, revenue, share of all trips and demand rank per pickup zone id."""
    zones = star.trips_fact.groupBy("pickup_location_id").agg(
        F.count("*").alias("_n"), _revenue_cents().alias("_rev"))
    total = F.sum("_n").over(Window.partitionBy())
    return (zones.select(
        "pickup_location_id", F.col("_n").cast("long").alias("total_trips"),
        hundredths_to_decimal(F.col("_rev")).alias("total_revenue"),
        rounded_ratio(F.col("_n") * 10000, total).alias("share_of_trips"),
        F.rank().over(_global(F.col("_n").desc())).alias("demand_rank"))
        .orderBy("demand_rank", F.col("pickup_location_id").asc_nulls_last()))


def daily_hourly_demand(star: Star) -> DataFrame:
    """Trips and revenue per pickup date and hour that has trips."""
    df = with_pickup_calendar(star, F.col("date").alias("trip_date"), F.col("hour").alias("hour_of_day"))
    return (df.groupBy("trip_date", "hour_of_day")
            .agg(F.count("*").cast("long").alias("total_trips"),
                 hundredths_to_decimal(_revenue_cents()).alias("total_revenue"))
            .orderBy("trip_date", "hour_of_day"))


def daily_payment_mix(star: Star) -> DataFrame:
    """Per pickup date, trips and share of the day's trips per payment description
    (only trips whose code is in the payment list count)."""
    per_code = _counts_by(_pickup_dates(star), "trip_date", "payment_type_id")
    joined = per_code.join(star.lookup("payment_type_dim"), "payment_type_id", "inner")
    per_desc = joined.groupBy("trip_date", "payment_description").agg(F.sum("_n").alias("_n"))
    day_total = F.sum("_n").over(Window.partitionBy("trip_date"))
    return (per_desc.select(
        "trip_date", "payment_description", F.col("_n").cast("long").alias("total_trips"),
        rounded_ratio(F.col("_n") * 10000, day_total).alias("percentage_of_day"))
        .orderBy("trip_date", F.col("total_trips").desc()))


def vendor_daily_revenue(star: Star) -> DataFrame:
    """Per pickup date and vendor code: trips, revenue, revenue per trip and the
    vendor's name (NULL for codes missing from the vendor list)."""
    per_vendor = (_pickup_dates(star).groupBy("trip_date", "vendor_id")
                  .agg(F.count("*").alias("_n"), _revenue_cents().alias("_rev")))
    names = bounded_broadcast(
        star.vendor_dim.groupBy("vendor_id").agg(F.min("vendor_name").alias("vendor_name")),
        rows=(star.row_counts or {}).get("vendor_dim"))
    return (per_vendor.join(names, "vendor_id", "left").select(
        "trip_date", "vendor_id", "vendor_name", F.col("_n").cast("long").alias("total_trips"),
        hundredths_to_decimal(F.col("_rev")).alias("total_revenue"),
        rounded_ratio(F.col("_rev"), F.col("_n")).alias("avg_revenue_per_trip"))
        .orderBy("trip_date", "vendor_id"))


def anomaly_rules() -> list[tuple[str, Column]]:
    """Published trips that pass cleaning yet look wrong, as (rule, condition)."""
    return [
        ("all_trips", F.lit(True)),
        ("negative_duration", F.col("calc_trip_duration_seconds") < 0),
        ("zero_duration", F.col("calc_trip_duration_seconds") == 0),
        ("negative_distance", F.col("trip_distance") < 0),
        ("zero_distance", F.col("trip_distance") == 0),
        ("unknown_pickup_zone", F.col("pickup_location_id").isNull()),
        ("unknown_dropoff_zone", F.col("dropoff_location_id").isNull()),
    ]


def fact_anomaly_report(star: Star) -> DataFrame:
    """Counts (and shares of all trips) of fact rows meeting each anomaly rule, in one pass."""
    rules = anomaly_rules()
    counts = star.trips_fact.agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules])
    stack = ", ".join(f"'{n}', {n}" for n, _ in rules)
    rows = counts.select(F.col("all_trips").alias("_all"),
                         F.expr(f"stack({len(rules)}, {stack}) as (rule, trips)"))
    return rows.select("rule", F.col("trips").cast("long"),
                       rounded_ratio(F.col("trips") * 10000, F.col("_all")).alias("share"))


def approx_daily_amount_quantiles(star: Star) -> DataFrame:
    """Per pickup date: exact trip count and sketch-based median and 90th percentile
    of revenue and duration (each a value that occurs in the date's data)."""
    q = F.array(F.lit(0.5), F.lit(0.9))
    agg = _pickup_dates(star).groupBy("trip_date").agg(
        F.count("*").cast("long").alias("total_trips"),
        F.percentile_approx("total_amount", q, QUANTILE_ACCURACY).alias("_amt"),
        F.percentile_approx("calc_trip_duration_seconds", q, QUANTILE_ACCURACY).alias("_dur"))
    return agg.select(
        "trip_date", "total_trips",
        F.col("_amt")[0].cast("double").alias("p50_total_amount"),
        F.col("_amt")[1].cast("double").alias("p90_total_amount"),
        F.col("_dur")[0].cast("int").alias("p50_duration_seconds"),
        F.col("_dur")[1].cast("int").alias("p90_duration_seconds"),
    ).orderBy("trip_date")


def approx_daily_distinct_routes(star: Star) -> DataFrame:
    """Per pickup date: exact trip count and a HyperLogLog++ estimate of the
    distinct (pickup zone, dropoff zone) pairs travelled (pairs with a NULL id
    are not counted)."""
    pu, do = F.col("pickup_location_id"), F.col("dropoff_location_id")
    pair = F.when(pu.isNotNull() & do.isNotNull(), F.struct(pu, do))
    return (_pickup_dates(star).groupBy("trip_date").agg(
        F.count("*").cast("long").alias("total_trips"),
        F.approx_count_distinct(pair, ROUTE_SKETCH_RSD).cast("long").alias("distinct_routes"))
        .orderBy("trip_date"))
