"""The fact ordered along a curve over pickup zone and time."""

from pyspark.sql import functions as F

from tripmart import jobs
from tripmart.operators.clustering import with_curve_position
from tripmart.plans.facts import store_by_zone_and_time


def test_a_filter_on_zone_or_time_skips_most_files(spark, data_dir, tmp_path):
    star = jobs.warehouse(spark, f"{data_dir}/sf0.01").star
    stored = store_by_zone_and_time(star, str(tmp_path / "fact"), rows_per_file=1000)
    assert stored.columns == star.trips_fact.columns
    assert stored.exceptAll(star.trips_fact).count() == 0 and stored.count() == star.trips_fact.count()
    for column in ("pickup_location_id", "pickup_time_id"):
        files = stored.groupBy("_metadata.file_path").agg(F.min(column).alias("low"), F.max(column).alias("high"), F.count("*").alias("rows"))
        asked = stored.select(column).distinct().orderBy(F.xxhash64(column)).limit(100)
        read = asked.join(F.broadcast(files), F.col(column).between(F.col("low"), F.col("high"))).agg(F.sum("rows")).first()[0]
        assert read < 0.35 * 100 * stored.count(), column


def test_curve_positions_of_odd_values(spark):
    rows = [(None, 1), (5, None), (5, 2), (5, 3), (9, 4), (9, 4), (None, None)]
    df = spark.createDataFrame(rows, "a int, b long")
    placed = {(r.a, r.b): r.place for r in with_curve_position(df, ["a", "b"], "place", bits=2).collect()}
    assert placed[None, None] == 0 and max(placed, key=placed.get) == (9, 4) and all(0 <= p < 16 for p in placed.values())
    assert with_curve_position(df.where("false"), ["a", "b"], "place").count() == 0
    assert {r.place for r in with_curve_position(df.selectExpr("int(null) AS a"), ["a"], "place").collect()} == {0}
