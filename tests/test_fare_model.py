"""The fare model beats a predict-the-mean baseline on held-out trips."""

from tripmart import jobs
from tripmart.plans.fare_model import load_fare_model, save_fare_model, score_trips, train_fare_model


def test_holdout_error_well_below_baseline(spark, data_dir, tmp_path):
    star = jobs.warehouse(spark, f"{data_dir}/sf0.01").star
    fitted = train_fare_model(star)
    assert fitted.holdout_mae < 0.6 * fitted.baseline_mae
    scored = score_trips(star, fitted)
    assert scored.count() == star.trips_fact.count()
    assert scored.where("predicted_total_amount IS NULL").count() == 0
    holdout_share = scored.where("is_holdout").count() / scored.count()
    assert 0.15 < holdout_share < 0.25
    save_fare_model(fitted, str(tmp_path / "fare"))
    again = score_trips(star, load_fare_model(str(tmp_path / "fare")))
    assert scored.exceptAll(again).count() == 0
