"""The command line builds a month and prints questions."""

from tripmart.__main__ import main


def test_build_and_question(spark, data_dir, tmp_path, capsys):
    src = f"{data_dir}/sf0.001"
    main(["build", "--source", src, "--root", str(tmp_path / "build")])
    out = capsys.readouterr().out
    assert "trips_fact" in out and "violations" in out
    main(["question", "avg_trip_distance", "--source", src])
    assert "avg_distance_per_trip" in capsys.readouterr().out
