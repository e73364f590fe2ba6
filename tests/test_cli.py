"""The command-line runner."""

from stratus import cli


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert {"terms", "day_sequence", "fan_out_ingest", "station_rolling_mean"} <= set(names)
    assert "request_days" not in names


def test_runs_a_job_to_a_folder(spark, sf0001, tmp_path):
    out = str(tmp_path / "hist")
    assert cli.main(["histogram", sf0001, "--out", out]) == 0
    got = spark.read.parquet(out)
    assert got.columns == ["key", "doc_count"] and got.count() > 0
