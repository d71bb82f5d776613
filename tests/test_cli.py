"""The command line lists jobs, runs one to a folder, and runs the export."""

import os

from panelprep.__main__ import jobs, main


def test_list_and_run(spark, small_dir, tmp_path, capsys):
    assert "check_inputs_report" in jobs() and "stream_latest_history" in jobs()
    assert main(["list"]) == 0
    assert "latest_history" in capsys.readouterr().out
    out = str(tmp_path / "counts")
    assert main(["run", "store_counts", "--input", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 3
    assert main(["run", "no_such_job", "--input", small_dir]) == 2


def test_export_command(spark, small_dir, tmp_path):
    out = str(tmp_path / "export")
    assert main(["export", "--input", small_dir, "--output", out]) == 0
    assert sorted(os.listdir(out)) == ["future-meta", "sales-meta"]
