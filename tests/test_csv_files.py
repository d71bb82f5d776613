"""Written CSV folders: the size of their files."""

import glob

from panelprep.sources.csv import FILE_ROWS, read_written_csv, write_csv


def test_csv_files_stay_small(spark, tmp_path):
    path = str(tmp_path / "long")
    rows = spark.range(0, FILE_ROWS + 5, 1, 1)
    write_csv(rows, path)
    assert len(glob.glob(f"{path}/part-*")) == 2
    assert read_written_csv(spark, path, rows.schema).selectExpr("count(DISTINCT id)", "sum(id)").first() == rows.selectExpr("count(*)", "sum(id)").first()
