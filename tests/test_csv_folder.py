"""CSV folders: columns bound by each file's own header, and values that do not parse. All lines are made up."""

import datetime
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import DateType, LongType, StringType, StructType

from panelprep.plans import prepare
from panelprep.operators.profile import column_measures
from panelprep.sources.csv import read_csv, read_written_csv, write_csv

SCHEMA = StructType().add("store_id", StringType()).add("date", DateType()).add("sales", LongType())


def test_files_with_different_column_orders(spark, tmp_path):
    (tmp_path / "a.csv").write_text("store_id,date,sales\ns1,2015-06-01,10\n")
    (tmp_path / "b.csv").write_text("sales,store_id,date\n20,s2,2015-06-02\nNA,s3,2015-06-03\n")
    day = lambda n: datetime.date(2015, 6, n)
    found = sorted(map(tuple, read_csv(spark, str(tmp_path), SCHEMA).collect()))
    assert found == [("s1", day(1), 10), ("s2", day(2), 20), ("s3", day(3), None)]


@pytest.mark.parametrize("line", ["s1,2015-06-31,10", "s1,2015-06-01,12.5"])
def test_bad_values_fail(spark, tmp_path, line):
    (tmp_path / "a.csv").write_text(f"store_id,date,sales\n{line}\n")
    with pytest.raises(PySparkException, match="not a"):
        read_csv(spark, str(tmp_path), SCHEMA).collect()


def test_quoted_fields_marks_and_absent_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text('\ufeffdate,note,store_id\r\n2015-06-01,"a, ""b""",s 1\r\n\r\n2015-06-02,,\r\n', newline="")
    (tmp_path / "b.csv").write_text("store_id,date,sales\n")
    (tmp_path / "c.csv").write_text("")
    schema = StructType().add("note", StringType()).add("store_id", StringType()).add("date", DateType()).add("sales", LongType())
    found = sorted(map(tuple, read_csv(spark, str(tmp_path), schema).collect()), key=str)
    assert found == [('a, "b"', "s 1", datetime.date(2015, 6, 1), None), (None, None, datetime.date(2015, 6, 2), None)]


def test_written_text_comes_back_exactly(spark, tmp_path):
    texts = ["", None, " a ", "a,b", 'say "x"', "back\\slash", '\\"', "two\nlines", "cr\r\nlf", "'", "é", "NA", " "]
    rows = spark.createDataFrame([(i, text, 0.1 * i) for i, text in enumerate(texts)], "i int, text string, x double")
    write_csv(rows, str(tmp_path / "out"))
    assert Counter(map(tuple, read_written_csv(spark, str(tmp_path / "out"), rows.schema).collect())) == Counter(map(tuple, rows.collect()))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_exports_lose_nothing(spark, request, folder):
    folder = request.getfixturevalue(folder)
    tables = [prepare.load_typed(spark, folder, name) for name in ("store_days", "horizon_days", "store_meta")]
    sales, future = prepare.prepare_exports(*tables)
    found = {(r.dataset, r.column_name): r for r in prepare.export_readback_check(spark, folder).collect()}
    assert len(found) == len(sales.columns) + len(future.columns)
    for dataset, table in (("sales-meta", sales), ("future-meta", future)):
        frame = table.toPandas()
        for position, column in enumerate(table.columns, 1):
            row, values = found[dataset, column], frame[column]
            assert (row.position, row.n_rows, row.n_nulls, row.n_distinct) == (position, len(values), values.isna().sum(), values.nunique())
            number = table.schema[column].dataType.simpleString() in ("int", "bigint", "double") and values.notna().any()
            assert row.total == (pytest.approx(float(values.sum())) if number else None)


def test_measures_of_an_empty_table(spark):
    found = column_measures({"t": spark.createDataFrame([], "a int, b string")}).collect()
    assert sorted(map(tuple, found)) == [("t", 1, "a", 0, 0, 0, None), ("t", 2, "b", 0, 0, 0, None)]
