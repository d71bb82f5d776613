"""Properties over generated small panels (Hypothesis): invariants that hold for any input."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelprep.operators import stats, timeseries
from panelprep.operators.versions import latest_version

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

stores = st.sampled_from(["store_1", "store_2", "store_10", "Store_1", " store_2"])
days = st.integers(min_value=0, max_value=40).map(lambda i: dt.date(2015, 1, 1) + dt.timedelta(days=i))
sales = st.one_of(st.none(), st.integers(min_value=0, max_value=30000))
rows = st.lists(st.tuples(stores, days, sales, st.sampled_from([0, 1, None])), min_size=1, max_size=60)
SCHEMA = "store_id string, date date, sales bigint, open int"


@SETTINGS
@given(rows)
def test_results_do_not_depend_on_partitioning(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    for build in (
        lambda d: stats.daily_totals(d, "date", "sales"),
        lambda d: timeseries.date_continuity(d, "store_id", "date"),
        lambda d: latest_version(d, ["store_id", "date"], ["sales", "open"]),
    ):
        a = sorted(map(tuple, build(df.repartition(1)).collect()), key=str)
        b = sorted(map(tuple, build(df.repartition(7, "date")).collect()), key=str)
        assert a == b


@SETTINGS
@given(rows)
def test_histogram_counts_sum_to_values(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    n = sum(1 for r in data if r[2] is not None)
    total = stats.histogram(df, "sales", 50).agg(F.sum("count")).first()[0]
    assert (total or 0) == n


@SETTINGS
@given(rows)
def test_missing_dates_match_continuity(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    cont = timeseries.date_continuity(df, "store_id", "date").agg(F.sum("missing_days")).first()[0] or 0
    assert timeseries.missing_dates(df, "store_id", "date").count() == cont


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.floats(-100, 100)), st.one_of(st.none(), st.floats(-100, 100)),
                          st.one_of(st.none(), st.integers(0, 3))), min_size=0, max_size=40))
def test_correlation_matrix_is_symmetric_with_unit_diagonal(spark, data):
    df = spark.createDataFrame(data, "a double, b double, c int")
    cells = {(r.col_a, r.col_b): r.corr for r in stats.corr_matrix(df, ["a", "b", "c"]).collect()}
    assert len(cells) == 9
    for (x, y), v in cells.items():
        w = cells[(y, x)]
        assert (v is None and w is None) or abs(v - w) < 1e-12
        if x == y and v is not None:
            assert abs(v - 1.0) < 1e-9


COLUMNS = ["store_id", "date", "sales", "customers", "open", "promo", "state_holiday", "school_holiday"]
feed_rows = st.lists(
    st.tuples(
        st.sampled_from(["store_1", "store_22", "Store_3", " store_4"]),
        days,
        st.one_of(st.none(), st.integers(0, 40000)),
        st.one_of(st.none(), st.integers(0, 5000)),
        st.sampled_from([0, 1, None]),
        st.sampled_from([0, 1]),
        st.sampled_from(["0", "a", "b", "c", None]),
        st.sampled_from([0, 1]),
    ),
    min_size=1,
    max_size=12,
)


def _field(name, value, style):
    if value is None:
        return ["", "NA", "N/A", "null", "NaN", "None"][style % 6]
    if name in ("open", "promo", "school_holiday") and style % 2:
        return f"{value}.0"
    if name in ("sales", "customers") and style % 3 == 0:
        return f" {value} "
    if name == "store_id" and style % 2:
        return f'"{value}"'
    return str(value)


@SETTINGS
@given(feed_rows, st.permutations(COLUMNS), st.integers(0, 11), st.booleans())
def test_feed_round_trip_whatever_the_header_order(spark, data, order, style, crlf):
    from panelprep.sources.feed import accepted_rows, parse_feed
    from panelprep.sources.tables import FEED_LINES_SCHEMA

    end = "\r" if crlf else ""
    text = [",".join(order) + end]
    for row in data:
        values = dict(zip(COLUMNS, row))
        text.append(",".join(_field(c, values[c], style) for c in order) + end)
    when = dt.datetime(2015, 6, 2)
    lines = spark.createDataFrame(
        [(i + 1, "incoming/f.csv", i + 1, t, when) for i, t in enumerate(text)], FEED_LINES_SCHEMA
    )
    got = sorted((tuple(r[c] for c in COLUMNS) for r in accepted_rows(parse_feed(lines)).collect()), key=str)
    want = sorted(data, key=str)
    assert got == want
