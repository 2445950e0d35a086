"""Series reports on hand-computed lines: ties, nulls, annual periods, float sums."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from statlake.operators import series as ops
from statlake.sources.series import clean_series

SCHEMA = "series_id string, year bigint, period string, value string, footnote_codes string, line_no bigint"

# Invented lines; ids padded and periods with trailing spaces as in the files.
LINES = [
    ("PRS30006032   ", 2011, "Q01", "       0.5", None),
    ("PRS30006032   ", 2013, "Q01", "       1.5", None),
    ("PRS30006032   ", 2013, "Q02", "       2.5", None),
    ("PRS30006032   ", 2014, "Q01 ", "       3.0", "R"),
    ("TIE           ", 2013, "Q01", "       2.0", None),
    ("TIE           ", 2014, "Q01", "       2.0", None),
    ("NEG           ", 2013, "Q01", "      -3.0", None),
    ("NEG           ", 2014, "Q01", "      -1.0", None),
    ("ANNUAL        ", 2013, "Q01", "       2.0", None),
    ("ANNUAL        ", 2013, "Q05", "       2.0", None),
    ("ANNUAL        ", 2014, "Q01", "       3.0", None),
    ("NULLS         ", 2013, "Q01", None, None),
    ("NULLS         ", 2014, "Q01", "      -1.0", None),
    ("FLOAT         ", 2013, "Q01", "       0.1", None),
    ("FLOAT         ", 2013, "Q02", "       0.2", None),
    ("FLOAT         ", 2014, "Q01", "       0.3", None),
    (None, 2013, "Q01", "       9.0", None),
    ("NOYEAR        ", None, "Q01", "       9.0", None),
    ("NOYEAR        ", 2013, "Q01", "       1.0", None),
    (" tie\t", 2013, "Q01", "1", None),
]


@pytest.fixture()
def lines(spark):
    rows = [(*row, i + 1) for i, row in enumerate(LINES)]
    return spark.createDataFrame(rows, SCHEMA)


def test_best_year_expected_rows(lines):
    got = sorted(tuple(r) for r in ops.best_year(lines).collect())
    assert got == [
        ("ANNUAL", 2013, 4.0),
        ("FLOAT", 2013, 0.3),
        ("FLOAT", 2014, 0.3),
        ("NEG", 2014, -1.0),
        ("NULLS", 2013, 0.0),
        ("PRS30006032", 2013, 4.0),
        ("TIE", 2013, 2.0),
        ("TIE", 2014, 2.0),
        ("tie", 2013, 1.0),
    ]


def test_best_year_does_not_depend_on_partitioning(lines):
    one = sorted(tuple(r) for r in ops.best_year(lines.coalesce(1)).collect())
    many = sorted(tuple(r) for r in ops.best_year(lines.repartition(7)).collect())
    assert one == many


def test_double_sum_loses_the_float_tie(lines):
    got = {(r.series_id, r.year) for r in ops.best_year_double_sum(lines).collect()}
    assert ("FLOAT", 2013) in got and ("FLOAT", 2014) not in got


def test_quarters_leave_out_annual(lines):
    got = {(r.series_id, r.year): r.value for r in ops.best_year_quarters(lines).collect()}
    assert got[("ANNUAL", 2014)] == 3.0 and ("ANNUAL", 2013) not in got


def test_yearly_sums_keep_null_groups(lines):
    got = {(r.series_id, r.year): (r.value, r.n_lines) for r in ops.yearly_sums(lines).collect()}
    assert got[(None, 2013)] == (9.0, 1)
    assert got[("NOYEAR", None)] == (9.0, 1)
    assert got[("NULLS", 2013)] == (0.0, 1)


def test_partition_max_counts_null_year(lines):
    got = {r.series_id: (r.max_value, r.n_years) for r in ops.partition_max(lines).collect()}
    assert got["NOYEAR"] == (9.0, 2)
    assert None not in got


def test_unreadable_value_fails(spark):
    rows = [("A", 2013, "Q01", "1.0", None, 1), ("B", 2013, "Q01", "-", None, 2)]
    df = spark.createDataFrame(rows, SCHEMA)
    with pytest.raises(PySparkException):
        ops.best_year(df).collect()
    with pytest.raises(PySparkException):
        clean_series(df).collect()


def test_quality_report_lists_every_issue(lines):
    got = sorted((r.line_no, r.issue) for r in ops.series_quality_report(lines).collect())
    assert got == [(12, "no_value"), (17, "no_series"), (18, "no_year")]


def test_current_lines_take_latest_line(spark):
    rows = [("A", 2013, "Q01", "1.0", None, 1), ("A ", 2013, "Q01", "2.0", "R", 5),
            ("A", 2013, "Q01 ", None, "P", 9), ("A", 2014, "Q01", "4", None, 3)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in ops.current_lines(df).collect())
    assert got == [("A", 2013, "Q01", None, "P", 9), ("A", 2014, "Q01", 4.0, None, 3)]


def test_coverage_counts_gaps(spark):
    rows = [("A", 2010, "Q01", "1", None, 1), ("A", 2013, "Q05", "1", None, 2),
            ("A", 2013, "Q01", "1", None, 3), ("A", None, "Q01", "1", None, 4)]
    got = ops.series_coverage(spark.createDataFrame(rows, SCHEMA)).first()
    assert (got.first_year, got.last_year, got.n_years, got.missing_years, got.n_lines,
            got.has_annual) == (2010, 2013, 2, 2, 3, True)


def test_trend_forecast_on_a_line(spark):
    rows = [("A", y, "Q01", str(2.0 * y - 4000), None, i) for i, y in enumerate(range(2000, 2005))]
    got = ops.series_trend_forecast(spark.createDataFrame(rows, SCHEMA)).first()
    assert got.n_years == 5
    assert got.slope == pytest.approx(2.0) and got.forecast_2024 == pytest.approx(48.0)


def test_heavy_series_threshold(spark):
    rows = [("HOT", 2000, "Q01", "1", None, i) for i in range(50)]
    rows += [(f"S{i}", 2000, "Q01", "1", None, 100 + i) for i in range(150)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.series_id: r.approx_lines for r in ops.heavy_series(df, 0.01).collect()}
    assert got == {"HOT": 50.0}


def _best_year_by_hand(rows):
    """The best-year rule in plain Python with exact decimals."""
    from decimal import ROUND_HALF_UP, Decimal

    sums = {}
    for sid, year, _, value, _, _ in rows:
        key = (sid.strip(" \t ") if sid is not None else None, year)
        amount = Decimal(0)
        if value is not None:
            amount = Decimal(value.strip()).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
        sums[key] = sums.get(key, Decimal(0)) + amount
    best = {}
    for (sid, year), total in sums.items():
        if sid:
            best[sid] = max(best.get(sid, total), total)
    return sorted((sid, year, float(total)) for (sid, year), total in sums.items()
                  if sid and year is not None and total == best[sid])


VALUE_TEXT = st.one_of(
    st.none(),
    st.decimals(min_value=-1000, max_value=1000, places=3, allow_nan=False,
                allow_infinity=False).map(lambda d: f"  {d}"),
    st.integers(min_value=-5, max_value=5).map(lambda i: f"{i}e+02"),
)
LINE = st.tuples(
    st.one_of(st.none(), st.sampled_from(["A", "A ", " A\t", "B", "b", "B "])),
    st.one_of(st.none(), st.integers(min_value=2010, max_value=2013)),
    st.sampled_from(["Q01", "Q05 "]),
    VALUE_TEXT,
)


@settings(max_examples=12, deadline=None)
@given(st.lists(LINE, min_size=1, max_size=25))
def test_best_year_matches_exact_rule(spark, lines):
    rows = [(*line, None, i) for i, line in enumerate(lines)]
    got = sorted(tuple(r) for r in ops.best_year(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == _best_year_by_hand(rows)


def test_best_year_compares_sums_exactly(spark):
    # Two yearly sums that differ in the sixth decimal but round to the same double.
    rows = [("BIG", 2013, "Q01", "123456789012.123456", None, 1),
            ("BIG", 2014, "Q01", "123456789012.123457", None, 2)]
    got = [(r.series_id, r.year) for r in ops.best_year(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == [("BIG", 2014)]
