"""An unreadable value fails every report on the series, on whichever line it stands."""

from __future__ import annotations

import pytest

from statlake.operators import population, series

SCHEMA = "series_id string, year long, period string, value string, footnote_codes string, line_no long"
# Made up for the test: the value "-" is no number.
GOOD = [("A", 2014, "Q01", "1.5", None, 1), ("A", 2015, "Q01", "2", None, 2)]


@pytest.mark.parametrize("line", [(None, 2014, "Q01", "-", None, 3), ("A", 2014, "Q05", "-", None, 3),
                                  ("A", 1990, "Q01", "-", None, 3), ("A", None, "Q01", "-", None, 3),
                                  ("A", 2014, " ", "-", None, 3)])
@pytest.mark.parametrize("report", [series.best_year, series.best_year_quarters, series.partition_max,
                                    series.series_range_stats, series.current_lines, series.current_values])
def test_unreadable_value_fails_the_report(spark, scratch, line, report):
    spark.createDataFrame([*GOOD, line], SCHEMA).write.parquet(f"{scratch}/lines")
    with pytest.raises(Exception, match="-"):
        report(spark.read.parquet(f"{scratch}/lines")).collect()


def test_query_keeps_a_plus(spark):
    docs = spark.createDataFrame([("http://x/api?a=b+c%20d",)], "endpoint string")
    assert population.query_string(docs).first().url == "http://x/api?a=b%2Bc%20d"


def test_query_keeps_its_later_question_marks(spark):
    docs = spark.createDataFrame([("http://x/api?q=a?b&c=1",)], "endpoint string")
    url = population.query_string(docs).first().url
    assert url.startswith("http://x/api?q=a") and url.endswith("b&c=1")
