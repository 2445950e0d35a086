"""HTML pages and CSV exports read back intact; the command line lists and runs jobs."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import functions as F

from statlake.__main__ import jobs, main
from statlake.sinks.pages import publish, read_csv, read_html_rows, stage_html_page, write_csv


def test_html_page_keeps_order_escaping_and_nulls(spark, scratch):
    rows = [("b<&>", 2, 1.5), ("a", 1, None), ("a", 3, 1e17), (None, 0, -0.25)]
    report = spark.createDataFrame(rows, "series_id string, year bigint, value double")
    staged = stage_html_page(report, ["series_id", "year"], os.path.join(scratch, "staging"))
    page = publish(staged, os.path.join(scratch, "pages"), "report_2.html")
    text = open(page, encoding="utf-8").read()
    assert text.startswith("<table>") and "<th>series_id</th>" in text
    assert "b&lt;&amp;&gt;" in text
    got = [r.cells for r in read_html_rows(spark, page).orderBy("_line").collect()]
    assert got == [[None, "0", "-0.25"], ["a", "1", None], ["a", "3", "1.0E17"],
                   ["b<&>", "2", "1.5"]]
    assert float(got[2][2]) == 1e17


def test_csv_export_round_trip(spark, scratch):
    rows = [("plain", 2013, 1.5), ('with,comma "and quote"', 2014, -2.0), ("", 2015, None)]
    report = spark.createDataFrame(rows, "series_id string, year bigint, value double")
    path = write_csv(report, os.path.join(scratch, "csv"))
    got = sorted(map(tuple, read_csv(spark, path, "series_id string, year bigint, value double")
                     .collect()), key=repr)
    assert ("plain", 2013, 1.5) in got and ('with,comma "and quote"', 2014, -2.0) in got
    assert len(got) == 3


def test_command_line_lists_and_runs_jobs(spark, small, scratch, capsys):
    assert {"best_year", "sync_plan", "run_reports_job", "range_stats"} <= set(jobs())
    assert main(["--list"]) == 0
    assert "best_year" in capsys.readouterr().out
    out = os.path.join(scratch, "best")
    assert main(["range_stats", small, out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_best_year_page_reads_back_in_key_order(spark, small, scratch):
    from statlake.plans import reports, series

    got = [tuple(r) for r in reports.write_report_html(spark, small, os.path.join(scratch, "p"))
           .orderBy("row_no").collect()]
    want = sorted(tuple(r) for r in series.best_year(spark, small).collect())
    assert [row[0] for row in got] == list(range(1, len(want) + 1))
    assert [row[1:] for row in got] == want


def test_load_series_fails_whole_and_writes_nothing(spark, scratch):
    import pytest
    from pyspark.errors import PySparkException

    from statlake.plans import series

    tables = os.path.join(scratch, "tables")
    rows = [("A", 2013, "Q01", "1.5", None, 1), ("B", 2013, "Q01", "-", None, 2)]
    spark.createDataFrame(rows, "series_id string, year bigint, period string, value string, "
                                "footnote_codes string, line_no bigint") \
        .write.parquet(os.path.join(tables, "series_rows.parquet"))
    target = os.path.join(scratch, "clean")
    with pytest.raises(PySparkException):
        series.load_series(spark, tables, target)
    written = [name for _, _, names in os.walk(target) for name in names
               if name.endswith(".parquet") or name == "_SUCCESS"] if os.path.exists(target) else []
    assert written == []


def test_population_history_quarantines_bodies_without_data(spark, scratch):
    import datetime as dt
    import json

    from statlake.plans import population

    tables = os.path.join(scratch, "tables")
    day = dt.datetime(2024, 1, 1)
    docs = [(1, "https://api.example/x", day, json.dumps({"data": [{"ID Year": 2020}]})),
            (2, "https://api.example/x", day, '{"error": "upstream timeout"}'),
            (3, "https://api.example/y", day, "not json")]
    spark.createDataFrame(docs, "doc_id bigint, endpoint string, fetched_at timestamp, body string") \
        .write.parquet(os.path.join(tables, "population_docs.parquet"))
    out = os.path.join(scratch, "history")
    records = population.load_population_history(spark, tables, out)
    assert [(r.doc_id, r.pos, r.ID_Year) for r in records.collect()] == [(1, 0, 2020)]
    quarantine = sorted(tuple(r) for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert quarantine == [(2, "https://api.example/x"), (3, "https://api.example/y")]


def test_refused_delete_fails_the_job(spark, scratch):
    import pytest
    from pyspark.errors import PySparkException

    from statlake.sinks.objects import delete_objects

    store = os.path.join(scratch, "store")
    os.makedirs(os.path.join(store, "d", "not-a-file", "inner"))
    keys = spark.createDataFrame([("d/not-a-file",)], "key string")
    with pytest.raises(PySparkException):
        delete_objects(keys, store)


def test_reports_publish_nothing_on_bad_input(spark, scratch):
    import datetime as dt
    import json

    import pytest
    from pyspark.errors import PySparkException

    from statlake.plans.reports import run_reports
    from statlake.sources.population import NATION_ENDPOINT

    lines = spark.createDataFrame(
        [("PRS30006032", 2015, "Q01", "1.5", None, 1), ("X", 2015, "Q01", "n/a", None, 2)],
        "series_id string, year bigint, period string, value string, footnote_codes string, "
        "line_no bigint")
    good = json.dumps({"data": [{"Nation": "N", "ID Year": 2015, "Population": 5}]})
    docs = spark.createDataFrame([(1, NATION_ENDPOINT, dt.datetime(2024, 1, 1), good)],
                                 "doc_id bigint, endpoint string, fetched_at timestamp, body string")
    pages = os.path.join(scratch, "pages")
    with pytest.raises(PySparkException):
        run_reports(spark, lines, docs, pages)
    assert not os.path.exists(pages) or os.listdir(pages) == []
    no_data = spark.createDataFrame([(2, NATION_ENDPOINT, dt.datetime(2024, 2, 1), '{"error": 1}')],
                                    "doc_id bigint, endpoint string, fetched_at timestamp, body string")
    with pytest.raises(PySparkException):
        run_reports(spark, lines.filter("line_no = 1"), docs.unionByName(no_data), pages)
    assert not os.path.exists(pages) or os.listdir(pages) == []
    published = run_reports(spark, lines.filter("line_no = 1"), docs, pages)
    assert sorted(os.listdir(pages)) == ["report_1.html", "report_2.html", "report_3.html"]
    assert {r.report: r.n_rows for r in published.collect()} == {
        "report_1.html": 1, "report_2.html": 1, "report_3.html": 1}


def test_cells_of_repeated_rows_are_written_once(spark, scratch):
    from statlake.sinks.page_sets import page_header, page_rows, row_cells, stage_pages

    lines = spark.createDataFrame([("a & b", 2015, 1.5), (None, None, None), ("<c>", 2014, 1e10)],
                                  "series_id string, year bigint, value double")
    names = ["series_id", "year", "value"]
    whole = page_rows(lines, F.lit("whole"), names, None, "year", "value")
    repeated = (lines.select("year", "value", row_cells(lines, ["series_id", "year"]).alias("cells"))
                .withColumn("page", F.explode(F.array(F.lit("one"), F.lit("two")))))
    rows = whole.unionByName(page_rows(repeated, F.col("page"), ["value"], None, "year", "value", "cells"))
    pages = spark.createDataFrame([(page, page_header(names)) for page in ("whole", "one", "two")], "page string, header string")
    staged = {r.page: (r.n_rows, r.md5) for r in stage_pages(pages, rows, scratch).collect()}
    assert staged["whole"] == staged["one"] == staged["two"]
    with open(os.path.join(scratch, "pages", "one"), encoding="utf-8") as page:
        assert page.read() == page_header(names) + (
            "<tr><td></td><td></td><td></td></tr>\n<tr><td>&lt;c&gt;</td><td>2014</td><td>1.0E10</td></tr>\n"
            "<tr><td>a &amp; b</td><td>2015</td><td>1.5</td></tr>\n</tbody>\n</table>\n")


def test_rows_of_a_page_are_written_in_stretches(monkeypatch):
    from statlake.sinks import page_sets

    batches = [pa.RecordBatch.from_pydict({"page": list(pages), "html": [f"{n}{i}é" for i in range(len(pages))]})
               for n, pages in enumerate(("aab", "bb", "", "bc"))]
    monkeypatch.setattr(page_sets, "filesystem_of", lambda folder: (None, folder))
    monkeypatch.setattr(page_sets, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    written = {}
    monkeypatch.setattr(page_sets, "put_stream", lambda _, key, blocks: written.update({key[-11]: list(blocks)}))
    counts = {row["page"]: row["n_rows"] for part in page_sets._write_parts("unused")(batches) for row in part.to_pylist()}
    assert counts == {"a": 2, "b": 4, "c": 1}
    assert {page: [block.decode() for block in blocks] for page, blocks in written.items()} == {
        "a": ["00é01é"], "b": ["02é", "10é11é", "30é"], "c": ["31é"]}
