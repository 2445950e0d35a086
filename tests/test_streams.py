"""Streaming jobs: results equal the batch jobs, and a restart redoes nothing."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from statlake.operators import series as series_ops
from statlake.plans.reports import stage_series
from statlake.session import local_path
from statlake.sinks.pages import read_html_rows
from statlake.streaming import listing as listing_stream
from statlake.streaming import population as population_stream
from statlake.streaming import series as series_stream
from statlake.streaming.tables import read_batches

SERIES_SCHEMA = ("series_id string, year bigint, period string, value string, "
                 "footnote_codes string, line_no bigint")
DOC_SCHEMA = "doc_id bigint, endpoint string, fetched_at timestamp, body string"
ENDPOINT = "https://api.popfacts.example/api/data?drilldowns=Nation&measures=Population"


def add_file(spark, rows, schema, folder, index):
    """Append one Parquet file to a stream folder (one write job per file)."""
    staging = os.path.join(os.path.dirname(folder), f"staging-{os.path.basename(folder)}-{index}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    part = [name for name in os.listdir(staging) if name.startswith("part-")][0]
    os.rename(os.path.join(staging, part), os.path.join(folder, f"part-{index:05d}.parquet"))


def line_stream(spark, folder):
    return (spark.readStream.schema(SERIES_SCHEMA).option("maxFilesPerTrigger", 1)
            .parquet(folder))


def test_yearly_sums_survive_restart(spark, scratch):
    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    first = [("A ", 2013, "Q01", "1.5", None, 1), ("A", 2013, "Q02", "2", None, 2),
             ("B\t", 2014, "Q01", None, None, 3)]
    second = [("A", 2013, "Q01", "1.5", "R", 4), ("B", 2014, "Q02", "-1", None, 5),
              (None, None, "Q01", "3", None, 6)]
    add_file(spark, first, SERIES_SCHEMA, folder, 0)
    table, checkpoint = os.path.join(scratch, "sums"), os.path.join(scratch, "ckpt")
    series_stream.stream_yearly_sum(spark, line_stream(spark, folder), table, checkpoint)
    add_file(spark, second, SERIES_SCHEMA, folder, 1)
    got = series_stream.stream_yearly_sum(spark, line_stream(spark, folder), table, checkpoint)
    again = series_stream.stream_yearly_sum(spark, line_stream(spark, folder), table, checkpoint)
    batch = series_ops.yearly_sums(spark.createDataFrame(first + second, SERIES_SCHEMA))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, batch.collect()),
                                                                  key=repr)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, got.collect()),
                                                                    key=repr)
    assert {tuple(r)[:2]: r.value for r in got.collect()}[("A", 2013)] == 5.0


def test_latest_population_ignores_late_and_error_bodies(spark, scratch):
    folder = os.path.join(scratch, "docs")
    os.makedirs(folder)
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    body = lambda pop: json.dumps({"data": [{"Nation": "N", "ID Year": 2015, "Population": pop}]})
    add_file(spark, [(1, ENDPOINT, day + dt.timedelta(days=7), body(1))], DOC_SCHEMA, folder, 0)
    add_file(spark, [(2, ENDPOINT, day, body(2)), (3, ENDPOINT, day + dt.timedelta(days=8),
                                                   '{"error": "x"}')], DOC_SCHEMA, folder, 1)
    docs = spark.readStream.schema(DOC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
    got = population_stream.stream_latest_population(
        spark, docs, os.path.join(scratch, "lookup"), os.path.join(scratch, "ckpt"))
    assert [(r.doc_id, r.Population) for r in got.collect()] == [(1, 1)]


def test_refresh_publishes_only_on_new_snapshots(spark, scratch):
    lines = spark.createDataFrame([("PRS30006032", 2015, "Q01", "2", None, 1)], SERIES_SCHEMA)
    series = stage_series(lines, os.path.join(scratch, "series"))
    folder = os.path.join(scratch, "docs")
    os.makedirs(folder)
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    body = json.dumps({"data": [{"Nation": "N", "ID Year": 2015, "Population": 10},
                                {"Nation": "N", "ID Year": 2016, "Population": 20}]})
    add_file(spark, [(1, ENDPOINT, day, body), (2, "https://other.example/", day, body)],
             DOC_SCHEMA, folder, 0)
    pages, table, checkpoint = (os.path.join(scratch, p) for p in ("pages", "table", "ckpt"))

    def run():
        docs = spark.readStream.schema(DOC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
        population_stream.start_refresh(docs, lambda: series, pages, table, checkpoint).awaitTermination()
        return population_stream.refresh_results(spark, table)

    first = run().collect()
    assert [(r.doc_id, r.snapshot_doc_id, r.Average_Population) for r in first] == [(1, 1, 15.0)]
    page_time = os.path.getmtime(os.path.join(pages, "report_1.html"))
    assert len(run().collect()) == 1
    assert os.path.getmtime(os.path.join(pages, "report_1.html")) == page_time
    older = json.dumps({"data": [{"Nation": "Old", "ID Year": 2015, "Population": 1}]})
    add_file(spark, [(3, ENDPOINT, day - dt.timedelta(days=3), older)], DOC_SCHEMA, folder, 1)
    rows = {r.doc_id: r.snapshot_doc_id for r in run().collect()}
    assert rows == {1: 1, 3: 1}
    later = lines.withColumn("year", F.lit(2016).cast("long"))
    series = stage_series(later, os.path.join(scratch, "later"))
    add_file(spark, [(4, ENDPOINT, day, body)], DOC_SCHEMA, folder, 2)
    run()
    report = read_html_rows(spark, os.path.join(pages, "report_2.html")).first()
    assert report.cells == ["PRS30006032", "2016", "2.0"]


def test_every_snapshot_of_a_batch_is_published_and_a_stopped_run_goes_on(spark, scratch, monkeypatch):
    lines = spark.createDataFrame([("PRS30006032", 2015, "Q01", "2", None, 1)], SERIES_SCHEMA)
    series = stage_series(lines, os.path.join(scratch, "series"))
    folder = os.path.join(scratch, "docs")
    os.makedirs(folder)
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    body = lambda pop: json.dumps({"data": [{"Nation": "N", "ID Year": 2015, "Population": pop}]})
    snapshots = [(1, ENDPOINT, day, body(1)), (2, ENDPOINT, day - dt.timedelta(days=1), body(2)),
                 (3, ENDPOINT, day + dt.timedelta(days=1), body(3)), (3, ENDPOINT, day + dt.timedelta(days=1), body(3)),
                 (4, ENDPOINT, day, None)]
    add_file(spark, snapshots, DOC_SCHEMA, folder, 0)
    pages, table, checkpoint = (os.path.join(scratch, p) for p in ("pages", "table", "ckpt"))
    shown, publish = [], population_stream.publish

    def watched(staged, target, name):
        if name == "report_1.html":
            shown.append(re.findall("<td>(.*?)</td>", open(local_path(staged)).read())[1])
            if len(shown) == 2:
                raise OSError("stopped while publishing the second snapshot")
        return publish(staged, target, name)

    monkeypatch.setattr(population_stream, "publish", watched)

    def run():
        docs = spark.readStream.schema(DOC_SCHEMA).parquet(folder)
        population_stream.start_refresh(docs, lambda: series, pages, table, checkpoint).awaitTermination()

    def results():
        return sorted((r.doc_id, r.snapshot_doc_id, r.Average_Population)
                      for r in population_stream.refresh_results(spark, table).collect())

    with pytest.raises(StreamingQueryException):
        run()
    assert shown == ["1.0", "1.0"] and results() == [(1, 1, 1.0)]
    run()
    assert shown == ["1.0", "1.0", "1.0", "3.0", "3.0"]
    assert results() == [(1, 1, 1.0), (2, 1, 1.0), (3, 3, 3.0), (3, 3, 3.0)]
    assert read_html_rows(spark, os.path.join(pages, "report_3.html")).first().cells == [
        "PRS30006032", "2015", "Q01", "2.0", "3"]
    run()
    assert len(shown) == 5


def test_listing_plans_mark_stale_pages(spark, scratch):
    folder = os.path.join(scratch, "pages")
    os.makedirs(folder)
    schema = "page_id bigint, base_url string, fetched_at timestamp, html string"
    base = "https://files.example.test/d/"
    day = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)
    html = lambda info: f'<pre><a href="/">up</a> {info} <a href="f">f</a></pre>'
    add_file(spark, [(1, base, day, html("v1"))], schema, folder, 0)
    add_file(spark, [(2, base, day - dt.timedelta(days=1), html("v0")),
                     (3, base, day + dt.timedelta(days=1), html("v2"))], schema, folder, 1)
    manifests = spark.createDataFrame(
        [(base, day, "f", base + "f", " v1 ")],
        "dir_url string, saved_at timestamp, name string, url string, info string")
    pages = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    out, checkpoint = os.path.join(scratch, "plans"), os.path.join(scratch, "ckpt")
    got = listing_stream.stream_listing_plans(spark, pages, manifests, out, checkpoint)
    rows = sorted(tuple(r)[1:] for r in got.collect())
    assert rows == [(1, "planned", 0, 0, 0), (2, "stale", 0, 0, 0), (3, "planned", 0, 1, 0)]
    again = listing_stream.stream_listing_plans(spark, pages, manifests, out, checkpoint)
    assert again.count() == 3
    assert read_batches(spark, os.path.join(scratch, "missing")) is None


def test_pages_of_a_batch_are_parsed_by_all_cores(spark, scratch):
    folder = os.path.join(scratch, "pages")
    os.makedirs(folder)
    schema = "page_id bigint, base_url string, fetched_at timestamp, html string"
    day = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)
    add_file(spark, [(i, "https://files.example.test/d/", day, "<a href='f'>f</a>") for i in range(400)],
             schema, folder, 0)
    parsed = listing_stream.parsed_pages(spark.readStream.schema(schema).parquet(folder))
    tasks = set()

    def note(batch, _):
        tasks.update(r[0] for r in batch.select(F.spark_partition_id()).distinct().collect())

    parsed.writeStream.foreachBatch(note).option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(
        availableNow=True).start().awaitTermination()
    assert len(tasks) == spark.sparkContext.defaultParallelism


def test_compacted_table_reads_like_the_full_history(spark, scratch):
    from statlake.streaming.tables import append_batch, maybe_compact, read_current

    table = os.path.join(scratch, "keyed")
    schema = "k string, v bigint"
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [(None, 5)], [("b", 3)], [("c", 1), (None, 6)]]
    for batch_id, rows in enumerate(batches):
        append_batch(spark.createDataFrame(rows, schema), table, batch_id)
        maybe_compact(spark, table, ["k"], schema, batch_id, every=2)
        append_batch(spark.createDataFrame(rows, schema), table, batch_id)
    assert os.path.exists(os.path.join(table, f"compact={2:012d}", "_SUCCESS"))
    got = sorted(map(tuple, read_current(spark, table, ["k"], schema).collect()), key=repr)
    assert got == sorted([("a", 2), ("b", 3), ("c", 1), (None, 6)], key=repr)


def test_latest_numbers_per_key_need_no_sort(spark):
    from statlake.streaming.tables import latest_per_key

    rows = spark.createDataFrame([("a", 1, 1.0, 0), ("a", None, 2.0, 1), ("b", 3, None, 0)],
                                 "k string, n bigint, x double, batch bigint")
    latest = latest_per_key(rows, ["k"])
    assert sorted(map(tuple, latest.collect())) == [("a", None, 2.0), ("b", 3, None)]
    assert "SortAggregate" not in latest._jdf.queryExecution().executedPlan().toString()


def test_running_sums_are_held_in_memory_once(spark, scratch):
    from statlake.streaming.series import VERSIONS_HELD, start_yearly_sums

    lines = spark.range(2000).selectExpr("concat('S', id) AS series_id", "2015L AS year", "'Q01' AS period", "'1' AS value")
    landed, before = os.path.join(scratch, "lines"), spark.conf.get(VERSIONS_HELD)
    for _ in range(3):
        lines.coalesce(1).write.mode("append").parquet(landed)
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(landed)
    query = start_yearly_sums(stream, os.path.join(scratch, "sums"), os.path.join(scratch, "sums-checkpoint"))
    query.awaitTermination()
    state = query.lastProgress["stateOperators"][0]
    assert state["memoryUsedBytes"] < 1.3 * state["customMetrics"]["stateOnCurrentVersionSizeBytes"]
    assert spark.conf.get(VERSIONS_HELD) == before


def test_lines_shown_with_every_snapshot_are_spread_over_tasks(spark, scratch, monkeypatch):
    from statlake.plans import reports

    series = spark.range(400, numPartitions=1).selectExpr(
        "'PRS30006032' AS series_id", "2015L AS year", "'Q01' AS period", "CAST(id AS double) AS value",
        "CAST(id AS decimal(28,6)) AS value_exact")
    snapshots = spark.createDataFrame(
        [(1, "N", 1.0, 0.0, [{"ID Year": 2015, "Population": 5}])],
        "shown int, Nation string, Average_Population double, Standard_Deviation double, "
        "data array<struct<`ID Nation`: string, Nation: string, `ID Year`: bigint, Year: string, "
        "Population: bigint, `Slug Nation`: string>>")
    snapshots.write.parquet(os.path.join(scratch, "snapshots"))
    snapshots = spark.read.parquet(os.path.join(scratch, "snapshots"))
    staged = []
    monkeypatch.setattr(reports, "stage_pages", lambda pages, rows, folder: staged.append(rows))
    reports.stage_report_sets(series, snapshots, {1: 1, 2: 1}, "unused")
    shown = staged[0].filter(F.col("page") == "1/report_3.html")
    assert shown.count() == 400
    assert shown.select(F.spark_partition_id()).distinct().count() > 1
    # Sorting by ranges reads the rows twice, so the best years must not be worked out in them.
    assert "Window" not in staged[0]._jdf.queryExecution().executedPlan().toString()


def test_refresh_watches_the_snapshot_history_the_sync_writes(spark, scratch):
    from statlake.plans.mirror import store_snapshots

    store = os.path.join(scratch, "store")
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    body = lambda pop: json.dumps({"data": [{"Nation": "N", "ID Year": 2015, "Population": pop},
                                            {"Nation": "N", "ID Year": 2016, "Population": pop}]})
    landed = "endpoint string, doc_id bigint, fetched_at timestamp, body string"
    first = spark.createDataFrame([(ENDPOINT, 1, day, body(10))], landed)
    store_snapshots(first, store)
    lines = spark.createDataFrame([("PRS30006032", 2015, "Q01", "2", None, 1)], SERIES_SCHEMA)
    series = stage_series(lines, os.path.join(scratch, "series"))
    pages, table, checkpoint = (os.path.join(scratch, p) for p in ("pages", "table", "ckpt"))

    def run():
        docs = population_stream.snapshot_history_stream(spark, store)
        population_stream.start_refresh(docs, lambda: series, pages, table, checkpoint).awaitTermination()
        return {r.doc_id: r.Average_Population for r in
                population_stream.refresh_results(spark, table).collect()}

    assert run() == {1: 10.0}
    second = spark.createDataFrame([(ENDPOINT, 2, day + dt.timedelta(days=7), body(20))], landed)
    store_snapshots(second, store)
    assert run() == {1: 10.0, 2: 20.0}
    assert os.path.exists(os.path.join(pages, "report_1.html"))


def test_stream_best_year_republishes_its_page(spark, scratch):
    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    first = [("A", 2013, "Q01", "1", None, 1), ("A", 2014, "Q01", "2", None, 2)]
    second = [("A", 2013, "Q02", "5", None, 3), ("B", 2013, "Q01", "-1", None, 4)]
    add_file(spark, first, SERIES_SCHEMA, folder, 0)
    add_file(spark, second, SERIES_SCHEMA, folder, 1)
    pages = os.path.join(scratch, "pages")
    got = series_stream.stream_best_year(spark, line_stream(spark, folder),
                                         os.path.join(scratch, "sums"),
                                         os.path.join(scratch, "ckpt"), pages)
    assert sorted(map(tuple, got.collect())) == [("A", 2013, 6.0), ("B", 2013, -1.0)]
    cells = [r.cells for r in read_html_rows(spark, os.path.join(pages, "report_2.html"))
             .orderBy("_line").collect()]
    assert cells == [["A", "2013", "6.0"], ["B", "2013", "-1.0"]]
