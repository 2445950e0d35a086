"""Series files of the mirror, file versions over time, and syncs from directory URLs."""

import datetime as dt
import hashlib
import json
import os

import pytest
from pyarrow.fs import LocalFileSystem

from statlake.operators.series_files import load_series_files
from statlake.plans.file_reports import publish_file_reports
from statlake.plans.mirror import store_snapshots, sync_mirror
from statlake.plans.reports import run_reports
from statlake.sinks.objects import move_objects, put_stream, read_objects, write_objects
from statlake.sinks.pages import publish, read_csv, read_html_rows, stage_html_page, write_csv
from statlake.sinks.tables import pyarrow_uri
from statlake.sources.listing import file_versions, page_entries, read_manifest_store
from statlake.sources import stored_lines
from statlake.sources.population import NATION_ENDPOINT, nation_snapshot
from statlake.sources.series import read_tsv
from statlake.sources.web import HttpWeb, TableWeb
from statlake.streaming.population import DOC_SCHEMA

HEADER = b"series_id  \tyear\tperiod\t   value\tfootnote_codes\n"


def test_only_whole_files_load(spark, scratch):
    files = {"good": HEADER + b'A1  \t2001\tQ01\t  1.5\t\r\n\nA"1\t 2002 \tQ02\t\tR\n', "none": b"", "head": HEADER,
             "bytes": HEADER + b"\xff\t2001\tQ01\t1\t\n", "short": HEADER + b"A\t2001\tQ01\t1\t\nA\t2001\n",
             "value": HEADER + b"A\t2001\tQ01\t-\t\n", "year": HEADER + b"A\t20x1\tQ01\t1\t\n", "column": b"a\tb\n1\t2\n"}
    lines, judged = load_series_files(_stored(spark, files, scratch), scratch, f"{scratch}/loaded")
    assert sorted(map(tuple, lines.drop("dir_url", "value_exact").collect())) == [
        ("good", 1, "A1", 2001, "Q01", 1.5, None), ("good", 2, 'A"1', 2002, "Q02", None, "R")]
    assert {r.name for r in judged.filter("problem IS NOT NULL").collect()} == {
        "none", "bytes", "short", "value", "year", "column"}


def _stored(spark, files, store):
    """Made-up files of one directory, written as objects below ``store``."""
    rows = [("https://d/", n, f"d/{n}", bytearray(c)) for n, c in files.items()]
    table = spark.createDataFrame(rows, "dir_url string, name string, key string, content binary")
    write_objects(table, store)
    return table.drop("content")


def test_files_read_in_splits_are_whole(spark, scratch, monkeypatch):
    """Splits end within lines, line breaks and blank lines; one bad line far behind sets its file aside."""
    lines = [f"S{k}\t{1990 + k % 30}\tQ01\t{k}.5\t\r\n" + "\n" * (k % 3) for k in range(3000)]
    good = (HEADER.decode() + "".join(lines)).encode()
    files = _stored(spark, {"good": good, "bad": good + b"S\t2001\tQ01\tx\t\n", "_one": HEADER + b"A\t2001\tQ01\t1\t"}, scratch)
    for size in (100, 4099, 1 << 20):
        monkeypatch.setattr(stored_lines, "SPLIT_BYTES", size)
        loaded, judged = load_series_files(files, scratch, f"{scratch}/loaded-{size}")
        rows = loaded.filter("name = 'good'").orderBy("row_no").collect()
        assert [(r.row_no, r.series_id, r.value) for r in rows] == [(k + 1, f"S{k}", k + 0.5) for k in range(3000)]
        assert {r.name: r.problem for r in judged.collect()} == {"good": None, "_one": None, "bad": "unreadable value"}
        assert loaded.filter("name = '_one'").first().value == 1


def test_reports_of_each_file_stand_alone(spark, scratch):
    """Two files with one series are reported apart; a file that breaks later keeps its earlier pages."""
    def publish_all(files, population):
        store, out = f"{scratch}/store-{population}", f"{scratch}/loaded-{population}"
        lines, judged = load_series_files(_stored(spark, files, store), store, out)
        docs = _snapshots(spark, population)
        best, pages = publish_file_reports(lines, judged.filter("problem IS NULL").select("dir_url", "name"),
                                           nation_snapshot(docs), f"{scratch}/pages")
        return sorted(map(tuple, best.drop("dir_url").collect())), {r.page: r.n_rows for r in pages.collect()}

    def page(name, number):
        rows = read_html_rows(spark, f"{scratch}/pages/d/{name}/report_{number}.html").orderBy("_line")
        return [r.cells for r in rows.collect()]

    first = HEADER + b"PRS30006032\t2015\tQ01\t2.5\t\nPRS30006032\t2016\tQ01\t1\t\nB\t2016\tQ02\t0.1\t\n"
    second = HEADER + b"PRS30006032\t2016\tQ01\t9\t\n"
    best, pages = publish_all({"a": first, "b": second, "none": HEADER}, 10)
    assert best == [("a", "B", 2016, 0.1), ("a", "PRS30006032", 2015, 2.5), ("b", "PRS30006032", 2016, 9.0)]
    assert pages == {f"d/{n}/report_{k}.html": rows for n, counts in
                     {"a": (1, 2, 2), "b": (1, 1, 1), "none": (1, 0, 0)}.items() for k, rows in enumerate(counts, 1)}
    assert page("a", 1) == page("none", 1) and page("a", 1)[0][:2] == ["N", "11.0"]
    assert page("a", 3) == [["PRS30006032", "2015", "Q01", "2.5", "10"], ["PRS30006032", "2016", "Q01", "1.0", "12"]]
    best, _ = publish_all({"a": first + b"broken\n", "b": second}, 20)
    assert [r[0] for r in best] == ["b"]
    assert page("a", 1)[0][1] == "11.0" and page("b", 1)[0][1] == "21.0"


def test_a_broken_response_leaves_no_object(spark, tmp_path):
    """Files are streamed into the store; one whose source fails half way leaves nothing."""
    (tmp_path / "big").write_bytes(b"0123456789abcdef" * (1 << 18))
    urls = spark.createDataFrame([(f"file://{tmp_path}/{n}", f"d/{n}") for n in ("big", "none")], "url string, staged_key string")
    stored = {r.staged_key: r for r in HttpWeb(allow_file_scheme=True).store(urls, f"{tmp_path}/store").collect()}
    assert stored["d/big"].n_bytes == 1 << 22 and stored["d/none"].status is None
    assert stored["d/big"].md5 == hashlib.md5((tmp_path / "big").read_bytes()).hexdigest()

    def half():
        yield b"x" * 1000
        raise OSError("made up for the test")

    with pytest.raises(OSError):
        put_stream(LocalFileSystem(), f"{tmp_path}/store/d/big", half())
    assert os.listdir(f"{tmp_path}/store/d") == ["big"] and os.path.getsize(f"{tmp_path}/store/d/big") == 1 << 22


def _pages(spark, listings):
    rows = [(k, "http://x/", dt.datetime(2024, 1, 1 + k), "<a href='/'>up</a>" + "".join(
        f"<br>{info} <a href='{name}'>{name}</a>" for name, info in files)) for k, files in enumerate(listings)]
    return spark.createDataFrame(rows, "page_id long, base_url string, fetched_at timestamp, html string")


def test_versions_end_with_another_info_or_a_gap(spark):
    pages = _pages(spark, [[("a", 1), ("b", 1)], [("a", 1)], [("a", 2), ("b", 1)]])
    found = file_versions(pages).select("name", "version_no", "n_pages", "is_current").collect()
    assert sorted(map(tuple, found)) == [("a", 1, 2, False), ("a", 2, 1, True), ("b", 1, 1, False), ("b", 2, 1, True)]


def test_a_malformed_link_fails_no_page(spark):
    rows = page_entries(_pages(spark, [[("http://[bad", 1), ("a", 1)]])).collect()
    assert {r.name: r.url for r in rows} == {"http://[bad": None, "a": "http://x/a"}


def test_cells_with_line_breaks_come_back(spark, scratch):
    report = spark.createDataFrame([('a\nb,"c"\r<&#10;>', 1)], "id string, n long")
    page = publish(stage_html_page(report, ["id"], f"{scratch}/staging"), scratch, "page.html")
    assert [r.cells for r in read_html_rows(spark, page).collect()] == [['a\nb,"c"\r<&#10;>', "1"]]
    lines = spark.createDataFrame([('a\nb,"c"', 1)], "id string, n long")
    assert read_csv(spark, write_csv(lines, f"{scratch}/csv"), "id string, n long").collect() == lines.collect()


def test_urls_with_spaces_and_accents_are_fetched(spark, tmp_path):
    for name in ("données.txt", "a b.txt"):
        (tmp_path / name).write_bytes(b"x")
    urls = spark.createDataFrame([(f"file://{tmp_path}/{n}",) for n in ("données.txt", "a b.txt", "none")], "url string")
    found = HttpWeb(allow_file_scheme=True).fetch(urls).collect()
    assert sorted(r.status or 0 for r in found) == [0, 200, 200]


def _snapshots(spark, *populations):
    """Made-up snapshots of two years, a day apart."""
    rows = [(NATION_ENDPOINT, k, dt.datetime(2024, 1, 1 + k), json.dumps({"data": [
        {"Nation": "N", "ID Year": 2015, "Population": n}, {"Nation": "N", "ID Year": 2016, "Population": n + 2}]}))
        for k, n in enumerate(populations)]
    return spark.createDataFrame(rows, DOC_SCHEMA)


def test_reports_run_on_what_a_sync_stored(spark, scratch):
    lines = (b"series_id        \tyear\tperiod\t       value\tfootnote_codes\n"
             b"PRS30006032      \t2015\tQ01\t         2.5\t\n"
             b"PRS30006032      \t2016\tQ01\t         1.5\tR\nA      \t2016\tQ02\t        -1\t\n")
    web = TableWeb(spark.createDataFrame([("http://x/s.data", 200, bytearray(lines))],
                                         "url string, status int, content binary"))
    store, manifests = f"{scratch}/store", f"{scratch}/manifests"
    done = sync_mirror(spark, _pages(spark, [[("s.data", 1)]]), read_manifest_store(spark, manifests), web, store,
                       manifests, _snapshots(spark, 10))
    raw = read_tsv(spark, f"{store}/{done.published.first().key}")
    docs = spark.read.schema(DOC_SCHEMA).json(f"{store}/snapshots/history")
    run_reports(spark, raw, docs, f"{scratch}/pages")
    pages = [[r.cells for r in read_html_rows(spark, f"{scratch}/pages/report_{k}.html").orderBy("_line").collect()]
             for k in (1, 2, 3)]
    assert pages[0][0][:2] == ["N", "11.0"]
    assert pages[1] == [["A", "2016", "-1.0"], ["PRS30006032", "2015", "2.5"]]
    assert pages[2] == [["PRS30006032", "2015", "Q01", "2.5", "10"], ["PRS30006032", "2016", "Q01", "1.5", "12"]]


def test_moves_can_be_repeated(spark, scratch):
    write_objects(spark.createDataFrame([("staged/a", bytearray(b"x"))], "key string, content binary"), scratch)
    moves = spark.createDataFrame([("staged/a", "a", hashlib.md5(b"x").hexdigest())],
                                  "source_key string, key string, md5 string")
    for _ in range(2):
        move_objects(moves, scratch)
    assert read_objects(moves, scratch).first().n_bytes == 1
    with pytest.raises(Exception, match="staged/a"):
        move_objects(moves.replace("a", "b", "key"), scratch)


def test_stored_snapshots_are_not_written_again(spark, scratch):
    folder = f"{scratch}/snapshots/history"
    store_snapshots(_snapshots(spark, 10), scratch)
    first = {name: os.stat(f"{folder}/{name}").st_ino for name in os.listdir(folder)}
    store_snapshots(_snapshots(spark, 10, 20), scratch)
    later = {name: os.stat(f"{folder}/{name}").st_ino for name in os.listdir(folder)}
    assert len(later) == 2 and first.items() <= later.items()


def test_paths_mean_what_they_mean_to_spark():
    assert pyarrow_uri("s3a://b/k") == "s3://b/k"
    assert pyarrow_uri("/k", "s3a://b") == "s3://b/k"
    assert pyarrow_uri("/k", "hdfs://n:8020/") == "hdfs://n:8020/k"
    assert pyarrow_uri("file:/k", "hdfs://n:8020") == "file:/k"
    assert pyarrow_uri("k/l") == "k/l"
    with pytest.raises(ValueError):
        pyarrow_uri("k", "hdfs://n:8020")


def test_a_page_of_many_parts_keeps_its_order(spark, scratch):
    report = spark.range(0, 5000, 1, 8).selectExpr("(id * 37) % 5000 AS n")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        page = stage_html_page(report, ["n"], scratch)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    with open(page) as lines:
        found = lines.read().splitlines()
    assert found[0] == "<table>" and found[-1] == "</table>"
    assert [line for line in found if "<td>" in line] == [f"<tr><td>{n}</td></tr>" for n in range(5000)]
