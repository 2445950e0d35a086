"""The mirror sync job end to end, on local folders standing in for the store and web."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest
from pyspark.errors import PySparkException

from statlake.plans.mirror import sync_mirror
from statlake.sinks.objects import delete_objects, read_objects, write_objects
from statlake.sinks.tables import complete_versions
from statlake.sources.listing import read_manifest_store
from statlake.sources.web import HttpWeb, TableWeb

BASE = "https://files.example.test/pub/pr/"
PAGE_SCHEMA = "page_id bigint, base_url string, fetched_at timestamp, html string"
T0 = dt.datetime(2024, 11, 1, 3, 0)

# Invented payloads: text, empty, non-UTF-8 bytes.
PAYLOADS = {"a.tsv": b"series_id\tyear\nX\t2020\n", "_lock": b"", ".hidden": b"\xff\xfe\x00raw"}


def page(names_infos):
    links = "".join(f' {info} <a href="{name}">{name}</a>' for name, info in names_infos)
    return f'<pre><a href="/">[Parent]</a>{links}<a href="../x">../x</a></pre>'


def pages_of(spark, html, page_id=1, day=0):
    return spark.createDataFrame([(page_id, BASE, T0 + dt.timedelta(days=day), html)], PAGE_SCHEMA)


def web_of(spark, payloads, failing=()):
    rows = [(BASE + name, 500 if name in failing else 200, content)
            for name, content in payloads.items()]
    rows.append(("https://files.example.test/pub/x", 200, b"outside"))
    return TableWeb(spark.createDataFrame(rows, "url string, status int, content binary"))


def stored(store, name):
    path = os.path.join(store, "files.example.test/pub/pr", name)
    return open(path, "rb").read() if os.path.exists(path) else None


def test_sync_then_resync_fetches_nothing(spark, scratch):
    store, manifests = os.path.join(scratch, "store"), os.path.join(scratch, "manifests")
    html = page([(name, f"1/1/2024 {len(c)}") for name, c in PAYLOADS.items()])
    first = sync_mirror(spark, pages_of(spark, html), read_manifest_store(spark, manifests),
                        web_of(spark, PAYLOADS), store, manifests)
    rows = {r.name: (r.action, r.outcome) for r in first.file_outcomes().collect()}
    assert rows["a.tsv"] == ("added", "applied") and rows["../x"] == ("added", "applied")
    for name, content in PAYLOADS.items():
        assert stored(store, name) == content
    assert not os.path.exists(os.path.join(store, "files.example.test/pub/x"))
    assert not os.path.exists(os.path.join(store, ".staging")) or \
        not os.listdir(os.path.join(store, ".staging"))
    assert len(complete_versions(manifests)) == 1

    second = sync_mirror(spark, pages_of(spark, html, 2, 1), read_manifest_store(spark, manifests),
                         web_of(spark, {}), store, manifests)
    assert {r.action for r in second.file_outcomes().collect()} == {"unchanged"}
    assert second.manifest_version is None and len(complete_versions(manifests)) == 1


def test_failed_fetch_keeps_manifest_and_objects(spark, scratch):
    store, manifests = os.path.join(scratch, "store"), os.path.join(scratch, "manifests")
    html = page([("a.tsv", "v1"), ("_lock", "v1")])
    sync_mirror(spark, pages_of(spark, html), read_manifest_store(spark, manifests),
                web_of(spark, PAYLOADS), store, manifests)
    changed = page([("a.tsv", "v2"), ("_lock", "v2")])
    new_payloads = {"a.tsv": b"new", "_lock": b"new"}
    result = sync_mirror(spark, pages_of(spark, changed, 2, 1),
                         read_manifest_store(spark, manifests),
                         web_of(spark, new_payloads, failing={"_lock"}), store, manifests)
    assert {r.outcome for r in result.file_outcomes().collect()} == {"failed"}
    assert stored(store, "a.tsv") == PAYLOADS["a.tsv"]
    assert len(complete_versions(manifests)) == 1
    again = sync_mirror(spark, pages_of(spark, changed, 3, 2), read_manifest_store(spark, manifests),
                        web_of(spark, new_payloads), store, manifests)
    actions = {r.name: r.action for r in again.file_outcomes().collect()}
    assert actions == {"a.tsv": "changed", "_lock": "changed", "../x": "unchanged"}
    assert stored(store, "a.tsv") == b"new"
    summary = again.summary().first()
    assert (summary.outcome, summary.n_changed, summary.bytes_written) == ("applied", 2, 6)


def test_removed_files_are_deleted(spark, scratch):
    store, manifests = os.path.join(scratch, "store"), os.path.join(scratch, "manifests")
    sync_mirror(spark, pages_of(spark, page([("a.tsv", "1"), ("_lock", "1")])),
                read_manifest_store(spark, manifests), web_of(spark, PAYLOADS), store, manifests)
    result = sync_mirror(spark, pages_of(spark, page([("a.tsv", "1")]), 2, 1),
                         read_manifest_store(spark, manifests), web_of(spark, PAYLOADS),
                         store, manifests)
    assert [r.name for r in result.deleted.collect()] == ["_lock"]
    assert stored(store, "_lock") is None and stored(store, "a.tsv") is not None
    latest = read_manifest_store(spark, manifests)
    newest = max(r.saved_at for r in latest.collect())
    assert {r.name for r in latest.collect() if r.saved_at == newest} == {"a.tsv", "../x"}


def test_object_writes_replace_and_deletes_tolerate_absence(spark, scratch):
    store = os.path.join(scratch, "objects")
    objects = spark.createDataFrame([("d/a", b"1"), ("d/.b", b""), ("d/_c", b"\xff")],
                                    "key string, content binary")
    write_objects(objects, store)
    write_objects(spark.createDataFrame([("d/a", b"22")], "key string, content binary"), store)
    got = {r.key: (r.n_bytes, r.md5) for r in read_objects(objects, store).collect()}
    assert got["d/a"] == (2, hashlib.md5(b"22").hexdigest())
    assert got["d/.b"] == (0, hashlib.md5(b"").hexdigest())
    keys = spark.createDataFrame([("d/a",), ("d/missing",)], "key string")
    assert delete_objects(keys, store).count() == 2
    assert not os.path.exists(os.path.join(store, "d/a"))


def test_a_write_that_fails_half_way_changes_nothing(spark, scratch):
    store = os.path.join(scratch, "objects")
    schema = "key string, content binary"
    write_objects(spark.createDataFrame([("d/a", b"1")], schema), store)
    rows = spark.createDataFrame([("d/a", b"2"), ("d/new", b"3"), ("d/../bad", b"4")], schema).coalesce(1)
    with pytest.raises(PySparkException):
        write_objects(rows, store)
    files = [os.path.relpath(os.path.join(folder, name), store) for folder, _, names in os.walk(store)
             for name in names if not name.endswith(".crc")]
    assert files == ["d/a"] and open(os.path.join(store, "d/a"), "rb").read() == b"1"
    write_objects(spark.createDataFrame([("d/a", b"5"), ("d/b", b"6")], schema), store, replace=False)
    assert [open(os.path.join(store, key), "rb").read() for key in ("d/a", "d/b")] == [b"1", b"6"]


def test_http_source_reads_local_files_when_allowed(spark, scratch):
    path = os.path.join(scratch, "served.bin")
    with open(path, "wb") as out:
        out.write(b"\x00\x01payload")
    urls = spark.createDataFrame([(f"file://{path}",), (f"file://{path}.missing",)], "url string")
    got = {r.url: (r.status, r.content) for r in
           HttpWeb(timeout=5, max_concurrency=2, allow_file_scheme=True).fetch(urls).collect()}
    assert got[f"file://{path}"] == (200, b"\x00\x01payload")
    assert got[f"file://{path}.missing"][0] is None
    refused = HttpWeb(timeout=5).fetch(urls).collect()
    assert {r.status for r in refused} == {None}


def test_snapshot_endpoints_store_fixed_and_unique_keys(spark, scratch):
    from statlake.plans.mirror import snapshot_endpoints

    api = "https://api.example/data"
    url = api + "?drilldowns=Nation&measures=Population"
    body = b'{"data": [{"Nation": "N", "ID Year": 2020, "Population": 3}]}'
    web = TableWeb(spark.createDataFrame([(url, 200, body)], "url string, status int, content binary"))
    requests = spark.createDataFrame(
        [(api, {"drilldowns": "Nation", "measures": "Population"})],
        "base string, params map<string,string>")
    store = os.path.join(scratch, "store")
    got = snapshot_endpoints(requests, web, store).collect()
    assert [(r.endpoint, r.body.encode()) for r in got] == [(url, body)]
    files = [os.path.join(root, name) for root, _, names in os.walk(store) for name in names]
    assert sum(name.endswith("/data.json") for name in files) == 1
    assert sum("/history/" in name for name in files) == 1
    failing = TableWeb(spark.createDataFrame([(url, 500, b"")], "url string, status int, content binary"))
    with pytest.raises(PySparkException):
        snapshot_endpoints(requests, failing, os.path.join(scratch, "other"))


def test_live_sync_over_file_urls(spark, scratch):
    """A sync that fetches with the HTTP source, on a listing served from local files."""
    served = os.path.join(scratch, "served", "d1")
    os.makedirs(served)
    for name, content in PAYLOADS.items():
        with open(os.path.join(served, name), "wb") as out:
            out.write(content)
    base = f"file://{served}/"
    html = page([(name, f"1/1/2024 {len(c)}") for name, c in PAYLOADS.items()])
    html = html.replace('<a href="../x">../x</a>', "")
    pages = spark.createDataFrame([(1, base, T0, html)], PAGE_SCHEMA)
    store, manifests = os.path.join(scratch, "store"), os.path.join(scratch, "manifests")
    web = HttpWeb(timeout=5, max_concurrency=2, allow_file_scheme=True)
    result = sync_mirror(spark, pages, read_manifest_store(spark, manifests), web, store,
                         manifests)
    assert {r.outcome for r in result.file_outcomes().collect()} == {"applied"}
    folder = os.path.join(store, served.lstrip("/"))
    for name, content in PAYLOADS.items():
        assert open(os.path.join(folder, name), "rb").read() == content


def test_http_fetches_run_in_at_most_max_concurrency_tasks(spark):
    urls = spark.createDataFrame([(f"ftp://files.example.test/{i}",) for i in range(20)],
                                 "url string")
    fetched = HttpWeb(timeout=1, max_concurrency=3).fetch(urls)
    assert fetched.rdd.getNumPartitions() == 3
    # Schemes other than http(s) are refused without a connection: a null status.
    assert {r.status for r in fetched.collect()} == {None}
