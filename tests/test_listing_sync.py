"""Listing parsing and sync planning on an invented directory page."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest

from statlake.functions.links import extract_links, listing_entries
from statlake.operators import sync as ops
from statlake.operators.replay import History
from statlake.sources import listing as src

BASE = "https://files.example.test/pub/pr/"
PAGE = (
    '<html><body><pre><A HREF="/pub/">[Parent]</A><br><br> 1/2/2024 102 '
    '<A HREF="/pub/pr/same">same</A><br> 3/4/2024 900 <a href="changed">changed</a><br>'
    ' 3/4/2024 7 <a href="../new">a&amp;b</a><br> 1/2/2024 5 '
    '<a href="https://cdn.example.test/moved">moved</a><br> old <a href="d1">dup</a><br>'
    ' newer <a href="d2">dup</a><a name="mark"></a><span><a href="w">wrapped</a></span>'
    '</pre></body></html>'
)
PAGE_SCHEMA = "page_id bigint, base_url string, fetched_at timestamp, html string"
MANIFEST_SCHEMA = "dir_url string, saved_at timestamp, name string, url string, info string"
T0 = dt.datetime(2024, 11, 1, 3, 0)


def test_entries_of_the_page():
    got = listing_entries(PAGE, BASE)
    assert [(name, url, info) for _, name, url, info in got] == [
        ("same", BASE + "same", " 1/2/2024 102 "),
        ("changed", BASE + "changed", " 3/4/2024 900 "),
        ("a&b", "https://files.example.test/pub/new", " 3/4/2024 7 "),
        ("moved", "https://cdn.example.test/moved", " 1/2/2024 5 "),
        ("dup", BASE + "d2", " newer "),
        ("wrapped", BASE + "w", None),
    ]


def test_links_keep_positions_and_missing_hrefs():
    links = extract_links(PAGE, BASE)
    assert links[0][1] == "/pub/" and links[0][3] == "[Parent]"
    no_href = [pos for pos, href, *_ in links if href is None]
    assert no_href == [7]


def test_links_of_many_pages_leave_in_small_batches():
    pages = pa.RecordBatch.from_pylist([{"page_id": i, "base_url": BASE, "html": PAGE} for i in range(3000)])
    for read, per_page in ((src._links_of_batches, 9), (src._entries_of_batches, 6)):
        sizes = [batch.num_rows for batch in read(iter([pages]))]
        assert sum(sizes) == 3000 * per_page
        assert max(sizes) <= per_page * (src.CHARS_PARSED // len(PAGE) + 1)


def pages_of(spark, htmls):
    return spark.createDataFrame(
        [(i + 1, BASE, T0 + dt.timedelta(days=i), html) for i, html in enumerate(htmls)],
        PAGE_SCHEMA)


MANIFEST = [
    ("changed", "https://files.example.test/pub/pr/changed", " 1/2/2024 800 "),
    ("dup", "https://files.example.test/pub/pr/d2", " newer "),
    ("gone", "https://files.example.test/pub/pr/gone", " 1/2/2024 1 "),
    ("moved", "https://files.example.test/pub/pr/moved", " 1/2/2024 5 "),
    ("same", "https://files.example.test/pub/pr/same", " 1/2/2024 102 "),
    ("wrapped", "https://files.example.test/pub/pr/w", None),
]


def manifest_of(spark, rows, saved=T0):
    return spark.createDataFrame([(BASE, saved, *row) for row in rows], MANIFEST_SCHEMA)


def plan_of(spark, pages, manifests):
    dirs = ops.current_directories(pages)
    return ops.plan(src.latest_listing(pages), src.newest_manifest(manifests), dirs), dirs


def test_plan_against_stored_manifest(spark):
    plan, dirs = plan_of(spark, pages_of(spark, [PAGE]), manifest_of(spark, MANIFEST))
    got = {r.name: r.action for r in plan.collect()}
    assert got == {"same": "unchanged", "changed": "changed", "a&b": "added",
                   "moved": "unchanged", "dup": "unchanged", "gone": "deleted",
                   "wrapped": "unchanged"}
    assert {r.changed for r in ops.any_changed(plan, dirs).collect()} == {True}


def test_plan_without_manifest_fetches_everything(spark):
    empty = spark.createDataFrame([], MANIFEST_SCHEMA)
    plan, _ = plan_of(spark, pages_of(spark, [PAGE]), empty)
    assert {r.action for r in plan.collect()} == {"added"}
    assert ops.files_to_fetch(plan).count() == 6


def test_plan_against_own_listing_changes_nothing(spark):
    pages = pages_of(spark, [PAGE])
    listing = src.latest_listing(pages)
    own = listing.select("dir_url", "name", "url", "info").collect()
    manifests = spark.createDataFrame([(r.dir_url, T0, r.name, r.url, r.info) for r in own],
                                      MANIFEST_SCHEMA)
    plan, dirs = plan_of(spark, pages, manifests)
    assert {r.action for r in plan.collect()} == {"unchanged"}
    assert [r.changed for r in ops.any_changed(plan, dirs).collect()] == [False]


def test_empty_listing_is_guarded(spark):
    parent_only = '<pre><a href="/pub/">[Parent]</a></pre>'
    plan, dirs = plan_of(spark, pages_of(spark, [parent_only]), manifest_of(spark, MANIFEST))
    assert ops.files_to_delete(plan).count() == 6
    guard = ops.empty_listing_guard(plan, dirs).collect()
    assert [(r.dir_url, r.n_manifest) for r in guard] == [(BASE, 6)]
    status = spark.createDataFrame([], "dir_url string, name string, status int")
    refused = ops.outcomes(plan, dirs, status).first().outcome
    allowed = ops.outcomes(plan, dirs, status, allow_empty=True).first().outcome
    assert (refused, allowed) == ("refused", "applied")


def test_newest_page_and_manifest_version_win(spark):
    old_page = PAGE.replace("same</A>", "renamed</A>")
    pages = spark.createDataFrame([(1, BASE, T0 + dt.timedelta(days=5), PAGE),
                                   (2, BASE, T0, old_page)], PAGE_SCHEMA)
    manifests = manifest_of(spark, MANIFEST).unionByName(
        manifest_of(spark, [("x", "u", "i")], T0 - dt.timedelta(days=1)))
    plan, _ = plan_of(spark, pages, manifests)
    names = {r.name for r in plan.collect()}
    assert "renamed" not in names and "x" not in names


def test_anomaly_counts(spark):
    got = src.listing_anomalies(pages_of(spark, [PAGE])).first()
    assert (got.n_links, got.n_no_href, got.n_null_info, got.n_repeated) == (8, 1, 1, 1)


def test_replay_carries_manifest_over_failures(spark):
    page_a = '<pre><a href="/">up</a> i1 <a href="f">f</a></pre>'
    page_b = '<pre><a href="/">up</a> i2 <a href="f">f</a></pre>'
    pages = pages_of(spark, [page_a, page_b, page_b])
    entries = src.page_entries(pages).select("page_id", "name", "url", "info")
    empty = spark.createDataFrame([], MANIFEST_SCHEMA)
    bad_then_good = spark.createDataFrame([(BASE + "f", False)], "url string, ok boolean")
    got = [tuple(r) for r in History(entries, pages, empty, bad_then_good).outcomes()
           .orderBy("page_id").collect()]
    assert [(r[2], r[3], r[6]) for r in got] == [("failed", 1, False)] * 3
    good = spark.createDataFrame([(BASE + "f", True)], "url string, ok boolean")
    got = [tuple(r)[2:] for r in History(entries, pages, empty, good).outcomes()
           .orderBy("page_id").collect()]
    assert got == [("applied", 1, 0, 0, True), ("applied", 0, 1, 0, True),
                   ("applied", 0, 0, 0, False)]


@pytest.mark.parametrize("html", ["", "<p>no links</p>", "<a>", None])
def test_parser_tolerates_odd_pages(html):
    assert listing_entries(html, BASE) == []


def test_directory_sizes_from_info(spark):
    page = ('<pre><a href="/">up</a> 1/2/2024  9:05 PM      1200 <a href="a">a</a>'
            ' 1/2/2024 300 <a href="b">b</a><span><a href="c">c</a></span></pre>')
    pages = pages_of(spark, [page])
    got = ops.directory_sizes(src.latest_listing(pages), ops.current_directories(pages)).first()
    assert (got.n_files, got.n_sized, got.total_bytes, got.max_bytes) == (3, 2, 1500, 1200)


def run_outcome(page, stored):
    """One run's outcome, counts and whether the manifest is replaced; ``page`` has name -> (info, loads)."""
    added = [n for n in page if n not in stored]
    changed = [n for n in page if n in stored and stored[n] != page[n][0]]
    deleted = [n for n in stored if n not in page]
    outcome = ("refused" if stored and not page else
               "applied" if all(page[n][1] for n in added + changed) else "failed")
    return (outcome, len(added), len(changed), len(deleted),
            outcome == "applied" and bool(added or changed or deleted))


def test_narrow_replay_equals_sequential_replay(spark, data_root):
    """The parallel replay against a plain page-by-page replay on landed pages."""
    import collections
    import os

    from pyspark.sql import functions as F

    folder = os.path.join(data_root, "sf0.1")
    pages = spark.read.parquet(f"{folder}/listing_pages.parquet")
    manifests = spark.read.parquet(f"{folder}/manifests.parquet")
    responses = spark.read.parquet(f"{folder}/remote_files.parquet")
    fetch_ok = responses.select("url", (F.col("status") == 200).alias("ok"))
    got = {r.page_id: tuple(r)[2:] for r in
           History(ops.parsed_entries(pages), pages, manifests, fetch_ok).outcomes().collect()}
    ok = {r.url: r.ok for r in fetch_ok.collect()}
    versions = collections.defaultdict(list)
    for r in manifests.collect():
        versions[r.dir_url].append(r)
    stored_of = {d: {r.name: r.info for r in rows if r.saved_at == max(x.saved_at for x in rows)}
                 for d, rows in versions.items()}
    by_dir = collections.defaultdict(list)
    for r in pages.collect():
        by_dir[r.base_url].append(r)
    want = {}
    for d, rows in by_dir.items():
        stored = dict(stored_of.get(d, {}))
        for r in sorted(rows, key=lambda r: (r.fetched_at, r.page_id)):
            page = {name: (info, ok.get(url, False))
                    for _, name, url, info in listing_entries(r.html, r.base_url)}
            want[r.page_id] = run_outcome(page, stored)
            if want[r.page_id][4]:
                stored = {name: info for name, (info, _) in page.items()}
    assert got == want
    assert any(v[0] == "failed" for v in want.values())


def test_change_history_equals_page_by_page_comparison(spark, data_root):
    """Each page against the previous page of its directory, in plain Python."""
    import collections
    import os

    folder = os.path.join(data_root, "sf0.01")
    pages = spark.read.parquet(f"{folder}/listing_pages.parquet")
    manifests = spark.read.parquet(f"{folder}/manifests.parquet")
    got = {r.page_id: (r.n_added, r.n_changed, r.n_deleted, r.n_entries) for r in
           ops.listing_change_history(ops.parsed_entries(pages), pages, manifests).collect()}
    versions = collections.defaultdict(list)
    for r in manifests.collect():
        versions[r.dir_url].append(r)
    stored = {d: {r.name: r.info for r in rows if r.saved_at == max(x.saved_at for x in rows)}
              for d, rows in versions.items()}
    by_dir = collections.defaultdict(list)
    for r in pages.collect():
        by_dir[r.base_url].append(r)
    want = {}
    for d, rows in by_dir.items():
        prev = stored.get(d, {})
        for r in sorted(rows, key=lambda r: (r.fetched_at, r.page_id)):
            cur = {name: info for _, name, _, info in listing_entries(r.html, r.base_url)}
            want[r.page_id] = (sum(n not in prev for n in cur),
                               sum(n in prev and prev[n] != i for n, i in cur.items()),
                               sum(n not in cur for n in prev), len(cur))
            prev = cur
    assert got == want
