"""Replayed sync histories against a plain walk that carries whole manifests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from statlake.operators.replay import History, _dead_link_changes, numbered_listings, number_pages

ENTRIES = "page_id long, name string, url string, info string"
PAGES = "page_id long, base_url string, fetched_at timestamp"
MANIFESTS = "dir_url string, saved_at timestamp, name string, url string, info string"


def walked(pages, manifests, sizes):
    """Outcome, counts and bytes of every run, carrying each directory's whole manifest."""
    runs, totals = {}, {}
    for directory in sorted({d for _, d, _, _ in pages}):
        stored = dict(manifests.get(directory, {}))
        written, objects = Counter(), {}
        for page_id, _, _, files in sorted((p for p in pages if p[1] == directory), key=lambda p: (p[2], p[0])):
            added = [n for n in files if n not in stored]
            changed = [n for n in files if n in stored and stored[n] != files[n][1]]
            deleted = [n for n in stored if n not in files]
            outcome = "applied"
            if not files and stored:
                outcome = "refused"
            elif any(files[n][0] not in sizes for n in added + changed):
                outcome = "failed"
            rewritten = outcome == "applied" and bool(added or changed or deleted)
            runs[page_id] = (outcome, len(added), len(changed), len(deleted), rewritten)
            if rewritten:
                stored = {n: info for n, (_, info) in files.items()}
                for n in deleted:
                    objects.pop(n, None)
                for n in added + changed:
                    if "/" not in n:
                        objects[n] = sizes[files[n][0]]
                        written["n"] += 1
                        written["bytes"] += objects[n]
        totals[directory] = (written["n"], written["bytes"], sum(objects.values()))
    return runs, totals


def history(spark, pages, manifests, sizes):
    time = dt.datetime(2024, 1, 1)
    entries = spark.createDataFrame([(p, n, u, i) for p, _, _, files in pages for n, (u, i) in files.items()], ENTRIES)
    table = spark.createDataFrame([(p, d, at) for p, d, at, _ in pages], PAGES)
    stored = spark.createDataFrame([(d, time, n, "", i) for d, m in manifests.items() for n, i in m.items()], MANIFESTS)
    ok = spark.createDataFrame([(u, True) for u in sizes], "url string, ok boolean")
    return entries, table, stored, ok


def test_random_histories(spark):
    """Made-up listings: files come, go, change, move to dead links and back; some pages are empty."""
    draw = random.Random(5)
    sizes = {f"u{k}": k for k in range(6)}  # u6 to u8 never load
    pages = []
    for page_id in range(240):
        names = draw.sample(["a", "b", "c", "d", "../e"], draw.choice([0, 1, 2, 3, 4, 5]))
        files = {n: (f"u{draw.choice([0, 1, 2, 3, 4, 5, 5, 6 + len(n) % 3])}", draw.choice([None, "1", "2"])) for n in names}
        pages.append((page_id, f"d{page_id % 7}", dt.datetime(2024, 2, 1 + draw.randrange(20)), files))
    manifests = {"d0": {"a": "1", "b": None}, "d1": {"c": "2"}, "gone": {"a": "1"}}
    replay = History(*history(spark, pages, manifests, sizes))
    runs, totals = walked(pages, manifests, sizes)
    got = {r.page_id: tuple(r)[2:] for r in replay.outcomes().collect()}
    assert got == runs
    assert {o for o, *_ in runs.values()} == {"applied", "failed", "refused"}
    found = replay.bytes_written(spark.createDataFrame(list(sizes.items()), "url string, n_bytes long")).collect()
    assert {r.dir_url: tuple(r)[1:] for r in found} == totals


def test_a_dead_link_is_read_once(spark):
    """The walk sees two changes of the dead link, not 40 pages with 30 files each."""
    files = {f"f{k}": ("u1", "1") for k in range(30)} | {"dead": ("u9", "1")}
    pages = [(k, "d", dt.datetime(2024, 1, 1) + dt.timedelta(days=k), files) for k in range(40)]
    entries, table, stored, ok = history(spark, pages, {"d": {"dead": "0"}}, {"u1": 1})
    numbers = number_pages(table)
    assert _dead_link_changes(numbered_listings(entries, numbers, stored, ok)).count() <= 4
    outcomes = {r.outcome for r in History(entries, table, stored, ok).outcomes().collect()}
    assert outcomes == {"failed"}
