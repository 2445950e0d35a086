"""Replaying the sync history of directories over their fetched pages.

A run compares its page with the listing of the last run that was applied.  Whether it is
applied itself depends on little: whether its page is empty, and whether a file that it needs
fails to load.  So the walk through a directory's runs carries the number of the last applied
page, and reads only the changes of the names that ever fail to load, however many files the directory
has and however long one of its links has been dead.  What each run adds, changes and deletes,
and how many bytes it writes, follows afterwards from joins.

Page 0 of a directory is its newest stored manifest.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statlake.functions.text import is_storable_name
from statlake.operators.joins import join_checked
from statlake.operators.sync import ADDED, APPLIED, CHANGED, DELETED, FAILED, REFUSED
from statlake.session import ensure_python_tasks
from statlake.sources.listing import newest_manifest

RUNS = "dir_url string, page_no long, page_id long, outcome string, base_no long"
_RUNS_ARROW = pa.schema([("dir_url", pa.string()), ("page_no", pa.int64()), ("page_id", pa.int64()),
                         ("outcome", pa.string()), ("base_no", pa.int64())])


def number_pages(pages: DataFrame) -> DataFrame:
    """dir_url, page_no, page_id: each directory's pages numbered from 1 by (fetched_at, page_id)."""
    order = Window.partitionBy("base_url").orderBy("fetched_at", "page_id")
    return pages.select(F.col("base_url").alias("dir_url"), F.row_number().over(order).cast("long").alias("page_no"),
                        "page_id")


def numbered_listings(entries: DataFrame, numbers: DataFrame, manifests: DataFrame, fetch_ok: DataFrame) -> DataFrame:
    """dir_url, page_no, name, url, info, ok of all files listed on any page, and of the manifest as page 0.

    ``ok`` tells whether the url of a page's entry can be fetched; it is true for the manifest.
    """
    listed = (entries.join(numbers, "page_id").join(fetch_ok, "url", "left")
              .select("dir_url", "page_no", "name", "url", "info", F.coalesce("ok", F.lit(False)).alias("ok")))
    stored = newest_manifest(manifests).join(numbers.select("dir_url").distinct(), "dir_url", "left_semi")
    return listed.unionByName(stored.select("dir_url", F.lit(0).cast("long").alias("page_no"), "name", "url", "info",
                                            F.lit(True).alias("ok")))


def _dead_link_changes(listings: DataFrame) -> DataFrame:
    """Where the entries of names that ever fail to load begin, change or end: one row for each.

    ``listed`` is false where a name disappears.
    """
    failing = listings.filter("NOT ok").select("dir_url", "name").distinct()
    rows = join_checked(listings, failing, ["dir_url", "name"], "left_semi")
    by_name = Window.partitionBy("dir_url", "name").orderBy("page_no")
    goes_on = ((F.lag("page_no").over(by_name) == F.col("page_no") - 1)
               & F.lag("info").over(by_name).eqNullSafe(F.col("info")) & (F.lag("ok").over(by_name) == F.col("ok")))
    ends = F.coalesce(F.lead("page_no").over(by_name) != F.col("page_no") + 1, F.lit(True))
    here = F.struct("page_no", F.lit(True).alias("listed"), "info", "ok")
    gone = F.struct((F.col("page_no") + 1).alias("page_no"), F.lit(False).alias("listed"),
                    F.lit(None).cast("string").alias("info"), F.lit(True).alias("ok"))
    marks = F.array_compact(F.array(F.when(~F.coalesce(goes_on, F.lit(False)), here), F.when(ends, gone)))
    return (rows.withColumn("marks", marks).select("dir_url", "name", F.explode("marks").alias("c"))
            .select("dir_url", "name", "c.*"))


class _Directory:
    """The walk through one directory's runs."""

    def __init__(self):
        self.last_no, self.last_size = 0, 0
        self.current: dict = {}   # name -> (info, ok), for names that ever fail
        self.applied: dict = {}   # what the last applied page says of names that changed since
        self.blocking: set = set()

    def change(self, name, listed, info, ok) -> None:
        """Take over one change of a page's listing; changes of a page come before its run."""
        self.applied.setdefault(name, self.current.get(name))
        if listed:
            self.current[name] = (info, ok)
        else:
            self.current.pop(name, None)
        before = self.applied[name]
        if listed and not ok and (before is None or before[0] != info):
            self.blocking.add(name)
        else:
            self.blocking.discard(name)

    def run(self, page_no, size) -> tuple[str, int]:
        """The outcome of the run on a page, and the number of the page it was compared with."""
        base = self.last_no
        if page_no > 0 and not size and self.last_size:
            return REFUSED, base
        if page_no > 0 and self.blocking:
            return FAILED, base
        self.last_no, self.last_size = page_no, size
        self.applied.clear()
        self.blocking.clear()
        return APPLIED, base


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by directory and page, the changes of a page before its run (a row without a name)."""
    at, directory = None, None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["dir_url"] != at:
                at, directory = row["dir_url"], _Directory()
            if not row["is_run"]:
                directory.change(row["name"], row["listed"], row["info"], row["ok"])
                continue
            outcome, base = directory.run(row["page_no"], row["size"])
            if row["page_no"]:
                out.append({"dir_url": at, "page_no": row["page_no"], "page_id": row["page_id"],
                            "outcome": outcome, "base_no": base})
        yield pa.RecordBatch.from_pylist(out, schema=_RUNS_ARROW)


def replay_runs(numbers: DataFrame, listings: DataFrame) -> DataFrame:
    """dir_url, page_no, page_id, outcome and base_no (the page it was compared with) of every run."""
    sizes = listings.groupBy("dir_url", "page_no").agg(F.count(F.lit(1)).alias("size"))
    stored = numbers.select("dir_url").distinct().select("dir_url", F.lit(0).cast("long").alias("page_no"),
                                                         F.lit(None).cast("long").alias("page_id"))
    runs = (numbers.unionByName(stored).join(sizes, ["dir_url", "page_no"], "left")
            .withColumn("size", F.coalesce("size", F.lit(0))).withColumn("is_run", F.lit(True)))
    rows = _dead_link_changes(listings).withColumn("is_run", F.lit(False)).unionByName(runs, allowMissingColumns=True)
    ensure_python_tasks(numbers.sparkSession)
    return rows.repartition("dir_url").sortWithinPartitions("dir_url", "page_no", "is_run").mapInArrow(_walk, RUNS)


def run_changes(runs: DataFrame, listings: DataFrame) -> DataFrame:
    """dir_url, page_no, name, url, action: what each run adds, changes and deletes, applied or not."""
    new = listings.filter("page_no > 0").select("dir_url", "page_no", "name", "url", "info", F.lit(True).alias("_new"))
    compared = runs.select("dir_url", F.col("base_no").alias("page_no"), F.col("page_no").alias("_run"))
    old = (join_checked(listings.select("dir_url", "page_no", "name", F.col("info").alias("_info")), compared,
                        ["dir_url", "page_no"])
           .select("dir_url", F.col("_run").alias("page_no"), "name", "_info", F.lit(True).alias("_old")))
    action = (F.when(F.col("_old").isNull(), ADDED).when(F.col("_new").isNull(), DELETED)
              .when(~F.col("info").eqNullSafe(F.col("_info")), CHANGED))
    return (new.join(old, ["dir_url", "page_no", "name"], "full_outer")
            .select("dir_url", "page_no", "name", "url", action.alias("action")).filter("action IS NOT NULL"))


class History:
    """The replayed runs of all directories and what they change, each computed once."""

    def __init__(self, entries: DataFrame, pages: DataFrame, manifests: DataFrame, fetch_ok: DataFrame):
        """``entries`` are the parsed entries of every page; ``fetch_ok`` has (url, ok) of listed URLs."""
        self.numbers = number_pages(pages).checkpoint()
        self.listings = numbered_listings(entries, self.numbers, manifests, fetch_ok).checkpoint()
        self.runs = replay_runs(self.numbers, self.listings).checkpoint()
        self.changes = run_changes(self.runs, self.listings)

    def outcomes(self) -> DataFrame:
        """One row per page: dir_url, page_id, outcome, n_added, n_changed, n_deleted, rewritten."""
        counts = self.changes.groupBy("dir_url", "page_no").agg(
            *(F.count_if(F.col("action") == a).alias(f"n_{a}") for a in (ADDED, CHANGED, DELETED)))
        n = [F.coalesce(f"n_{a}", F.lit(0)).alias(f"n_{a}") for a in (ADDED, CHANGED, DELETED)]
        # Only pages with changes have counts.
        rewritten = (F.col("outcome") == APPLIED) & F.col(f"n_{ADDED}").isNotNull()
        return (self.runs.join(counts, ["dir_url", "page_no"], "left")
                .select("dir_url", "page_id", "outcome", *n, rewritten.alias("rewritten")))

    def bytes_written(self, sizes: DataFrame) -> DataFrame:
        """One row per directory: dir_url, n_writes, bytes_written, bytes_kept.

        Every applied run writes the files that it adds or changes, with the size that ``sizes``
        (url, n_bytes) gives for their url, and removes those it deletes.  ``bytes_kept`` counts the files
        written by any run that are still there after the last one, each as last written.
        """
        applied = self.runs.filter(F.col("outcome") == APPLIED)
        written = (self.changes.filter(F.col("action") != DELETED).filter(is_storable_name("name"))
                   .join(applied.select("dir_url", "page_no"), ["dir_url", "page_no"], "left_semi")
                   .join(sizes, "url", "left").withColumn("n_bytes", F.coalesce("n_bytes", F.lit(0))))
        files = written.groupBy("dir_url", "name").agg(
            F.count(F.lit(1)).alias("n"), F.sum("n_bytes").alias("all"), F.max_by("n_bytes", "page_no").alias("last"))
        newest = applied.groupBy("dir_url").agg(F.max("page_no").alias("page_no"))
        kept = (join_checked(self.listings, newest, ["dir_url", "page_no"], "left_semi")
                .select("dir_url", "name", F.lit(True).alias("kept")))
        sums = files.join(kept, ["dir_url", "name"], "left").groupBy("dir_url").agg(
            F.sum("n").alias("n_writes"), F.sum("all").alias("bytes_written"),
            F.sum(F.when(F.col("kept"), F.col("last"))).alias("bytes_kept"))
        return (self.numbers.select("dir_url").distinct().join(sums, "dir_url", "left")
                .select("dir_url", *(F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                     for c in ("n_writes", "bytes_written", "bytes_kept"))))
