"""Directory listings and stored manifests.

Listing pages are parsed on the executors in Arrow batches by the small
standard-library helper in :mod:`statlake.functions.links`; everything around
it (choosing the newest page, comparing with manifests) is plain DataFrame
work.  A page is one row, so parsing needs no shuffle, and the per-page
dedupe of repeated names happens inside that row's parse.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statlake.functions.links import extract_links, listing_entries
from statlake.operators.joins import join_checked
from statlake.session import ensure_python_tasks
from statlake.sinks.tables import complete_versions, write_version
from statlake.sources.tables import spread

SUMMARY = "summary-"
# Characters of HTML whose links a task reads before it passes them on.
CHARS_PARSED = 1 << 18

LINK_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("link_pos", T.IntegerType()),
    T.StructField("href", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("info", T.StringType()),
])

ENTRY_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("base_url", T.StringType()),
    T.StructField("link_pos", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("info", T.StringType()),
])

_LINK_ARROW = pa.schema([("page_id", pa.int64()), ("link_pos", pa.int32()),
                         ("href", pa.string()), ("url", pa.string()),
                         ("name", pa.string()), ("info", pa.string())])
_ENTRY_ARROW = pa.schema([("page_id", pa.int64()), ("base_url", pa.string()),
                          ("link_pos", pa.int32()),
                          ("name", pa.string()), ("url", pa.string()), ("info", pa.string())])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("dir_url", T.StringType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("info", T.StringType()),
])


def parse_pages(batches: Iterator[pa.RecordBatch], rows_of: Callable[[dict], list[tuple]],
                schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """What ``rows_of`` reads from each page.

    Rows leave after every ``CHARS_PARSED`` characters of HTML, so a task holds the rows of few
    pages, however many pages come in one batch.
    """
    rows, chars = [], 0
    for batch in batches:
        for i in range(batch.num_rows):
            page = batch.slice(i, 1).to_pylist()[0]
            rows += rows_of(page)
            chars += len(page["html"] or "")
            if chars >= CHARS_PARSED:
                yield _record_batch(rows, schema)
                rows, chars = [], 0
    yield _record_batch(rows, schema)


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)


def _links_of_page(page: dict) -> list[tuple]:
    return [(page["page_id"], *link) for link in extract_links(page["html"], page["base_url"])]


def _entries_of_page(page: dict) -> list[tuple]:
    return [(page["page_id"], page["base_url"], *entry)
            for entry in listing_entries(page["html"], page["base_url"])]


def _links_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return parse_pages(batches, _links_of_page, _LINK_ARROW)


def _entries_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return parse_pages(batches, _entries_of_page, _ENTRY_ARROW)


def page_links(pages: DataFrame) -> DataFrame:
    """Every ``a`` element of every page: page_id, link_pos, href, url, name, info."""
    ensure_python_tasks(pages.sparkSession)
    return (spread(pages.select("page_id", "base_url", "html"))
            .mapInArrow(_links_of_batches, LINK_SCHEMA))


def page_entries(pages: DataFrame, spread_scan: bool = True) -> DataFrame:
    """File entries of every page: first link and links without href dropped,
    the later link kept for a repeated name.

    ``spread_scan`` spreads a scan of few splits over all cores before the
    parse; pass False when ``pages`` is not a plain scan.
    """
    selected = pages.select("page_id", "base_url", "html")
    if spread_scan:
        selected = spread(selected)
    ensure_python_tasks(pages.sparkSession)
    return selected.mapInArrow(_entries_of_batches, ENTRY_SCHEMA)


def parse_listing(pages: DataFrame) -> DataFrame:
    """page_id, name, url, info for every file entry of every fetched page."""
    return page_entries(pages).select("page_id", "name", "url", "info")


def resolve_urls(pages: DataFrame) -> DataFrame:
    """Every link with an href, resolved against its page's base URL."""
    return (page_links(pages).filter(F.col("href").isNotNull())
            .select("page_id", "link_pos", "href", "url"))


def listing_anomalies(pages: DataFrame, skip: int = 1) -> DataFrame:
    """Per page: links after the first, links without href, null infos, replaced names.

    One parse, one window (the later link per page and name, among links with
    an href) and one aggregation per page.
    """
    links = (page_links(pages).filter(F.col("link_pos") >= skip)
             .withColumn("_href", F.col("href").isNotNull()))
    later = Window.partitionBy("page_id", "name", "_href").orderBy(F.col("link_pos").desc())
    ranked = links.withColumn("_rank", F.row_number().over(later))
    counts = ranked.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.count(F.when(~F.col("_href"), True)).alias("n_no_href"),
        F.count(F.when(F.col("_href") & F.col("info").isNull(), True)).alias("n_null_info"),
        F.count(F.when(F.col("_href") & (F.col("_rank") > 1), True)).alias("n_repeated"))
    return (pages.select("page_id").join(counts, "page_id", "left")
            .select("page_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                 for c in ["n_links", "n_no_href", "n_null_info",
                                           "n_repeated"]]))


def latest_pages(pages: DataFrame) -> DataFrame:
    """Per directory (base_url), its newest page by (fetched_at, page_id).

    The winners are chosen on the narrow columns alone (one row per directory
    and map task before the shuffle), then the pages are kept with a
    size-checked semi-join on page_id, so page bodies are neither sorted nor
    shuffled to choose them.  Late-landing older pages never win.
    """
    newest = F.max(F.struct("fetched_at", "page_id"))
    winners = (pages.select("base_url", "fetched_at", "page_id")
               .groupBy("base_url").agg(newest.alias("_w"))
               .select(F.col("_w.page_id").alias("page_id")))
    return join_checked(pages.select("base_url", "page_id", "html"), winners,
                        ["page_id"], "left_semi")


def latest_listing(pages: DataFrame) -> DataFrame:
    """Current listing of every directory: dir_url, page_id, name, url, info."""
    entries = page_entries(latest_pages(pages), spread_scan=False)
    return entries.select(F.col("base_url").alias("dir_url"), "page_id", "name", "url", "info")


def file_versions(pages: DataFrame) -> DataFrame:
    """Every version of every listed file: runs of successive pages that list it with one info.

    Pages of a directory follow each other by (fetched_at, page_id).  A page without the
    name, or with another info, ends a version; a changed URL does not.
    """
    by_directory = Window.partitionBy("base_url")
    order = pages.select("page_id", "fetched_at", F.row_number().over(
        by_directory.orderBy("fetched_at", "page_id")).alias("page_no"),
        F.count(F.lit(1)).over(by_directory).alias("last_no"))
    by_name = Window.partitionBy("base_url", "name").orderBy("page_no")
    goes_on = ((F.lag("page_no").over(by_name) == F.col("page_no") - 1)
               & F.lag("info").over(by_name).eqNullSafe(F.col("info")))
    listed = (page_entries(pages).join(order, "page_id")
              .withColumn("starts", F.when(goes_on, 0).otherwise(1))
              .withColumn("version_no", F.sum("starts").over(by_name)))
    newest = F.max_by(F.struct("info", "url"), "page_no").alias("_w")
    return (listed.groupBy("base_url", "name", "version_no")
            .agg(newest, F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
                 F.count(F.lit(1)).alias("n_pages"), F.max(F.col("page_no") == F.col("last_no")).alias("is_current"))
            .select(F.col("base_url").alias("dir_url"), "name", "version_no", "_w.info", "_w.url",
                    "first_seen", "last_seen", "n_pages", "is_current"))


def fetch_pages(directories: DataFrame, web) -> DataFrame:
    """The listing page of every directory URL (column ``url``) that answers with status 200.

    Returns page_id, base_url, fetched_at and html, as landed pages have them, in a
    reliable checkpoint, so that each page is requested once.
    """
    fetched = web.fetch(directories.select("url").distinct()).filter("status = 200")
    return fetched.select(F.xxhash64("url").alias("page_id"), F.col("url").alias("base_url"),
                          F.current_timestamp().alias("fetched_at"),
                          F.decode("content", "UTF-8").alias("html")).checkpoint()


def _newest_rows(manifests: DataFrame) -> DataFrame:
    """The rows of each directory's newest manifest version, those without a name included."""
    rows = manifests.select("dir_url", "saved_at", "name", "url", "info")
    newest = rows.groupBy("dir_url").agg(F.max("saved_at").alias("saved_at"))
    return rows.join(newest, ["dir_url", "saved_at"], "left_semi").dropDuplicates(["dir_url", "name"])


def newest_manifest(manifests: DataFrame) -> DataFrame:
    """Rows of each directory's newest manifest version, one per name.

    The newest version per directory comes from a partial aggregate (one row
    per directory and map task), and rows are kept with a semi-join on
    (dir_url, saved_at), which AQE can split when one directory is very large.
    Copies of a row (same dir_url, saved_at, name) collapse to one.
    """
    # A row without a name records an emptied directory.
    return _newest_rows(manifests).filter(F.col("name").isNotNull())


def read_manifest_store(spark, path: str) -> DataFrame:
    """The manifests saved under ``path``; an empty table when none exist.

    The store is a log: each version holds the directories that one sync changed.  This reads the
    newest summary (see :func:`save_manifest`) and the versions after it, so the files read do not
    grow with the number of syncs.  A missing store is the first run and reads as empty.  Versions
    whose write did not finish are left out; a complete one that cannot be read fails the job.
    """
    summary, later = _open_log(path)
    folders = [f"{path.rstrip('/')}/{name}" for name in [*summary, *later]]
    if not folders:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(*folders)


def _open_log(path: str) -> tuple[list[str], list[str]]:
    """The newest summary of a manifest store, if there is one, and the versions after it."""
    summary = complete_versions(path, SUMMARY)[-1:]
    upto = summary[0].removeprefix(SUMMARY) if summary else ""
    return summary, [name for name in complete_versions(path) if name > upto]


def save_manifest(changed: DataFrame, path: str, summarise_after: int = 20) -> str:
    """Add the new manifests of changed directories to the store at ``path``; return the version's folder.

    When ``summarise_after`` versions have gathered since the last summary, the newest manifest of every
    directory is written as a new one.  A summary is named for the last version it covers; if its write
    fails, readers go on with the one before.
    """
    version = write_version(changed, path)
    later = _open_log(path)[1]
    if len(later) >= summarise_after:
        newest = _newest_rows(read_manifest_store(changed.sparkSession, path))
        newest.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{SUMMARY}{later[-1]}")
    return version
