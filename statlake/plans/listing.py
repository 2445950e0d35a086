"""Jobs over directory listings and stored manifests: parsing, planning, auditing.

Each function takes ``(spark, tables_dir)``.  The sync plan compares each
directory's newest fetched page with its newest stored manifest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.functions.text import unsafe_name_reason
from statlake.operators import sync as ops
from statlake.operators.replay import History
from statlake.sources import listing as src
from statlake.sources.tables import LISTING_PAGES, MANIFESTS, REMOTE_FILES, read_table
from statlake.sources.web import TableWeb


class SyncInputs:
    """The listing, manifest, directories and plan of one sync, built once."""

    def __init__(self, pages: DataFrame, manifests: DataFrame):
        self.pages = pages
        self.directories = ops.current_directories(pages)
        self.listing = src.latest_listing(pages)
        self.manifest = src.newest_manifest(manifests)
        self.plan = ops.plan(self.listing, self.manifest, self.directories)

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "SyncInputs":
        return cls(read_table(spark, tables_dir, LISTING_PAGES),
                   read_table(spark, tables_dir, MANIFESTS))


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LISTING_PAGES)


def parse_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File entries of every fetched page."""
    return src.parse_listing(_pages(spark, tables_dir))


def latest_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of every directory's newest page."""
    return src.latest_listing(_pages(spark, tables_dir))


def resolve_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link with an href, resolved to an absolute URL."""
    return src.resolve_urls(_pages(spark, tables_dir))


def listing_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, counts of odd link shapes."""
    return src.listing_anomalies(_pages(spark, tables_dir))


def read_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each directory's newest manifest version."""
    return src.newest_manifest(read_table(spark, tables_dir, MANIFESTS))


def sync_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action for every file of every directory with a current page."""
    return SyncInputs.from_tables(spark, tables_dir).plan


def files_to_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored files no longer listed."""
    return ops.files_to_delete(SyncInputs.from_tables(spark, tables_dir).plan)


def files_to_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and changed files."""
    return ops.files_to_fetch(SyncInputs.from_tables(spark, tables_dir).plan)


def any_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each directory's sync deletes or fetches anything."""
    inputs = SyncInputs.from_tables(spark, tables_dir)
    return ops.any_changed(inputs.plan, inputs.directories)


def lookup_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download URL of every file to fetch, from the current listing."""
    return (ops.files_to_fetch(SyncInputs.from_tables(spark, tables_dir).plan)
            .select("dir_url", "name", "url"))


def object_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object key of every currently listed file."""
    return ops.listing_keys(src.latest_listing(_pages(spark, tables_dir)))


def unsafe_object_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed names that escape their folder or that readers skip."""
    listing = src.latest_listing(_pages(spark, tables_dir))
    return (listing.select("dir_url", "name", unsafe_name_reason("name").alias("reason"))
            .filter(F.col("reason").isNotNull()))


def empty_listing_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directories whose listing is empty while their manifest is not."""
    inputs = SyncInputs.from_tables(spark, tables_dir)
    return ops.empty_listing_guard(inputs.plan, inputs.directories)


def file_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each version of each file that a directory listed, and from when to when."""
    return src.file_versions(_pages(spark, tables_dir))


def directory_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes listed per directory, from the newest page's info texts."""
    inputs = SyncInputs.from_tables(spark, tables_dir)
    return ops.directory_sizes(inputs.listing, inputs.directories)


def _web(spark: SparkSession, tables_dir: str) -> TableWeb:
    return TableWeb(read_table(spark, tables_dir, REMOTE_FILES))


def fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Needed fetches that are missing or not status 200."""
    wanted = ops.files_to_fetch(SyncInputs.from_tables(spark, tables_dir).plan)
    statuses = _web(spark, tables_dir).statuses(wanted)
    return (statuses.filter(F.col("status").isNull() | (F.col("status") != 200))
            .select("dir_url", "name", "url", "status"))


def fetch_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each needed URL returned: status, length and MD5 of the bytes."""
    wanted = ops.files_to_fetch(SyncInputs.from_tables(spark, tables_dir).plan)
    fetched = _web(spark, tables_dir).fetch(wanted)
    ok = F.col("status") == 200
    return fetched.select("dir_url", "name", "url", "status",
                          F.when(ok, F.octet_length("content").cast("bigint")).alias("n_bytes"),
                          F.when(ok, F.md5("content")).alias("md5"))


def listing_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, what changed against the previous page of its directory."""
    pages = _pages(spark, tables_dir)
    entries = ops.parsed_entries(pages)
    return ops.listing_change_history(entries, pages, read_table(spark, tables_dir, MANIFESTS))


def _history(spark: SparkSession, tables_dir: str) -> History:
    pages = _pages(spark, tables_dir)
    fetch_ok = read_table(spark, tables_dir, REMOTE_FILES).select("url", (F.col("status") == 200).alias("ok"))
    return History(ops.parsed_entries(pages), pages, read_table(spark, tables_dir, MANIFESTS), fetch_ok)


def replay_sync_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every directory's daily syncs replayed over its pages."""
    return _history(spark, tables_dir).outcomes()


def sync_replay_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes that the replayed syncs of each directory write, and the bytes still there at the end."""
    sizes = read_table(spark, tables_dir, REMOTE_FILES).select("url", F.octet_length("content").cast("long").alias("n_bytes"))
    return _history(spark, tables_dir).bytes_written(sizes)


READ_MANIFEST_SQL = """
SELECT DISTINCT dir_url, timezone('UTC', saved_at) AS saved_at, name, url, info FROM manifests m
WHERE saved_at = (SELECT max(saved_at) FROM manifests x WHERE x.dir_url = m.dir_url)
"""
