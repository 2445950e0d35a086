"""The mirror sync job: make each directory's mirror match its current listing.

Order of work, which keeps a failed run safe to repeat:

1. plan every directory (newest page against newest manifest) and keep the
   plan in a reliable checkpoint, so later steps do not re-fetch or re-parse;
2. fetch every needed file once, staging the bytes under a hidden staging
   folder of the store (a retried task rewrites its staged object whole);
3. decide each directory's outcome: refused (empty listing over a non-empty
   manifest, unless allowed), failed (a needed fetch did not return 200) or
   applied;
4. for applied directories, delete the objects of removed names and move the
   staged objects over their keys; names that would leave their folder are
   never stored or deleted;
5. store the API snapshots (after the files, so that a refresh triggered by a
   snapshot sees them);
6. last, write a new manifest version holding the whole current listing of
   every applied directory that changed.  Refused and failed directories keep
   their manifest, so the next run plans their work again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.functions.text import is_storable_name, object_key, query_string_url, url_folder
from statlake.operators import population as population_ops
from statlake.operators import sync as ops
from statlake.plans.listing import SyncInputs
from statlake.session import fresh_dir
from statlake.sinks.objects import (
    delete_objects, move_objects, new_staging_folder, read_objects, remove_staging_folder, write_objects,
)
from statlake.sources.listing import fetch_pages, save_manifest
from statlake.sources.tables import (
    LISTING_PAGES, MANIFESTS, POPULATION_DOCS, REMOTE_FILES, REMOTE_PAGES, read_table,
)
from statlake.sources.web import TableWeb

SNAPSHOT_FOLDER = "snapshots"
HISTORY_FOLDER = "history"


@dataclass
class SyncResult:
    """What one sync run did."""

    plan: DataFrame          # dir_url, name, action, url, info
    outcomes: DataFrame      # per directory: counts and outcome
    staged: DataFrame        # per fetched file: status, n_bytes, md5, staged_key
    published: DataFrame     # dir_url, name, key, n_bytes, md5 of objects written
    deleted: DataFrame       # dir_url, name, key of objects removed
    manifest_version: str | None

    def file_outcomes(self) -> DataFrame:
        """One row per plan row: dir_url, name, action, outcome."""
        return (self.plan.join(self.outcomes.select("dir_url", "outcome"), "dir_url")
                .select("dir_url", "name", "action", "outcome"))

    def summary(self) -> DataFrame:
        """Per directory: outcome, action counts and bytes written."""
        written = (self.published.groupBy("dir_url")
                   .agg(F.sum("n_bytes").alias("bytes_written")))
        return (self.outcomes.join(written, "dir_url", "left")
                .select("dir_url", "outcome", "n_added", "n_changed", "n_deleted", "n_unchanged",
                        F.coalesce("bytes_written", F.lit(0)).cast("bigint")
                        .alias("bytes_written")))


def _keyed(rows: DataFrame) -> DataFrame:
    return rows.withColumn("key", object_key(url_folder(F.col("dir_url")), F.col("name")))


def store_snapshots(docs: DataFrame, store_root: str) -> DataFrame:
    """Overwrite each endpoint's fixed snapshot object with its latest body.

    Every fetch is also kept under a unique name in ``snapshots/history/`` as
    a one-line JSON record (endpoint, doc_id, fetched_at, body), so a stream
    watching that folder (see :func:`statlake.streaming.population.snapshot_history_stream`)
    sees each new snapshot as a new file; files of earlier runs are left alone.  Returns endpoint, doc_id, body of the
    fixed snapshots.
    """
    folder = F.concat(F.lit(f"{SNAPSHOT_FOLDER}/"), _endpoint_folder(F.col("endpoint")))
    record = F.to_json(F.struct("endpoint", "doc_id", "fetched_at", "body"))
    history = docs.select(
        F.concat(F.lit(f"{SNAPSHOT_FOLDER}/{HISTORY_FOLDER}/"), _endpoint_folder(F.col("endpoint")),
                 F.lit("-"), F.col("doc_id").cast("string"), F.lit(".json")).alias("key"),
        F.encode(record, "UTF-8").alias("content"))
    write_objects(history, store_root, replace=False)
    latest = population_ops.stored_snapshots(docs)
    write_objects(latest.select(F.concat(folder, F.lit("/data.json")).alias("key"),
                                F.encode("body", "UTF-8").alias("content")), store_root)
    return latest


def snapshot_endpoints(requests: DataFrame, web, store_root: str) -> DataFrame:
    """Fetch API snapshots and store them: one request per row of ``requests``.

    ``requests`` has ``base`` (URL without query) and ``params`` (a map of query
    parameters).  Each request URL is built with percent-encoded parameters,
    fetched once through ``web``, and its body stored like a landed snapshot
    (fixed key per endpoint, plus a unique key per fetch).  A response other
    than 200 fails the job before anything is stored.  Returns endpoint,
    doc_id (a fetch id), fetched_at and body of the stored snapshots.
    """
    url = query_string_url(F.col("base"), F.coalesce(F.map_entries("params"), F.array()))
    wanted = requests.select(url.alias("url")).distinct()
    fetched = web.fetch(wanted)
    ok = F.col("status") == 200
    checked = fetched.select(
        F.col("url").alias("endpoint"),
        F.when(ok, F.col("content")).otherwise(F.raise_error(
            F.concat(F.lit("snapshot fetch failed: "), F.col("url")))).alias("content"))
    bodies = (checked.select("endpoint", F.decode("content", "UTF-8").alias("body"),
                             F.current_timestamp().alias("fetched_at"))
              .withColumn("doc_id", F.xxhash64("endpoint", "fetched_at", "body"))
              .checkpoint(eager=True))
    store_snapshots(bodies, store_root)
    return bodies.select("endpoint", "doc_id", "fetched_at", "body")


def _endpoint_folder(endpoint):
    """A single, readable path segment naming an endpoint.

    Runs of characters other than letters and digits become ``_``; a digest
    suffix keeps two endpoints from sharing a folder.
    """
    readable = F.regexp_replace(endpoint, "[^A-Za-z0-9]+", "_")
    return F.concat(readable, F.lit("-"), F.substring(F.sha2(endpoint, 256), 1, 12))


def sync_mirror(spark: SparkSession, pages: DataFrame, manifests: DataFrame, web,
                store_root: str, manifest_root: str, snapshots: DataFrame | None = None,
                allow_empty: bool = False) -> SyncResult:
    """Run one sync of every directory; see the module documentation for the order."""
    inputs = SyncInputs(pages, manifests)
    plan = inputs.plan.checkpoint(eager=True)
    directories = inputs.directories.select("dir_url").checkpoint(eager=True)

    staging = new_staging_folder()
    wanted = ops.files_to_fetch(plan)
    staged_key = F.concat(F.lit(f"{staging}/"),
                          F.sha2(F.concat_ws("\u0000", "dir_url", "name"), 256))
    staged = web.store(wanted.select("dir_url", "name", "url", staged_key.alias("staged_key")), store_root)

    outcomes = ops.outcomes(plan, directories, staged.select("dir_url", "name", "status"),
                            allow_empty).checkpoint(eager=True)
    applied = outcomes.filter(F.col("outcome") == ops.APPLIED).select("dir_url")

    removed = _keyed(ops.files_to_delete(plan).join(applied, "dir_url", "left_semi"))
    deleted = delete_objects(removed.filter(is_storable_name("name")), store_root)

    to_publish = (_keyed(staged.filter(F.col("status") == 200)
                         .join(applied, "dir_url", "left_semi"))
                  .filter(is_storable_name("name")))
    move_objects(to_publish.select(F.col("staged_key").alias("source_key"), "key", "md5"), store_root)
    published = to_publish.select("dir_url", "name", "key", "n_bytes", "md5")

    leftovers = staged.filter(F.col("status") == 200).join(
        to_publish.select("staged_key"), "staged_key", "left_anti")
    delete_objects(leftovers.select(F.col("staged_key").alias("key")), store_root)
    remove_staging_folder(store_root, staging)

    if snapshots is not None:
        store_snapshots(snapshots, store_root)

    changed = outcomes.filter((F.col("outcome") == ops.APPLIED)
                              & ((F.col("n_added") + F.col("n_changed") + F.col("n_deleted")) > 0))
    saved_at = dt.datetime.now(dt.timezone.utc)
    listed = plan.filter(F.col("action") != ops.DELETED)
    new_rows = (listed.join(changed.select("dir_url"), "dir_url", "left_semi")
                .select("dir_url", F.lit(saved_at).alias("saved_at"),
                        "name", "url", "info"))
    # A directory that became empty has one row without a name, which makes this its newest version.
    emptied = changed.join(listed, "dir_url", "left_anti").select("dir_url")
    new_rows = new_rows.unionByName(emptied.withColumn(
        "saved_at", F.lit(saved_at)), allowMissingColumns=True)
    version = None
    if changed.limit(1).count() > 0:
        version = save_manifest(new_rows, manifest_root)
    return SyncResult(plan, outcomes, staged, published, deleted, version)


def _run(spark: SparkSession, tables_dir: str) -> SyncResult:
    pages = read_table(spark, tables_dir, LISTING_PAGES)
    manifests = read_table(spark, tables_dir, MANIFESTS)
    web = TableWeb(read_table(spark, tables_dir, REMOTE_FILES))
    store = fresh_dir(spark, "mirror")
    manifest_root = fresh_dir(spark, "manifests")
    return sync_mirror(spark, pages, manifests, web, store, manifest_root,
                       snapshots=read_table(spark, tables_dir, POPULATION_DOCS))


def sync_mirror_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync every directory into a fresh store; one row per plan row with its outcome."""
    return _run(spark, tables_dir).file_outcomes()


def sync_summary_by_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per directory: outcome, action counts and bytes written by one sync."""
    return _run(spark, tables_dir).summary()


def sync_directories(spark: SparkSession, directories: DataFrame, manifests: DataFrame, page_web, file_web,
                     store_root: str, manifest_root: str) -> DataFrame:
    """Sync from directory URLs (column ``url``) alone: fetch their pages, then what changed.

    One row per directory, as in :meth:`SyncResult.summary`.  A directory without a page is
    ``unreachable``, keeps its objects and manifest, and holds up no other one.
    """
    pages = fetch_pages(directories, page_web)
    done = sync_mirror(spark, pages, manifests, file_web, store_root, manifest_root).summary()
    counts = [c for c in done.columns if c not in ("dir_url", "outcome")]
    return (directories.select(F.col("url").alias("dir_url")).join(done, "dir_url", "left")
            .select("dir_url", F.coalesce("outcome", F.lit("unreachable")).alias("outcome"),
                    *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts)))


def sync_from_web(spark: SparkSession, tables_dir: str, time_limit_ms: int = 20_000) -> DataFrame:
    """Sync every directory whose page answers within the time limit into a fresh store."""
    responses = read_table(spark, tables_dir, REMOTE_PAGES)
    in_time = F.when(F.col("delay_ms") <= time_limit_ms, F.col("status"))
    pages = responses.select("url", in_time.alias("status"), F.encode("html", "UTF-8").alias("content"))
    return sync_directories(spark, responses, read_table(spark, tables_dir, MANIFESTS), TableWeb(pages),
                            TableWeb(read_table(spark, tables_dir, REMOTE_FILES)),
                            fresh_dir(spark, "mirror"), fresh_dir(spark, "manifests"))


def write_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the manifest versions one sync writes (read back from the store)."""
    result = _run(spark, tables_dir)
    if result.manifest_version is None:
        return result.plan.sparkSession.createDataFrame(
            [], "dir_url string, name string, url string, info string")
    return (spark.read.parquet(result.manifest_version).filter("name IS NOT NULL")
            .select("dir_url", "name", "url", "info"))


def write_objects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the bytes of every new or changed file served with 200; read the store back."""
    inputs = SyncInputs.from_tables(spark, tables_dir)
    web = TableWeb(read_table(spark, tables_dir, REMOTE_FILES))
    fetched = web.fetch(ops.files_to_fetch(inputs.plan))
    objects = (_keyed(fetched.filter(F.col("status") == 200))
               .filter(is_storable_name("name"))
               .select("key", "content"))
    store = fresh_dir(spark, "mirror")
    written = write_objects(objects, store)
    return read_objects(written.select("key"), store)


def delete_objects_job(spark: SparkSession, tables_dir: str,
                       store_root: str | None = None) -> DataFrame:
    """Remove the objects of files that left their listing; one row per key now absent.

    Names that would leave their folder are never stored, so they are reported
    absent without touching the store.
    """
    inputs = SyncInputs.from_tables(spark, tables_dir)
    keys = (_keyed(ops.files_to_delete(inputs.plan)).select("dir_url", "name", "key")
            .checkpoint(eager=True))
    store = store_root or fresh_dir(spark, "mirror")
    removed = delete_objects(keys.filter(is_storable_name("name")), store)
    return removed.unionByName(keys.filter(~is_storable_name("name")))

