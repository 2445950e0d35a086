"""Deciding what a mirror sync does, per directory and per file.

The plan is one full outer join of the current listing with the stored
manifest on ``(dir_url, name)``; every derived view (files to delete or fetch,
the changed flag, the empty-listing guard, outcomes) is a projection or a small
aggregation of it.  Names match exactly; ``info`` compares as exact text with
null equal to null; a different URL alone is no change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statlake.functions.text import object_key, url_folder
from statlake.sources.listing import newest_manifest, page_entries

ADDED, CHANGED, DELETED, UNCHANGED = "added", "changed", "deleted", "unchanged"
APPLIED, FAILED, REFUSED = "applied", "failed", "refused"


def current_directories(pages: DataFrame) -> DataFrame:
    """Directories with a fetched page (each has a newest page): dir_url.

    Read from the narrow base_url column alone, without touching page bodies.
    """
    return pages.select(F.col("base_url").alias("dir_url")).distinct()


def plan(listing: DataFrame, manifest: DataFrame, directories: DataFrame) -> DataFrame:
    """One row per file of every directory with a current page: dir_url, name, action, url, info.

    ``listing`` has (dir_url, name, url, info); ``manifest`` (dir_url, name, info).
    Manifest rows of directories without a current page are left out.
    """
    stored = (manifest.join(directories.select("dir_url"), "dir_url", "left_semi")
              .select("dir_url", "name", F.col("info").alias("_stored_info"),
                      F.lit(True).alias("_stored")))
    listed = listing.select("dir_url", "name", "url", "info", F.lit(True).alias("_listed"))
    both = listed.join(stored, ["dir_url", "name"], "full_outer")
    action = (F.when(F.col("_stored").isNull(), F.lit(ADDED))
              .when(F.col("_listed").isNull(), F.lit(DELETED))
              .when(~F.col("info").eqNullSafe(F.col("_stored_info")), F.lit(CHANGED))
              .otherwise(F.lit(UNCHANGED)))
    return both.select("dir_url", "name", action.alias("action"), "url", "info")


def files_to_delete(sync_plan: DataFrame) -> DataFrame:
    return sync_plan.filter(F.col("action") == DELETED).select("dir_url", "name")


def files_to_fetch(sync_plan: DataFrame) -> DataFrame:
    return (sync_plan.filter(F.col("action").isin(ADDED, CHANGED))
            .select("dir_url", "name", "info", "url"))


def any_changed(sync_plan: DataFrame, directories: DataFrame) -> DataFrame:
    """Per directory with a current page: whether anything is deleted or fetched."""
    flags = (sync_plan.groupBy("dir_url")
             .agg(F.max(F.col("action") != UNCHANGED).alias("changed")))
    return (directories.select("dir_url").join(flags, "dir_url", "left")
            .select("dir_url", F.coalesce("changed", F.lit(False)).alias("changed")))


def directory_counts(sync_plan: DataFrame, directories: DataFrame) -> DataFrame:
    """Per directory: plan rows per action, listed and stored file counts."""
    def count_of(action: str):
        return F.count(F.when(F.col("action") == action, True)).alias(f"n_{action}")
    counts = sync_plan.groupBy("dir_url").agg(count_of(ADDED), count_of(CHANGED),
                                              count_of(DELETED), count_of(UNCHANGED))
    filled = directories.select("dir_url").join(counts, "dir_url", "left")
    cols = ["n_added", "n_changed", "n_deleted", "n_unchanged"]
    filled = filled.select("dir_url", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in cols])
    return (filled
            .withColumn("n_listed", F.col("n_added") + F.col("n_changed") + F.col("n_unchanged"))
            .withColumn("n_manifest",
                        F.col("n_deleted") + F.col("n_changed") + F.col("n_unchanged")))


def empty_listing_guard(sync_plan: DataFrame, directories: DataFrame) -> DataFrame:
    """Directories whose listing is empty while their manifest is not."""
    counts = directory_counts(sync_plan, directories)
    return (counts.filter((F.col("n_listed") == 0) & (F.col("n_manifest") > 0))
            .select("dir_url", "n_manifest"))


def outcomes(sync_plan: DataFrame, directories: DataFrame, fetch_status: DataFrame,
             allow_empty: bool = False) -> DataFrame:
    """Per directory: 'refused', 'failed' or 'applied', with its action counts.

    ``fetch_status`` has (dir_url, name, status) for the files to fetch.  A
    directory is refused when its listing is empty and its manifest is not
    (unless ``allow_empty``), failed when a needed fetch is not status 200.
    """
    failures = (fetch_status.groupBy("dir_url")
                .agg(F.max(F.coalesce(F.col("status") != 200, F.lit(True))).alias("_failed")))
    counts = directory_counts(sync_plan, directories).join(failures, "dir_url", "left")
    refused = (F.col("n_listed") == 0) & (F.col("n_manifest") > 0) & F.lit(not allow_empty)
    outcome = (F.when(refused, F.lit(REFUSED))
               .when(F.coalesce(F.col("_failed"), F.lit(False)), F.lit(FAILED))
               .otherwise(F.lit(APPLIED)))
    return counts.withColumn("outcome", outcome).drop("_failed")


def listing_keys(listing: DataFrame) -> DataFrame:
    """Object key of every listed file: dir_url, name, key."""
    return listing.select("dir_url", "name",
                          object_key(url_folder(F.col("dir_url")), F.col("name")).alias("key"))


def directory_sizes(listing: DataFrame, directories: DataFrame) -> DataFrame:
    """Per directory: listed files, files whose info ends in a size, and their bytes.

    The size is the last run of digits of the info text (" 11/3/2024  9:05 PM
    1234567 " gives 1234567); infos without one count as files of unknown size.
    """
    size = F.regexp_extract(F.coalesce(F.col("info"), F.lit("")), r"([0-9]+)\s*$", 1)
    sized = listing.select("dir_url", F.when(size != "", size.cast("bigint")).alias("n_bytes"))
    per_dir = sized.groupBy("dir_url").agg(
        F.count(F.lit(1)).alias("n_files"), F.count("n_bytes").alias("n_sized"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).alias("total_bytes"),
        F.max("n_bytes").alias("max_bytes"))
    return (directories.select("dir_url").join(per_dir, "dir_url", "left")
            .select("dir_url", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                 for c in ["n_files", "n_sized", "total_bytes"]],
                    "max_bytes"))


def listing_change_history(entries: DataFrame, pages: DataFrame,
                           manifests: DataFrame) -> DataFrame:
    """Per page, what changed against the directory's previous page.

    The first page of a directory is compared with its newest manifest.
    ``entries`` are the parsed entries of every page (page_id, name, info).
    """
    order = Window.partitionBy("dir_url").orderBy("fetched_at", "page_id")
    seq = (pages.select(F.col("base_url").alias("dir_url"), "page_id", "fetched_at")
           .withColumn("prev_page_id", F.lag("page_id").over(order)))
    current = entries.select("page_id", "name", "info", F.lit(True).alias("_cur"))
    from_pages = (entries.join(seq.filter(F.col("prev_page_id").isNotNull())
                               .select(F.col("prev_page_id").alias("page_id"),
                                       F.col("page_id").alias("_next")), "page_id")
                  .select(F.col("_next").alias("page_id"), "name", "info"))
    from_manifest = (newest_manifest(manifests)
                     .join(seq.filter(F.col("prev_page_id").isNull()).select("dir_url", "page_id"),
                           "dir_url")
                     .select("page_id", "name", "info"))
    previous = (from_pages.unionByName(from_manifest)
                .select("page_id", "name", F.col("info").alias("_prev_info"),
                        F.lit(True).alias("_prev")))
    both = current.join(previous, ["page_id", "name"], "full_outer")
    counts = both.groupBy("page_id").agg(
        F.count(F.when(F.col("_prev").isNull(), True)).alias("n_added"),
        F.count(F.when(F.col("_cur") & F.col("_prev")
                       & ~F.col("info").eqNullSafe(F.col("_prev_info")), True)).alias("n_changed"),
        F.count(F.when(F.col("_cur").isNull(), True)).alias("n_deleted"),
        F.count(F.when(F.col("_cur"), True)).alias("n_entries"))
    cols = ["n_added", "n_changed", "n_deleted", "n_entries"]
    return (seq.join(counts, "page_id", "left")
            .select("dir_url", "page_id", "fetched_at",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]))


def parsed_entries(pages: DataFrame) -> DataFrame:
    """Parsed entries of every page, saved once in a reliable checkpoint for reuse."""
    return page_entries(pages).select("page_id", "name", "url", "info").checkpoint(eager=True)
