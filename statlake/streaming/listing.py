"""Planning directory pages as they land, with per-directory state.

Each landed page is parsed on the executors into one row carrying its entries.
``applyInPandasWithState`` keyed by directory keeps the directory's current
listing and the fetch time of the last planned page in checkpointed state, so
a late page older than one already planned is reported 'stale' and changes
nothing, and a restart never plans a page twice.  State holds one listing per
directory, bounded by the size of one directory.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from statlake.functions.links import listing_entries
from statlake.session import ensure_python_tasks
from statlake.sources.listing import newest_manifest, parse_pages
from statlake.sources.tables import spread

ENTRY_LIST = T.ArrayType(T.StructType([T.StructField("name", T.StringType()),
                                       T.StructField("info", T.StringType())]))
PAGE_SCHEMA = T.StructType([
    T.StructField("dir_url", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("entries", ENTRY_LIST),
])
_PAGE_ARROW = pa.schema([
    ("dir_url", pa.string()), ("page_id", pa.int64()), ("fetched_at", pa.timestamp("us", "UTC")),
    ("entries", pa.list_(pa.struct([("name", pa.string()), ("info", pa.string())]))),
])
PLAN_SCHEMA = ("dir_url string, page_id bigint, status string, n_added bigint, "
               "n_changed bigint, n_deleted bigint")
STATE_SCHEMA = "fetched_at timestamp, listing string"


def _page_row(page: dict) -> list[tuple]:
    entries = [{"name": name, "info": info}
               for _, name, _, info in listing_entries(page["html"], page["base_url"])]
    return [(page["base_url"], page["page_id"], page["fetched_at"], entries)]


def _pages_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return parse_pages(batches, _page_row, _PAGE_ARROW)


def parsed_pages(pages: DataFrame) -> DataFrame:
    """One row per page: dir_url, page_id, fetched_at and its entries (name, info)."""
    ensure_python_tasks(pages.sparkSession)
    return (spread(pages.select("base_url", "page_id", "fetched_at", "html"))
            .mapInArrow(_pages_to_rows, PAGE_SCHEMA))


def manifest_lists(manifests: DataFrame) -> DataFrame:
    """Each directory's newest manifest as one row: dir_url, stored (name, info) list."""
    return (newest_manifest(manifests)
            .groupBy("dir_url")
            .agg(F.collect_list(F.struct("name", "info")).alias("stored")))


def _plan_pages(key: tuple, frames: Iterator[pd.DataFrame],
                state: GroupState) -> Iterator[pd.DataFrame]:
    (dir_url,) = key
    if state.exists:
        last_fetched, listing_json = state.get
        listing = json.loads(listing_json)
        last_fetched = pd.Timestamp(last_fetched) if last_fetched is not None else None
    else:
        last_fetched, listing = None, None
    rows = pd.concat(list(frames)).sort_values("page_id")
    out = []
    for _, page in rows.iterrows():
        if listing is None:
            stored = page["stored"]
            listing = {e["name"]: e["info"] for e in stored} if stored is not None else {}
        fetched = pd.Timestamp(page["fetched_at"])
        if last_fetched is not None and fetched <= last_fetched:
            out.append((dir_url, page["page_id"], "stale", 0, 0, 0))
            continue
        entries = page["entries"] if page["entries"] is not None else []
        current = {e["name"]: e["info"] for e in entries}
        added = sum(1 for n in current if n not in listing)
        changed = sum(1 for n, i in current.items() if n in listing and listing[n] != i)
        deleted = sum(1 for n in listing if n not in current)
        out.append((dir_url, page["page_id"], "planned", added, changed, deleted))
        if added + changed + deleted > 0:
            listing = current
        last_fetched = fetched
    state.update((last_fetched.to_pydatetime() if last_fetched is not None else None,
                  json.dumps(listing)))
    yield pd.DataFrame(out, columns=["dir_url", "page_id", "status", "n_added",
                                     "n_changed", "n_deleted"])


def start_listing_plans(pages: DataFrame, manifests: DataFrame, output_dir: str,
                        checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Plan every landed page against its directory's state; append plans to ``output_dir``."""
    stored = manifest_lists(manifests)
    rows = parsed_pages(pages).join(stored, "dir_url", "left")
    plans = rows.groupBy("dir_url").applyInPandasWithState(
        _plan_pages, PLAN_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    writer = (plans.writeStream.outputMode("append").format("parquet")
              .option("path", output_dir).option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_listing_plans(spark: SparkSession, pages: DataFrame, manifests: DataFrame,
                         output_dir: str, checkpoint_dir: str) -> DataFrame:
    """Run the planning stream over everything available, then return all page plans."""
    start_listing_plans(pages, manifests, output_dir, checkpoint_dir).awaitTermination()
    return spark.read.schema(PLAN_SCHEMA).parquet(output_dir)

