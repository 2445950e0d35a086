"""Streaming over landed population snapshots.

``start_latest_population`` keeps each endpoint's newest usable snapshot as
streaming aggregation state: ``max_by`` over (fetched_at, doc_id) ignores late
older snapshots, and bodies without a data array never enter it.

``start_refresh`` republishes the three reports once for every usable snapshot of
the nation endpoint that lands, each time on the newest snapshot seen up to it.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from statlake.session import fresh_dir
from statlake.sinks.objects import put_stream
from statlake.sinks.pages import publish
from statlake.sinks.tables import filesystem_of
from statlake.sources.population import NATION_ENDPOINT, range_summary, records, with_data
from statlake.streaming.tables import (
    append_batch, batch_committed, batch_folder, maybe_compact, read_batches, read_current, read_last_batch,
)

DATA_TYPE = ("array<struct<`ID Nation`: string, Nation: string, `ID Year`: bigint, "
             "Year: string, Population: bigint, `Slug Nation`: string>>")
SNAPSHOT_SCHEMA = f"endpoint string, doc_id bigint, fetched_at timestamp, data {DATA_TYPE}"


def newest_usable(docs: DataFrame) -> DataFrame:
    """Per endpoint, the newest usable snapshot so far (works on streams and tables)."""
    usable = with_data(docs.select("endpoint", "doc_id", "fetched_at", "body")).filter("has_data")
    pick = F.max_by(F.struct("doc_id", "fetched_at", "data"), F.struct("fetched_at", "doc_id"))
    return usable.groupBy("endpoint").agg(pick.alias("_w")).select(
        "endpoint", "_w.doc_id", "_w.fetched_at", "_w.data")


def start_latest_population(docs: DataFrame, table_dir: str, checkpoint_dir: str,
                            available_now: bool = True) -> StreamingQuery:
    """Keep each endpoint's current snapshot in ``table_dir`` as snapshots land."""
    def publish(updates: DataFrame, batch_id: int) -> None:
        append_batch(updates, table_dir, batch_id)
        maybe_compact(updates.sparkSession, table_dir, ["endpoint"], SNAPSHOT_SCHEMA, batch_id)

    writer = (newest_usable(docs).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(publish))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_population(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current lookup per endpoint: endpoint, doc_id, pos, Nation, ID_Year, Population."""
    current = read_current(spark, table_dir, ["endpoint"], SNAPSHOT_SCHEMA)
    if current is None:
        return spark.createDataFrame(
            [], "endpoint string, doc_id bigint, pos int, Nation string, ID_Year bigint, "
                "Population bigint")
    return records(current, ["endpoint", "doc_id"]).select(
        "endpoint", "doc_id", "pos", "Nation", "ID_Year", "Population")


def stream_latest_population(spark: SparkSession, docs: DataFrame, table_dir: str,
                             checkpoint_dir: str) -> DataFrame:
    """Run the lookup stream over everything available, then return the current lookup."""
    start_latest_population(docs, table_dir, checkpoint_dir).awaitTermination()
    return current_population(spark, table_dir)


DOC_SCHEMA = "endpoint string, doc_id bigint, fetched_at timestamp, body string"


def snapshot_history_stream(spark: SparkSession, store_root: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Landed snapshots as a stream, read from the history folder the sync writes.

    Each history file is one JSON record (endpoint, doc_id, fetched_at, body);
    a file stream source with a checkpoint picks up each new file once.
    """
    reader = spark.readStream.schema(DOC_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.json(f"{store_root.rstrip('/')}/snapshots/history")


REFRESH_SCHEMA = ("doc_id bigint, snapshot_doc_id bigint, Nation string, "
                  "Average_Population double, Standard_Deviation double")
LOG_SCHEMA = f"{REFRESH_SCHEMA}, position int, fetched_at timestamp, data {DATA_TYPE}"
LOG, PROGRESS = "log", "published.json"


def _candidates(batch: DataFrame, previous: DataFrame | None, endpoint: str) -> DataFrame:
    """The batch's usable snapshots of ``endpoint`` plus the one carried from before.

    Columns: doc_id, fetched_at, data and ``_prior`` (true for the carried one).
    """
    usable = (with_data(batch.filter(F.col("endpoint") == endpoint)
                        .select("endpoint", "doc_id", "fetched_at", "body"))
              .filter("has_data").select("doc_id", "fetched_at", "data"))
    candidates = usable.withColumn("_prior", F.lit(False))
    if previous is not None:
        candidates = candidates.unionByName(
            previous.select("doc_id", "fetched_at", "data").withColumn("_prior", F.lit(True)))
    return candidates


def _arrivals(candidates: DataFrame, endpoint: str, start: int, end: int) -> DataFrame:
    """One log entry per triggering row, numbered in doc_id order, with the snapshot in force and its report_1.

    That snapshot is the newest (fetched_at, doc_id) among the carried one and the batch's usable
    rows up to the entry.  The window holds one batch of one endpoint.
    """
    by_arrival = Window.partitionBy(F.lit(endpoint)).orderBy(F.col("_prior").desc(), "doc_id", "fetched_at")
    in_force = F.max(F.struct("fetched_at", "doc_id", "data")).over(
        by_arrival.rowsBetween(Window.unboundedPreceding, 0))
    return (candidates.select("_prior", "doc_id", in_force.alias("w"), F.row_number().over(by_arrival).alias("position"))
            .filter(~F.col("_prior"))
            .withColumn("s", range_summary(F.col("w.data"), start, end))
            .select("doc_id", F.col("w.doc_id").alias("snapshot_doc_id"), "s.Nation", "s.Average_Population",
                    "s.Standard_Deviation", "position", "w.fetched_at", "w.data"))


def published_upto(table_dir: str) -> tuple[int, int]:
    """Batch and position of the last published entry of the log; (-1, 0) before the first."""
    filesystem, path = filesystem_of(f"{table_dir.rstrip('/')}/{PROGRESS}")
    if filesystem.get_file_info(path).type == pafs.FileType.NotFound:
        return -1, 0
    with filesystem.open_input_stream(path) as stored:
        batch, position = json.loads(stored.read())
    return batch, position


def start_refresh(docs: DataFrame, series: Callable[[], DataFrame], pages_dir: str, table_dir: str,
                  checkpoint_dir: str, endpoint: str = NATION_ENDPOINT, start: int = 2013,
                  end: int = 2018, available_now: bool = True) -> StreamingQuery:
    """Republish the reports for every usable snapshot of ``endpoint`` that lands, one after the other.

    A batch first adds its snapshots to the publication log in ``table_dir``.  Then the pages of all its open
    entries are written in one pass and put in place in doc_id order.  The last published entry is noted
    each time, so a run that was stopped goes on with the entry it was at; only that one may be published twice.

    ``series`` returns the staged series table (see :func:`statlake.plans.reports.stage_series`).
    It is called once per batch, so all reports show the series as they are then.
    A batch without a usable snapshot publishes nothing.
    """
    from statlake.plans.reports import REPORTS, stage_report_sets

    log_dir = f"{table_dir.rstrip('/')}/{LOG}"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not batch_committed(log_dir, batch_id):
            previous = read_last_batch(spark, log_dir, LOG_SCHEMA, before=batch_id)
            if previous is not None:
                previous = (previous.orderBy(F.col("position").desc()).limit(1)
                            .select(F.col("snapshot_doc_id").alias("doc_id"), "fetched_at", "data"))
            arrivals = _arrivals(_candidates(batch, previous, endpoint), endpoint, start, end).checkpoint()
            if arrivals.isEmpty():
                return
            append_batch(arrivals, log_dir, batch_id)
        done_batch, done = published_upto(table_dir)
        log = spark.read.schema(LOG_SCHEMA).parquet(batch_folder(log_dir, batch_id))
        entries = (log.filter(F.col("position") > (done if done_batch == batch_id else 0))
                   .withColumn("shown", F.min("position").over(Window.partitionBy("snapshot_doc_id", "fetched_at"))))
        same = {e.position: e.shown for e in entries.select("position", "shown").orderBy("position").toLocalIterator()}
        if not same:
            return
        staging = fresh_dir(spark, "refresh-pages")
        stage_report_sets(series(), entries.filter("position = shown"), same, staging)
        filesystem, progress = filesystem_of(f"{table_dir.rstrip('/')}/{PROGRESS}")
        for position in same:
            for report in REPORTS:
                publish(f"{staging}/pages/{position}/{report}", pages_dir, report)
            put_stream(filesystem, progress, [json.dumps([batch_id, position]).encode()])

    writer = (docs.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(refresh))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def refresh_results(spark: SparkSession, table_dir: str) -> DataFrame:
    """The log entries published so far: each snapshot that landed, the one in force then, and report_1."""
    log = read_batches(spark, f"{table_dir.rstrip('/')}/{LOG}", LOG_SCHEMA)
    if log is None:
        return spark.createDataFrame([], REFRESH_SCHEMA)
    batch, position = published_upto(table_dir)
    published = (F.col("batch") < batch) | ((F.col("batch") == batch) & (F.col("position") <= position))
    return log.filter(published).drop("batch", "position", "fetched_at", "data")
