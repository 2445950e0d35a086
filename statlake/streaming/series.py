"""Streaming yearly sums and the best-year report as series lines arrive.

The running sums are Structured Streaming state (checkpointed with the query),
emitted in ``update`` mode: each batch carries the new totals of the groups it
touched.  Totals, not deltas, are published, so a replayed batch rewrites the
same values and nothing is counted twice after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from statlake.operators import series as series_ops
from statlake.sources.series import keyed_lines
from statlake.streaming.tables import append_batch, maybe_compact, read_current

SUM_SCHEMA = ("series_id string, year bigint, value double, n_lines bigint, "
              "exact decimal(38,6)")
KEYS = ["series_id", "year"]
# Versions of the running sums that executors hold in memory.
VERSIONS_HELD = "spark.sql.streaming.maxBatchesToRetainInMemory"


def running_yearly_sums(lines: DataFrame) -> DataFrame:
    """Streaming yearly sums of raw series lines (exact decimals, all-null groups 0).

    Each row carries the sum as a double (``value``) and as the exact decimal
    (``exact``) that the best-year comparison uses.
    """
    sums = series_ops.exact_sums(keyed_lines(lines))
    return sums.select("series_id", "year", F.col("value").cast("double").alias("value"),
                       "n_lines", F.col("value").cast("decimal(38,6)").alias("exact"))


def current_yearly_sums(spark: SparkSession, table_dir: str) -> DataFrame:
    """The published yearly sums: the latest total of every (series_id, year)."""
    current = read_current(spark, table_dir, KEYS, SUM_SCHEMA)
    if current is None:
        return spark.createDataFrame([], SUM_SCHEMA)
    return current.select("series_id", "year", "value", "n_lines", "exact")


def best_year_of_sums(sums: DataFrame) -> DataFrame:
    """The best-year report over published yearly sums (compared exactly)."""
    return series_ops.best_of_sums(sums.select("series_id", "year", F.col("exact").alias("value")))


def start_yearly_sums(lines: DataFrame, table_dir: str, checkpoint_dir: str,
                      pages_dir: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the yearly sums of a stream of series lines up to date in ``table_dir``.

    With ``pages_dir``, the best-year report is republished there as
    ``report_2.html`` after every batch.  Executors hold one version of the sums in memory instead
    of two; the one before is read from the checkpoint when a batch has to be repeated.
    """
    def publish(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        append_batch(updates, table_dir, batch_id)
        maybe_compact(spark, table_dir, KEYS, SUM_SCHEMA, batch_id)
        if pages_dir is not None:
            from statlake.session import fresh_dir
            from statlake.sinks.pages import publish as publish_page
            from statlake.sinks.pages import stage_html_page

            report = best_year_of_sums(current_yearly_sums(spark, table_dir))
            staged = stage_html_page(report, ["series_id", "year"],
                                     fresh_dir(spark, "report-staging"))
            publish_page(staged, pages_dir, "report_2.html")

    writer = (running_yearly_sums(lines).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(publish))
    if available_now:
        writer = writer.trigger(availableNow=True)
    conf = lines.sparkSession.conf
    held = conf.get(VERSIONS_HELD)
    conf.set(VERSIONS_HELD, "1")  # a query keeps the settings it starts with
    try:
        return writer.start()
    finally:
        conf.set(VERSIONS_HELD, held)


def stream_yearly_sum(spark: SparkSession, lines: DataFrame, table_dir: str,
                      checkpoint_dir: str) -> DataFrame:
    """Run the stream over everything available, then return the published sums."""
    start_yearly_sums(lines, table_dir, checkpoint_dir).awaitTermination()
    return current_yearly_sums(spark, table_dir).drop("exact")


def stream_best_year(spark: SparkSession, lines: DataFrame, table_dir: str,
                     checkpoint_dir: str, pages_dir: str) -> DataFrame:
    """Run the best-year stream over everything available, then return the report."""
    start_yearly_sums(lines, table_dir, checkpoint_dir, pages_dir=pages_dir).awaitTermination()
    return best_year_of_sums(current_yearly_sums(spark, table_dir))

