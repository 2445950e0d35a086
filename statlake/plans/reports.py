"""The report job: load once, compute the three reports, then publish them.

``report_1.html`` is the population range statistics of the newest nation
snapshot, ``report_2.html`` the best year of every series, ``report_3.html``
one series and period joined to the yearly population.  The cleaned series
table is written (and so validated) before any report runs, and all three
pages are staged before any is published: bad input publishes nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.operators import series as series_ops
from statlake.operators.sequence import number_rows
from statlake.session import fresh_dir
from statlake.sinks.pages import (
    publish, read_csv, read_html_rows, stage_html_page, write_csv,
)
from statlake.sinks.page_sets import page_header, page_rows, row_cells, stage_pages
from statlake.sources.population import (
    NATION_ENDPOINT, nation_snapshot, range_summary, records,
)
from statlake.sources.tables import POPULATION_DOCS, SERIES_ROWS, read_table, spread

REPORT_1, REPORT_2, REPORT_3 = "report_1.html", "report_2.html", "report_3.html"
REPORTS = (REPORT_1, REPORT_2, REPORT_3)


def stage_series(raw: DataFrame, staging_dir: str) -> DataFrame:
    """Validate and write the cleaned lines (double and exact values); return the written table.

    The write evaluates every value, so an unreadable one fails here, before
    any report is computed.  Parsing and encoding are spread over all cores
    when the input scan has few splits.  Rows are sorted by series within each
    task (no shuffle), so Parquet row-group statistics let the one-series
    report skip most of the table.
    """
    (series_ops.clean_lines(spread(raw))
     .sortWithinPartitions("series_id", "year")
     .write.mode("errorifexists").parquet(staging_dir))
    return raw.sparkSession.read.parquet(staging_dir)


def snapshot_reports(series: DataFrame, snapshot: DataFrame, series_id: str = "PRS30006032",
                     period: str = "Q01", start: int = 2013,
                     end: int = 2018) -> dict[str, tuple]:
    """The reports that depend on the snapshot: range statistics and the lookup report.

    ``snapshot`` is a one-row DataFrame (doc_id, data).  Returns
    ``{page name: (report DataFrame, sort columns)}``.
    """
    report_1 = snapshot.select(range_summary(F.col("data"), start, end).alias("s")).select("s.*")
    lookup = F.broadcast(records(snapshot, ["doc_id"])
                         .select(F.col("ID_Year").alias("year"), "Population"))
    report_3 = (series.filter((F.col("series_id") == series_id) & (F.col("period") == period))
                .join(lookup, "year", "left")
                .select("series_id", "year", "period", "value", "Population"))
    return {REPORT_1: (report_1, ["Nation"]), REPORT_3: (report_3, ["year", "value"])}


def reports(series: DataFrame, snapshot: DataFrame, **options) -> dict[str, tuple]:
    """All three reports on a staged series table and a one-row snapshot (doc_id, data)."""
    pages = snapshot_reports(series, snapshot, **options)
    pages[REPORT_2] = (series_ops.best_year_of_exact(series), ["series_id", "year"])
    return dict(sorted(pages.items()))


def publish_reports(spark: SparkSession, series: DataFrame, snapshot: DataFrame,
                    target_dir: str, count_rows: bool = True) -> DataFrame | None:
    """Stage all three pages, then publish them; one row per page with its data rows.

    Without ``count_rows`` nothing is read back and None is returned.  The
    independent pages are computed as concurrent Spark jobs.
    """
    staging = fresh_dir(spark, "report-staging")
    pages = reports(series, snapshot)
    with ThreadPoolExecutor(max_workers=len(pages)) as pool:
        jobs = {name: pool.submit(stage_html_page, df, order, staging)
                for name, (df, order) in pages.items()}
        staged = {name: job.result() for name, job in jobs.items()}
        counts = {}
        if count_rows:
            jobs = {name: pool.submit(lambda p: read_html_rows(spark, p).count(), path)
                    for name, path in staged.items()}
            counts = {name: job.result() for name, job in jobs.items()}
    for name, path in staged.items():
        publish(path, target_dir, name)
    if not count_rows:
        return None
    return spark.createDataFrame([(name, counts[name]) for name in sorted(counts)],
                                 "report string, n_rows bigint")


def stage_report_sets(series: DataFrame, snapshots: DataFrame, same: dict[int, int], folder: str,
                      series_id: str = "PRS30006032", period: str = "Q01") -> None:
    """Write the three pages of many publications in one pass, as ``<folder>/pages/<publication>/<report>``.

    ``snapshots`` has one row for each snapshot: ``shown`` (the first publication that shows it), report_1's
    columns and ``data``.  ``same`` leads from each publication to that first one, whose rows it shares;
    all of them share the best years, as they show the same ``series``.  The lines of the one chosen series
    often lie together in one split; they are spread before they are repeated for each snapshot, and their
    cells are written before that.  The best years are kept, as sorting the pages by ranges reads all rows twice.
    """
    spark = series.sparkSession
    ranges = ["Nation", "Average_Population", "Standard_Deviation"]
    best = series_ops.best_year_of_exact(series).checkpoint()
    lookup = records(snapshots, ["shown"]).select("shown", F.col("ID_Year").alias("year"), "Population")
    shown = F.explode(F.array(*(F.lit(n) for n in sorted(set(same.values())))))
    of_line = ["series_id", "year", "period", "value"]
    chosen = (series.filter((F.col("series_id") == series_id) & (F.col("period") == period))
              .select("year", "value", row_cells(series, of_line).alias("cells"))
              .repartition(spark.sparkContext.defaultParallelism)
              .select("*", shown.alias("shown"))
              .join(lookup, ["shown", "year"], "left"))
    columns = {REPORT_1: ranges, REPORT_2: best.columns, REPORT_3: [*of_line, "Population"]}
    rows = (page_rows(snapshots, F.concat("shown", F.lit(f"/{REPORT_1}")), ranges)
            .unionByName(page_rows(best, F.lit(REPORT_2), best.columns, "series_id", "year"))
            .unionByName(page_rows(chosen, F.concat("shown", F.lit(f"/{REPORT_3}")), ["Population"], None, "year", "value", "cells")))
    pages = [(f"{n}/{report}", page_header(names), report if report == REPORT_2 else f"{first}/{report}")
             for n, first in same.items() for report, names in columns.items()]
    stage_pages(spark.createDataFrame(pages, "page string, header string, rows_of string"), rows, folder)


def run_reports(spark: SparkSession, raw: DataFrame, docs: DataFrame, target_dir: str,
                endpoint: str = NATION_ENDPOINT) -> DataFrame:
    """Validate the series lines and the snapshot, compute the reports, publish them."""
    series = stage_series(raw, fresh_dir(spark, "series-staged"))
    snapshot = nation_snapshot(docs, endpoint).checkpoint(eager=True)
    return publish_reports(spark, series, snapshot, target_dir)


def run_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the report job over a folder of tables into a fresh page folder."""
    return run_reports(spark, read_table(spark, tables_dir, SERIES_ROWS),
                       read_table(spark, tables_dir, POPULATION_DOCS),
                       fresh_dir(spark, "reports"))


def write_report_html(spark: SparkSession, tables_dir: str,
                      target_dir: str | None = None) -> DataFrame:
    """Publish the best-year report as ``report_2.html`` and read its rows back."""
    target = target_dir or fresh_dir(spark, "reports")
    report = series_ops.best_year(read_table(spark, tables_dir, SERIES_ROWS))
    staged = stage_html_page(report, ["series_id", "year"], fresh_dir(spark, "report-staging"))
    page = publish(staged, target, REPORT_2)
    rows = read_html_rows(spark, page)
    numbered = number_rows(rows, ["_line"], "row_no")
    return numbered.select("row_no", F.col("cells")[0].alias("series_id"),
                           F.col("cells")[1].cast("bigint").alias("year"),
                           F.col("cells")[2].cast("double").alias("value"))


def write_report_csv(spark: SparkSession, tables_dir: str,
                     target_dir: str | None = None) -> DataFrame:
    """Export the best-year report as CSV and read it back."""
    target = target_dir or fresh_dir(spark, "report-csv")
    report = series_ops.best_year(read_table(spark, tables_dir, SERIES_ROWS))
    write_csv(report, target)
    return read_csv(spark, target, "series_id string, year bigint, value double")
