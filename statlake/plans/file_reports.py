"""Reports on every series file of the mirror, each file on its own.

The three reports of all files are computed together, with the file as one more key, and their pages are
written in one pass.  Nothing is published before all pages are staged.  A file that cannot be
read is set aside and keeps the pages it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.functions.text import is_storable_name, object_key, url_folder
from statlake.operators.series import best_of_sums, exact_sums
from statlake.operators.series_files import load_series_files
from statlake.plans.reports import REPORT_1, REPORT_2, REPORT_3
from statlake.session import fresh_dir
from statlake.sinks.page_sets import page_header, page_rows, publish_pages, stage_pages
from statlake.sources.listing import latest_listing
from statlake.sources.population import nation_snapshot, range_summary, records
from statlake.sources.tables import LISTING_PAGES, POPULATION_DOCS, REMOTE_FILES, read_table
from statlake.sources.web import TableWeb

FILE = ["dir_url", "name"]
# The data file of a directory that holds its current series.
CURRENT_SERIES = ".values.recent"


def best_years_of_files(lines: DataFrame) -> DataFrame:
    """dir_url, name, series_id, year, value: the best years of every series within its own file."""
    exact = F.when(F.col("value").isNull() | F.col("value_exact").isNotNull(), F.col("value_exact")).otherwise(
        F.raise_error(F.concat(F.lit("a value is too large for exact sums: "), F.col("value").cast("string"))))
    sums = exact_sums(lines.select(*FILE, "series_id", "year", exact.alias("value")), by=FILE)
    return best_of_sums(sums.drop("n_lines"), by=FILE)


def publish_file_reports(lines: DataFrame, files: DataFrame, snapshot: DataFrame, target_dir: str,
                         series_id: str = "PRS30006032", period: str = "Q01", start: int = 2013,
                         end: int = 2018) -> tuple[DataFrame, DataFrame]:
    """Compute the three reports of every file and publish their pages in a folder of the file's own.

    ``lines`` are loaded series lines and ``files`` (dir_url, name) the files they come from, one without
    lines included; ``snapshot`` is one row (doc_id, data).  The pages lie below ``target_dir``, in the
    folder that the file's object key names.  Returns the rows of all best-year reports, and the published
    pages (page, n_rows).
    """
    spark = lines.sparkSession
    summary = snapshot.select(range_summary(F.col("data"), start, end).alias("s")).select("s.*").checkpoint()
    values = summary.first()
    lookup = F.broadcast(records(snapshot, ["doc_id"]).select(F.col("ID_Year").alias("year"), "Population"))
    staging = fresh_dir(spark, "file-reports")
    best_years_of_files(lines).write.parquet(f"{staging}/best-years")
    best = spark.read.parquet(f"{staging}/best-years")
    chosen = (lines.filter((F.col("series_id") == series_id) & (F.col("period") == period))
              .join(lookup, "year", "left"))
    ranges = files.select(*FILE, *(F.lit(values[f.name]).cast(f.dataType).alias(f.name) for f in summary.schema))

    def page(report: str) -> Column:
        return F.concat(object_key(url_folder("dir_url"), F.col("name")), F.lit(f"/{report}"))

    columns = {REPORT_1: summary.columns, REPORT_2: ["series_id", "year", "value"],
               REPORT_3: ["series_id", "year", "period", "value", "Population"]}
    rows = (page_rows(ranges, page(REPORT_1), columns[REPORT_1])
            .unionByName(page_rows(best, page(REPORT_2), columns[REPORT_2], "series_id", "year"))
            .unionByName(page_rows(chosen, page(REPORT_3), columns[REPORT_3], None, "year", "value")))
    headers = F.array(*(F.struct(page(r).alias("page"), F.lit(page_header(c)).alias("header")) for r, c in columns.items()))
    staged = stage_pages(files.select(F.explode(headers).alias("p")).select("p.*"), rows, f"{staging}/html")
    publish_pages(staged, f"{staging}/html", target_dir)
    return best, staged.select("page", "n_rows")


def store_listed_files(spark: SparkSession, tables_dir: str, wanted: Column, store_root: str) -> DataFrame:
    """Store the currently listed files that ``wanted`` chooses by name; dir_url, name and key of each one stored."""
    listed = latest_listing(read_table(spark, tables_dir, LISTING_PAGES)).filter(wanted & is_storable_name("name"))
    urls = listed.select(*FILE, "url", object_key(url_folder("dir_url"), F.col("name")).alias("staged_key"))
    stored = TableWeb(read_table(spark, tables_dir, REMOTE_FILES)).store(urls, store_root)
    return stored.filter("status = 200").select(*FILE, F.col("staged_key").alias("key"))


def load_mirrored_series(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The lines of every series file that a first sync mirrors; unreadable files are listed apart."""
    store = fresh_dir(spark, "mirror")
    files = store_listed_files(spark, tables_dir, F.col("name").contains(".values."), store)
    return load_series_files(files, store, out_dir or fresh_dir(spark, "mirrored-series"))[0].drop("value_exact")


def reports_from_mirror(spark: SparkSession, tables_dir: str, pages_dir: str | None = None) -> DataFrame:
    """Publish the reports of every directory's current series file, as the mirror stores it.

    Returns the rows of all best-year reports.  Population comes from the newest nation snapshot; if that has no
    data, the job fails before it publishes anything.
    """
    snapshot = nation_snapshot(read_table(spark, tables_dir, POPULATION_DOCS)).checkpoint()
    store = fresh_dir(spark, "mirror")
    files = store_listed_files(spark, tables_dir, F.col("name").endswith(CURRENT_SERIES), store)
    lines, judged = load_series_files(files, store, fresh_dir(spark, "mirrored-series"))
    return publish_file_reports(lines, judged.filter("problem IS NULL").select(*FILE), snapshot,
                                pages_dir or fresh_dir(spark, "reports"))[0]
