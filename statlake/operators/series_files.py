"""Loading many stored tab-separated series files at once, each one whole or not at all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.functions.text import DECIMAL_TYPE, NUMBER_PATTERN, strip_ws
from statlake.operators.joins import join_checked
from statlake.sources.stored_lines import number_lines, stored_headers, stored_lines

FILE_COLUMNS = ["series_id", "year", "period", "value", "footnote_codes"]


def _text(column: str) -> Column:
    """Bytes as text; null if they are not UTF-8."""
    return F.try_validate_utf8(F.col(column).cast("string"))


def check_headers(files: DataFrame) -> DataFrame:
    """``files`` with their column names in the place of ``header``, and what is wrong with them."""
    names = F.transform(F.split(_text("header"), "\t", -1), strip_ws)
    wanted = F.array(*map(F.lit, FILE_COLUMNS))
    problem = (F.when(F.col("header").isNull(), "empty").when(F.col("names").isNull(), "not UTF-8")
               .when(F.size(F.array_except(wanted, "names")) > 0, "a column is missing"))
    return files.withColumn("names", names).withColumn("problem", problem).drop("header")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed cells of the lines of series files (column ``line``, and ``names`` from the header).

    ``line`` and ``names`` are replaced by the file's columns, ``value_exact`` (the value as a decimal rounded to
    six places) and ``problem``: what makes a line unreadable.
    """
    def cell(name: str) -> Column:
        place = F.array_position("names", name).cast("int") - 1
        return F.nullif(F.get("cells", place), F.lit(""))

    kept = [c for c in lines.columns if c not in ("line", "names")]
    rows = lines.withColumn("text", _text("line")).withColumn("cells", F.split("text", "\t", -1))
    rows = rows.select(*kept, "text", (F.size("cells") != F.size("names")).alias("uneven"),
                       *(strip_ws(cell(c)).alias(c) for c in FILE_COLUMNS[:4]), cell("footnote_codes").alias("footnote_codes"))
    problem = (F.when(F.col("text").isNull(), "not UTF-8")
               .when(F.col("uneven"), "a line has another number of cells than the header")
               .when(~F.col("year").rlike("^[+-]?[0-9]{1,18}$"), "unreadable year")
               .when(~F.col("value").rlike(NUMBER_PATTERN), "unreadable value"))
    return rows.select(*kept, "series_id", F.col("year").try_cast("long").alias("year"), "period",
                       F.col("value").try_cast("double").alias("value"),
                       F.col("value").try_cast(DECIMAL_TYPE).alias("value_exact"), "footnote_codes",
                       problem.alias("problem"))


def load_series_files(files: DataFrame, store_root: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Load the series files (dir_url, name, key) below ``store_root`` into tables below ``folder``.

    Returns both tables as written.  The first has the lines of all readable files: dir_url, name,
    row_no (from 1 in file order, blank lines not counted), the file's five columns and value_exact.
    The second has one row per file: dir_url, name, key and ``problem``, why the file was set aside; null
    if it was loaded.  One bad line sets its whole file aside; other files load.  Files are read in splits, so
    they can be larger than a task's memory.
    """
    spark = files.sparkSession
    headers, parsed, judged, loaded = (f"{folder}/{part}" for part in ("headers", "parsed", "files", "lines"))
    described = check_headers(stored_headers(files.select("dir_url", "name", "key"), store_root))
    described.withColumn("file", F.monotonically_increasing_id()).write.parquet(headers)
    described = spark.read.parquet(headers)
    readable = described.filter("problem IS NULL")
    lines = join_checked(stored_lines(readable, store_root), readable.select("file", "names"), ["file"])
    parse_lines(lines).write.parquet(parsed)
    rows = spark.read.parquet(parsed)
    bad = rows.filter("problem IS NOT NULL").groupBy("file").agg(F.min("problem").alias("_problem"))
    (described.join(bad, "file", "left")
     .select("file", "dir_url", "name", "key", F.coalesce("problem", "_problem").alias("problem")).write.parquet(judged))
    found = spark.read.parquet(judged)
    whole = found.filter("problem IS NULL").select("file", "dir_url", "name")
    (join_checked(number_lines(rows.drop("problem")), whole, ["file"])
     .select("dir_url", "name", "row_no", *FILE_COLUMNS, "value_exact").write.parquet(loaded))
    return spark.read.parquet(loaded), found.drop("file")
