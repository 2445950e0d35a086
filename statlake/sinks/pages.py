"""Publishing reports: HTML table pages and CSV exports.

A page is built on the executors: cells are escaped and rows assembled with
column expressions, rows are sorted by a range-partitioned global sort and
written as one file for each partition, and a task then joins these files block
by block in their order (no row passes through the driver).  Pages are first
written to a staging folder and then renamed over their published name, so a
reader never sees a half-written page and a failed job changes nothing.
"""

from __future__ import annotations

import uuid

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.functions.text import html_escape, html_unescape
from statlake.session import ensure_python_tasks
from statlake.sinks.tables import filesystem_of, located


def html_lines(report: DataFrame, order: list[str]) -> DataFrame:
    """The lines of an HTML table page for ``report``, with their sort keys."""
    spark = report.sparkSession
    columns = report.columns
    header = "<table>\n<thead><tr>" + "".join(
        f"<th>{name.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')}</th>"
        for name in columns) + "</tr></thead>\n<tbody>"
    cells = [F.concat(F.lit("<td>"), html_escape(F.col(c)), F.lit("</td>")) for c in columns]
    rows = report.select(F.lit(1).alias("_part"), *order,
                         F.concat(F.lit("<tr>"), *cells, F.lit("</tr>")).alias("_html"))
    key_types = {f.name: f.dataType for f in report.schema.fields}
    nulls = [F.lit(None).cast(key_types[c]).alias(c) for c in order]
    edges = spark.range(1).select(F.lit(0).alias("_part"), *nulls, F.lit(header).alias("_html"))
    footer = spark.range(1).select(F.lit(2).alias("_part"), *nulls,
                                   F.lit("</tbody>\n</table>").alias("_html"))
    return edges.unionByName(rows).unionByName(footer)


def _part_joiner(folder: str, page: str):
    def join_parts(batches):
        filesystem, base = filesystem_of(folder)
        target = filesystem_of(page)[1]
        for batch in batches:
            parts = [info for info in filesystem.get_file_info(pafs.FileSelector(base))
                     if info.base_name.startswith("part-")]
            parts.sort(key=lambda info: (int(info.base_name.split("-")[1]), info.base_name))
            temporary = f"{target}.{uuid.uuid4().hex}.tmp"
            with filesystem.open_output_stream(temporary, compression=None) as out:
                for part in parts:
                    with filesystem.open_input_stream(part.path, compression=None) as lines:
                        while block := lines.read(1 << 20):
                            out.write(block)
            filesystem.move(temporary, target)
            yield batch
    return join_parts


def stage_html_page(report: DataFrame, order: list[str], staging_dir: str) -> str:
    """Write ``report`` as one HTML page file below ``staging_dir``; return the file path."""
    folder = f"{staging_dir.rstrip('/')}/{uuid.uuid4().hex}"
    (html_lines(report, order).orderBy("_part", *order).select("_html")
     .write.mode("errorifexists").option("compression", "none").text(folder))
    page = f"{folder}/page.html"
    spark = report.sparkSession
    ensure_python_tasks(spark)
    spark.range(0, 1, 1, 1).mapInArrow(_part_joiner(located(folder), located(page)), "id long").collect()
    return page


def publish(staged_file: str, target_dir: str, name: str) -> str:
    """Rename a staged file over ``target_dir/name`` (replacing the previous page)."""
    filesystem, base = filesystem_of(target_dir)
    filesystem.create_dir(base, recursive=True)
    filesystem.move(filesystem_of(staged_file)[1], f"{base.rstrip('/')}/{name}")
    return f"{target_dir.rstrip('/')}/{name}"


def read_html_rows(spark: SparkSession, page: str) -> DataFrame:
    """The data rows of a published page: ``_line`` (page order) and ``cells`` (unescaped)."""
    lines = spark.read.text(page).withColumn("_line", F.monotonically_increasing_id())
    rows = lines.filter(F.col("value").startswith("<tr><td>"))
    cells = F.transform(F.regexp_extract_all("value", F.lit("<td>(.*?)</td>"), 1),
                        lambda c: F.nullif(html_unescape(c), F.lit("")))
    return rows.select("_line", cells.alias("cells"))


def write_csv(report: DataFrame, path: str) -> str:
    """Export a report as CSV with a header line (RFC 4180 quoting); return the path."""
    (report.write.mode("errorifexists")
     .option("header", True).option("quote", '"').option("escape", '"')
     .csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV export back with its header and the given schema."""
    return (spark.read.schema(schema).option("header", True)
            .option("quote", '"').option("escape", '"').option("mode", "FAILFAST")
            .option("multiLine", True)
            .csv(path))
