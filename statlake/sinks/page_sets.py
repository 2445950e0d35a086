"""Writing many HTML table pages at once, and publishing them together.

The rows of all pages are sorted in one pass, by page and by each page's own order.  Tasks write
the stretch of a page that they hold as a part, and a second pass joins the parts of each page.
A page may therefore be larger than a task's memory, and thousands of small pages cost two jobs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statlake.functions.text import html_escape
from statlake.session import ensure_python_tasks
from statlake.sinks.objects import move_objects, object_path, put_stream
from statlake.sinks.tables import filesystem_of, located

FOOTER = "</tbody>\n</table>\n"
# What rows are sorted by within their page: a text, then a whole number, then a number.
ORDER = ("by_text", "by_whole", "by_number")


def page_header(columns: list[str]) -> str:
    """What stands before the rows of a page with these columns."""
    cells = "".join("<th>" + c.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;") + "</th>" for c in columns)
    return f"<table>\n<thead><tr>{cells}</tr></thead>\n<tbody>\n"


def row_cells(report: DataFrame, columns: list[str]) -> Column:
    """These columns as the cells of a table row; null becomes an empty cell."""
    def text(c: str) -> Column:
        if isinstance(report.schema[c].dataType, T.NumericType):  # has nothing to escape
            return F.coalesce(F.col(c).cast("string"), F.lit(""))
        return html_escape(F.col(c))

    return F.concat(*(part for c in columns for part in (F.lit("<td>"), text(c), F.lit("</td>"))))


def page_rows(report: DataFrame, page: Column, columns: list[str], by_text: str | None = None,
              by_whole: str | None = None, by_number: str | None = None, first_cells: str | None = None) -> DataFrame:
    """The rows of ``report`` as table rows of the page that the column ``page`` names.

    ``first_cells`` names a column of :func:`row_cells` that stand before the others.  Rows that many pages
    repeat can so be written once.
    """
    keys = [(F.col(c) if c else F.lit(None)).cast(kind).alias(name)
            for name, c, kind in zip(ORDER, (by_text, by_whole, by_number), ("string", "long", "double"), strict=True)]
    cells = [F.col(first_cells)] if first_cells else []
    return report.select(page.alias("page"), *keys, F.concat(
        F.lit("<tr>"), *cells, row_cells(report, columns), F.lit("</tr>\n")).alias("html"))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, bytes]]:
    """The successive rows of one page in each batch: the page, their number and their HTML."""
    for batch in batches:
        runs, start = pc.run_end_encode(batch["page"]), 0
        for page, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
            yield page, end - start, "".join(batch["html"].slice(start, end - start).to_pylist()).encode()
            start = end


def _write_parts(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = filesystem_of(folder)
        part = TaskContext.get().partitionId()
        for page, stretches in groupby(_stretches(batches), key=lambda stretch: stretch[0]):
            counts = []

            def blocks() -> Iterator[bytes]:
                for _, n_rows, html in stretches:
                    counts.append(n_rows)
                    yield html

            key = f"parts/{page}/{part:09d}"
            put_stream(filesystem, object_path(base, key), blocks())
            yield pa.RecordBatch.from_pylist([{"page": page, "part": key, "n_rows": sum(counts)}])
    return write


def _join_parts(folder: str):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = filesystem_of(folder)

        def contents(header: str, parts: list[str]) -> Iterator[bytes]:
            yield header.encode()
            for part in parts:
                with filesystem.open_input_stream(object_path(base, part), compression=None) as rows:
                    while block := rows.read(1 << 20):
                        yield block
            yield FOOTER.encode()

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                key = f"pages/{row['page']}"
                _, digest = put_stream(filesystem, object_path(base, key), contents(row["header"], row["parts"] or []))
                done.append({"page": row["page"], "staged": key, "md5": digest, "n_rows": row["n_rows"]})
            yield pa.RecordBatch.from_pylist(done, pa.schema([("page", pa.string()), ("staged", pa.string()),
                                                              ("md5", pa.string()), ("n_rows", pa.int64())]))
    return join


def stage_pages(pages: DataFrame, rows: DataFrame, folder: str) -> DataFrame:
    """Write every page of ``pages`` (page, header) with its ``rows`` below ``folder``.

    ``rows`` come from :func:`page_rows`; a page is named by a relative path.  A page without rows is
    written too.  Pages that show the same rows name the page these are under in a column ``rows_of``.
    Returns page, staged (its place below ``folder``), md5 and n_rows, in a reliable checkpoint.
    """
    ensure_python_tasks(pages.sparkSession)
    parts = (rows.repartitionByRange("page", *ORDER).sortWithinPartitions("page", *ORDER).select("page", "html")
             .mapInArrow(_write_parts(located(folder)), "page string, part string, n_rows long").checkpoint())
    of_page = parts.groupBy("page").agg(F.array_sort(F.collect_list("part")).alias("parts"), F.sum("n_rows").alias("n_rows"))
    if "rows_of" not in pages.columns:
        pages = pages.withColumn("rows_of", F.col("page"))
    return (pages.join(of_page.withColumnRenamed("page", "rows_of"), "rows_of", "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))
            .select("page", "header", "parts", "n_rows")
            .mapInArrow(_join_parts(located(folder)), "page string, staged string, md5 string, n_rows long").checkpoint())


def publish_pages(staged: DataFrame, folder: str, root: str) -> None:
    """Move all staged pages over their names below ``root``; safe to repeat after a failure."""
    move_objects(staged.select(F.col("staged").alias("source_key"), F.col("page").alias("key"), "md5"), root, folder)
