"""Reading the lines of many stored text files, each file in several tasks at once.

Files are named by rows of a table, so any number of them and any name can be read, and every
line keeps its file and its place in it.  A large file is cut into splits of ``SPLIT_BYTES``; a task holds
one block of lines at a time, never a whole file.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statlake.operators.joins import join_checked
from statlake.session import ensure_python_tasks
from statlake.sinks.objects import object_path
from statlake.sinks.tables import filesystem_of, located

SPLIT_BYTES = 64 << 20
BLOCK_BYTES = 1 << 20


def _is_blank(line: bytes) -> bool:
    return not line.strip(b" \r\n")


def _without_break(line: bytes) -> bytes:
    return line.removesuffix(b"\n").removesuffix(b"\r")


def _describe(root: str):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = filesystem_of(root)
        for batch in batches:
            sizes, headers, starts = [], [], []
            for key in batch["key"].to_pylist():
                with filesystem.open_input_file(object_path(base, key)) as file:
                    at, header = 0, None
                    with io.BufferedReader(file, BLOCK_BYTES) as lines:
                        for line in lines:
                            at += len(line)
                            if not _is_blank(line):
                                header = _without_break(line)
                                break
                        sizes.append(lines.seek(0, io.SEEK_END))
                headers.append(header)
                starts.append(at)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(headers, pa.binary()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())],
                [*batch.schema.names, "header", "data_at", "n_bytes"])
    return describe


def stored_headers(files: DataFrame, root: str) -> DataFrame:
    """``files`` with their first line that isn't blank (null if none), where it ends, and their size.

    ``files`` has a column key, the place of each file below ``root``.  The new columns are header,
    data_at and n_bytes.
    """
    fields = [T.StructField("header", T.BinaryType()), T.StructField("data_at", T.LongType()),
              T.StructField("n_bytes", T.LongType())]
    ensure_python_tasks(files.sparkSession)
    return files.mapInArrow(_describe(located(root)), T.StructType([*files.schema.fields, *fields]))


def _line_blocks(file, row: dict) -> Iterator[list[bytes]]:
    """The lines that begin within a split, without blank ones, a block at a time."""
    with io.BufferedReader(file, BLOCK_BYTES) as lines:
        at = row["start"]
        lines.seek(at)
        if at > row["data_at"]:  # the line that runs into the split belongs to the split before
            lines.seek(at - 1)
            at += len(lines.readline()) - 1
        block, held = [], 0
        while at < row["end"] and (line := lines.readline()):
            at += len(line)
            if not _is_blank(line):
                block.append(_without_break(line))
                held += len(line)
            if held > BLOCK_BYTES:
                yield block
                block, held = [], 0
        yield block


def _read(root: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = filesystem_of(root)
        for batch in batches:
            for row in batch.to_pylist():
                place = 0
                with filesystem.open_input_file(object_path(base, row["key"])) as file:
                    for block in _line_blocks(file, row):
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(pa.scalar(row["file"], pa.int64()), len(block)),
                             pa.repeat(pa.scalar(row["start"], pa.int64()), len(block)),
                             pa.array(range(place, place + len(block)), pa.int64()), pa.array(block, pa.binary())],
                            ["file", "start", "place", "line"])
                        place += len(block)
    return read


def stored_lines(files: DataFrame, root: str) -> DataFrame:
    """file, start, place, line: the lines after the header of each file, blank ones left out.

    ``files`` has the columns of :func:`stored_headers` and a number, ``file``.  ``start`` tells in which
    split of its file a line stands and ``place`` counts within it; see :func:`number_lines`.
    """
    starts = F.sequence("data_at", F.col("n_bytes") - 1, F.lit(SPLIT_BYTES).cast("long"))
    splits = (files.filter("data_at < n_bytes").select("file", "key", "data_at", "n_bytes", F.explode(starts).alias("start"))
              .withColumn("end", F.least(F.col("start") + SPLIT_BYTES, "n_bytes")).drop("n_bytes"))
    return (splits.repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "file", "start")
            .mapInArrow(_read(located(root)), "file long, start long, place long, line binary"))


def number_lines(lines: DataFrame) -> DataFrame:
    """``lines`` of :func:`stored_lines` with row_no, from 1 in each file, in the place of start and place.

    ``lines`` is read twice, so it should be a written table.
    """
    splits = lines.groupBy("file", "start").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier"))
    return (join_checked(lines, splits, ["file", "start"])
            .withColumn("row_no", F.col("_earlier") + F.col("place") + 1).drop("_earlier", "start", "place"))
