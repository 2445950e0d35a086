"""Shared plumbing for operators that read whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.operators.joins import join_checked

# Rows taken from an Arrow batch at once, so few Python copies of long texts exist together.
SLICE_ROWS = 256
# What a worker process remembers about words takes at most about this much memory.
CACHE_BYTES = 120 << 20


class Remembered(dict):
    """Word -> something computed once; forgets everything when it reaches ``CACHE_BYTES``."""

    def __init__(self):
        super().__init__()
        self.held = 0

    def remember(self, word: str | bytes, value, value_bytes: int = 0):
        """Keep the value of a word, unless the word is very long; return the value."""
        if len(word) <= 64:
            # Two objects and their places in the table take about 200 bytes beside their contents.
            self.held += 200 + len(word) + value_bytes
            if self.held > CACHE_BYTES:
                self.clear()
                self.held = 200 + len(word) + value_bytes
            self[word] = value
        return value


_CACHE: dict = {}


def worker_cache(kind: Hashable, make: Callable):
    """This worker process' cache of one kind.

    Workers are reused by later jobs.  A cache takes the place of one of another kind, so
    that what different operators remember does not add up.
    """
    if kind not in _CACHE:
        _CACHE.clear()
        _CACHE[kind] = make()
    return _CACHE[kind]


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut into short runs of rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", even: bool = True,
             others: tuple[str, ...] = ()) -> DataFrame:
    """The id, the text and the named other text columns alone, null texts as empty.

    The rows are spread over the cluster's cores if ``even``.
    """
    from statlake.session import ensure_python_tasks
    from statlake.sources.tables import spread

    ensure_python_tasks(docs.sparkSession)
    columns = {"text": text_col} | {c: c for c in others}
    texts = docs.select(F.col(id_col).alias("doc_id"),
                        *(F.coalesce(F.col(c), F.lit("")).alias(name) for name, c in columns.items()))
    return spread(texts) if even else texts


def ids_repeat(docs: DataFrame) -> bool:
    """Whether a row has no doc_id, or shares it with another row."""
    return not docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1 OR doc_id IS NULL").isEmpty()


def renumbered(docs: DataFrame) -> DataFrame:
    """doc_id, text and row: the documents numbered by their doc_id, those without one last; ``row`` holds all columns."""
    from statlake.operators.sequence import number_rows

    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").isNull().alias("none"), "doc_id",
                       F.monotonically_increasing_id().alias("tie"))
    return number_rows(rows, ["none", "doc_id", "tie"]).select(
        F.col("row_no").alias("doc_id"), F.col("row.text").alias("text"), "row")


def without_rows(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``rejected`` does not name, all columns kept.

    ``rejected`` gets documents that each have a doc_id of their own, and returns those to drop.
    """
    if not ids_repeat(docs):
        return without(docs, rejected(docs))
    rows = renumbered(docs)
    return without(rows, rejected(rows)).select("row.*")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among the dropped ones, all columns kept."""
    return join_checked(docs, dropped.select("doc_id").distinct(), ["doc_id"], "left_anti")
