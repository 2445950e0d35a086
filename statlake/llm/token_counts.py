"""Token counts of whole texts without encoding every word anew.

Words repeat so often that looking up their token counts replaces most of the
encoding.  Two tiers answer in the task that reads the text, so no word is ever
shuffled: a broadcast hash table with the counts of frequent words, of at most
``TABLE_WORDS`` entries, and for the rest a cache in each worker that encodes a
word when it first meets it.  The table is learnt from a sample of at most about
``SAMPLE_DOCS`` documents; it decides only how fast a count is found, never the count.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from statlake.llm.batches import Remembered, slices, texts_of, worker_cache
from statlake.llm.bpe import WordBpe, split_words, vocabulary_path
from statlake.sources.tables import read_table

TABLE_WORDS = 65_536
SAMPLE_DOCS = 2_000
SAMPLE_TASKS = 4
CONTEXT_TOKENS = 2_048


def frequent_words(texts: DataFrame) -> list[str]:
    """Up to TABLE_WORDS words that are frequent in a bounded sample of the texts."""
    share = min(1.0, SAMPLE_DOCS / max(1, texts.count()))

    def run(batches):
        seen = Counter()
        for batch in slices(batches):
            for text in batch["text"].to_pylist():
                seen.update(w for w in split_words(text) if len(w) <= 64)
        top = seen.most_common(TABLE_WORDS)
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())],
            ["word", "n"])

    total = Counter()
    sample = texts.select("text").sample(share, seed=1).repartition(SAMPLE_TASKS)
    for row in sample.mapInArrow(run, "word string, n long").toLocalIterator():
        total[row.word] += row.n
    return [w for w, _ in total.most_common(TABLE_WORDS)]


class WorkerCounts(Remembered):
    """Second tier: token counts of the words that this worker has had to encode."""

    def __init__(self, bpe: WordBpe):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, word: str) -> int:
        return self.remember(word, len(self.bpe.encode_word(word)))


class FrequentCounts(dict):
    """First tier: the broadcast counts; other words are passed on to the worker's cache."""

    def __init__(self, table: dict[str, int], others: WorkerCounts):
        super().__init__(table)
        self.others = others

    def __missing__(self, word: str) -> int:
        return self.others[word]

    def count(self, text: str) -> int:
        parts = self.others.bpe.segments(text)
        return len(parts) // 2 + sum(sum(map(self.__getitem__, split_words(p))) for p in parts[::2])


def count_tokens(docs: DataFrame, path: str | None = None, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens, over_limit (n_tokens > limit).

    A null or empty text has 0 bytes and 0 tokens.  Repeated rows are counted each
    on its own; other columns are ignored.
    """
    path = vocabulary_path(path)
    texts = texts_of(docs)
    bpe = WordBpe(path)
    table = texts.sparkSession.sparkContext.broadcast(
        {w: len(bpe.encode_word(w)) for w in frequent_words(texts)})

    def run(batches):
        others = worker_cache(("token counts", path), lambda: WorkerCounts(WordBpe(path)))
        counts = FrequentCounts(table.value, others)
        for batch in slices(batches):
            n = pa.array([counts.count(t) for t in batch["text"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pc.binary_length(batch["text"]).cast(pa.int64()), n,
                 pc.greater(n, limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return texts.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training context."""
    return count_tokens(read_table(spark, tables_dir, "documents"))
