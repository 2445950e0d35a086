"""Packing documents into training sequences with a steady mixture of sources.

Every source has a queue of documents.  A window is one sequence's worth of tokens.  In
every round, which is as long as a window, each source is granted its share of a window
and sends the documents that its grants so far cover; what it could not use stays to its
credit (deficit round robin).  The documents of all rounds, one after another, fill the
sequences, which may cut a document at their ends.  So no sequence but the last few is
short, and each holds the sources in their proportions, to within about a document.

The round in which a document is sent follows from the tokens that stand before it in its
source's queue: credits are carried across windows and partitions by sums alone, and no
task has to wait for another.

1. Texts are encoded once and written with their place in the queue, counted within a task.
2. Sums by task and source turn these places into places in the whole queue, and so into rounds.
3. Tokens are counted by group of rounds (``ROUND_GROUPS`` of them).  The counts say where each group's
   tokens begin and deal the groups to tasks, each of which cuts its documents into sequences.
"""

from __future__ import annotations

import json
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from statlake.llm.batches import slices, texts_of, worker_cache
from statlake.llm.bpe import _PIECE, byte_characters, normalise, vocabulary_path
from statlake.operators.joins import join_checked
from statlake.session import fresh_dir
from statlake.sources.tables import read_table

SEQUENCE = 4096
END_TOKEN = 2
ROUND_GROUPS = 10_000
_WORD_END = "\ue000"
# The vocabulary's pieces for texts in Latin letters, where Python's own expressions are faster.
_NEWER = re.compile("[^\x00-\u024f]")
_LETTERS, _NUMBERS = ("".join(c for c in map(chr, range(0x250)) if unicodedata.category(c)[0] == kind) for kind in "LN")
_LATIN_PIECE = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^\t-\r \x85\xa0{_LETTERS}{_NUMBERS}]+")
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, source string")


class FastEncoder:
    """The ids that the tokenizers library gives for a vocabulary with word ends, in half the time.

    The same merges are handed to tiktoken, with a character of the private use area for the end of a
    word.  Texts with characters next to that one, or with special tokens, go to the library itself.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.library = Tokenizer.from_file(path)
        self.library.no_padding()
        self.library.no_truncation()
        characters = byte_characters()
        byte_of = {c: bytes([b]) for b, c in enumerate(characters)}
        suffix, end = spec["model"]["end_of_word_suffix"], _WORD_END.encode()

        def string(token: str) -> bytes:
            body = token.removesuffix(suffix)
            return b"".join(map(byte_of.__getitem__, body)) + end * (body != token)

        merged = [string(left + right) for left, right in spec["model"]["merges"]]
        # First the end is put together and joined to the byte before it, then merges follow by rank.
        symbols = [*byte_of.values(), end[:2], end, *(b + end for b in byte_of.values()), *merged]
        ranks = {s: k for k, s in enumerate(dict.fromkeys(symbols))}
        special = {t["content"] for t in spec["added_tokens"]}
        ids = {string(t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.ids = np.array([ids.get(s, 0) for s in ranks], "<u4")
        self.merges = tiktoken.Encoding("words", pat_str=f"[^{_WORD_END}]*{_WORD_END}", mergeable_ranks=ranks,
                                        special_tokens={})
        self.apart = re.compile("|".join(["[\ue000-\ue03f]", *map(re.escape, special)]))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        if self.apart.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")
        text = normalise(text)
        pieces = (_PIECE if _NEWER.search(text) else _LATIN_PIECE).findall(text)
        if not pieces:
            return self.ids[:0]
        pieces.append("")
        return self.ids[self.merges.encode_to_numpy(_WORD_END.join(pieces))]


def _queued(docs: DataFrame, path: str, end_token: int) -> DataFrame:
    """Encoded documents with the tokens before them in their source's queue, within their task."""
    def run(batches):
        encoder = worker_cache(("packing", path), lambda: FastEncoder(path))
        part, queues = TaskContext.get().partitionId(), Counter()
        end = np.array([end_token], "<u4")
        for batch in slices(batches):
            ids, counts, before = [], [], []
            for text, source in zip(batch["text"].to_pylist(), batch["source"].to_pylist(), strict=True):
                tokens = np.concatenate([encoder.encode(text), end])
                ids.append(tokens.astype("<u2" if tokens.max() < 1 << 16 else "<u4").tobytes())
                counts.append(len(tokens))
                before.append(queues[source])
                queues[source] += len(tokens)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], pa.array([part] * len(ids), pa.int32()),
                 pa.array(before, pa.int64()), pa.array(counts, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "source", "part", "before", "n", "ids"])

    return texts_of(docs, others=("source",)).mapInArrow(
        run, "doc_id long, source string, part int, before long, n long, ids binary")


def _rounds(queued: DataFrame, shares: dict[str, float] | None, sequence: int) -> tuple[DataFrame, int]:
    """The documents with their place in their queue and the round that sends them; the last round."""
    parts = queued.groupBy("source", "part").agg(F.sum("n").alias("n")).checkpoint()
    sources = parts.groupBy("source").agg(F.sum("n").alias("queue"))
    weight = F.col("queue").cast("double")
    if shares is not None:
        table = F.create_map(*(F.lit(x) for source, share in shares.items() for x in (source, float(share))))
        weight = F.coalesce(F.try_element_at(table, "source"), F.lit(0.0))
    # Sources without a share follow after the last round of the others, in proportion to their tokens.
    sources = (sources.withColumn("weight", weight).withColumn("later", F.col("weight") <= 0)
               .withColumn("weight", F.when(F.col("later"), F.col("queue")).otherwise(F.col("weight"))))
    sums = {r.later: r.w for r in sources.groupBy("later").agg(F.sum("weight").alias("w")).collect()}  # two rows
    total = F.when(F.col("later"), sums.get(True)).otherwise(sums.get(False))
    sources = sources.withColumn("grant", sequence * F.col("weight") / total)
    ends = {r.later: r.last for r in sources.groupBy("later").agg(
        F.max(F.ceil(F.col("queue") / F.col("grant"))).alias("last")).collect()}
    started = F.when(F.col("later"), ends.get(False, 0)).otherwise(0).alias("started")
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    queues = (parts.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
              .join(sources.select("source", "grant", started), "source"))
    placed = join_checked(queued, queues, ["source", "part"]).withColumn("place", F.col("before") + F.col("earlier"))
    covered = F.ceil((F.col("place") + F.col("n")) / F.col("grant")) + F.col("started")
    return placed.select("doc_id", "source", "n", "ids", "place", covered.alias("round")), max(1, sum(ends.values()))


def sequence_bounds(total: int, sequence: int) -> list[int]:
    """Where the last, short sequences begin and end: their lengths are falling powers of two."""
    bounds = [total - total % sequence]
    for bit in reversed(range(sequence.bit_length())):
        if total % sequence >> bit & 1:
            bounds.append(bounds[-1] + (1 << bit))
    return bounds


def cut(at: int, n: int, sequence: int, tail: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """The pieces of ``n`` tokens that begin ``at`` tokens into the stream.

    Each is its start and length in the document, its sequence and its offset there.
    """
    start = 0
    while start < n:
        place = at + start
        if place < tail[0]:
            number = place // sequence
            first, last = number * sequence, (number + 1) * sequence
        else:
            k = bisect_right(tail, place) - 1
            number, first, last = tail[0] // sequence + k, tail[k], tail[k + 1]
        length = min(at + n, last) - place
        yield start, length, number, place - first
        start += length


def pack(docs: DataFrame, path: str | None = None, shares: dict[str, float] | None = None,
         end_token: int = END_TOKEN, sequence: int = SEQUENCE) -> DataFrame:
    """Pack all documents (doc_id, text, source) into sequences of ``sequence`` tokens, a power of two.

    ``shares`` are the target proportions of tokens by source; without them, and with the
    proportions of the corpus itself, the mixture is steady to the end.  Otherwise the sources that
    last longest fill the last sequences, and sources without a share come after all others.

    One row per piece of a document: doc_id, start and length (tokens), ids_crc32 (of its ids as
    little-endian 32-bit integers), doc_tokens, sequence_id, offset in the sequence and source.
    Every document ends in ``end_token``, so a null or empty text has one token.  Documents with a
    null source share the queue of the empty source.  Repeated rows are packed each on its own;
    other columns are ignored.  An empty table gives no rows.
    """
    spark, path = docs.sparkSession, vocabulary_path(path)
    encoded = fresh_dir(spark, "packing")
    _queued(docs, path, end_token).write.parquet(encoded)
    rows, last = _rounds(spark.read.parquet(encoded), shares, sequence)
    rows = rows.withColumn("group", F.expr(f"CAST((round - 1) * {ROUND_GROUPS} DIV {last + 1} AS INT)"))
    sums = np.zeros(ROUND_GROUPS + 1, np.int64)
    for row in rows.groupBy("group").agg(F.sum("n").alias("n")).collect():  # at most ROUND_GROUPS rows
        sums[row.group + 1] = row.n
    begins = np.cumsum(sums)
    total = int(begins[-1])
    tail = sequence_bounds(total, sequence)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = spark.createDataFrame([(k, int(begins[k] * tasks // max(total, 1))) for k in range(ROUND_GROUPS)],
                                  "group int, task int")

    def run(batches):
        group, at = None, 0
        for batch in slices(batches):
            pieces = []
            for row in batch.to_pylist():
                if row["group"] != group:
                    group = row["group"]
                    at = int(begins[group])
                n = row["n"]
                ids = np.frombuffer(row["ids"], "<u2" if len(row["ids"]) == 2 * n else "<u4").astype("<u4")
                for start, length, number, offset in cut(at, n, sequence, tail):
                    crc = zlib.crc32(ids[start:start + length].tobytes())
                    pieces.append((row["doc_id"], start, length, crc, n, number, offset, row["source"]))
                at += n
            kinds = [pa.int64()] * 7 + [pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*pieces, strict=True), kinds, strict=True)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"])

    order = ["group", "round", "source", "place"]
    return (rows.join(F.broadcast(dealt), "group").repartitionById(tasks, "task").drop("task")
            .sortWithinPartitions(*order).mapInArrow(run, PIECES))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, in the corpus' own mixture of sources."""
    return pack(read_table(spark, tables_dir, "documents"))
