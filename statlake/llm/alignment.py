"""Aligning two tokenizers: which tokens of one cover the bytes of which tokens of the other.

Both cut the same bytes, so a place where tokens of both end closes a group.  Most groups hold
one token of each.  The aligner therefore compares the two arrays of token ends along a
diagonal, the difference of the two indexes: it probes stretches of doubling length, and jumps over
all that is equal.  Where the ends part, it walks to the next common end token by token, and the
difference of the indexes there is the next diagonal.

Pairs of linked tokens are counted by document over the whole corpus.  The counts of frequent pairs
(``FREQUENT_PAIRS`` at most) are looked up by the tasks that read the documents; the rare ones
that remain are joined with the table of all counts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.batches import slices, texts_of, worker_cache
from statlake.llm.bpe import byte_characters
from statlake.session import fresh_dir
from statlake.sources.tables import read_table

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
FREQUENT_PAIRS = 500_000
# Distinct pairs of documents that a task gathers before it passes their counts on.
GATHERED_PAIRS = 2_000_000
# How a byte-level vocabulary splits texts into pieces, each encoded on its own.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Outside these characters, libraries differ in what they take for a letter.
_NEWER = re.compile("[^\x00-ɏ]")


class ByteTokens:
    """A byte-level BPE from a vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            vocab = json.load(file)["model"]["vocab"]
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        ranks = {bytes(map(byte_of.__getitem__, s)): i for s, i in vocab.items() if all(c in byte_of for c in s)}
        special = self.library.get_vocab_size()
        self.strings = [b""] * special
        for string, i in ranks.items():
            self.strings[i] = string
        # Ids follow the order of merges, as the faster library needs them; special tokens have no string there.
        added = {t.content.encode() for t in self.library.get_added_tokens_decoder().values()}
        self.fast = tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_PATTERN, special_tokens={},
                                      mergeable_ranks={s: i for s, i in ranks.items() if s not in added})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.library.encode(" " + t, add_special_tokens=False).ids if _NEWER.search(t)
                else self.fast.encode_ordinary(" " + t) for t in texts]


class PieceTokens:
    """A sentencepiece model; it puts a space before each text by itself."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.vocab_size()))
        self.strings = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def equal_stretch(a: list[int], b: list[int], i: int, j: int) -> int:
    """How many ends are equal from a[i] and b[j] on: stretches of doubling length, the last one halved."""
    n, step, most = 0, 4, min(len(a) - i, len(b) - j)
    while n < most and a[i + n:i + n + step] == b[j + n:j + n + step]:
        n += step
        step *= 2
    if n >= most:
        return most
    while step > 1:
        step //= 2
        if a[i + n:i + n + step] == b[j + n:j + n + step]:
            n += step
    return min(n, most)


def align(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """The tokens of each side that end within a group, for two lists of ends whose last ones are equal.

    Every other token closes its group, at the same byte as one of the other side.
    """
    inner_a, inner_b = [], []
    i = shift = 0
    while True:
        i += equal_stretch(a, b, i, i + shift)
        if i == len(a):
            return inner_a, inner_b
        j = i + shift
        while a[i] != b[j]:
            if a[i] < b[j]:
                inner_a.append(i)
                i += 1
            else:
                inner_b.append(j)
                j += 1
        shift = j - i


def joined(strings: pa.Array, at: np.ndarray) -> memoryview:
    """The chosen strings, one after another: the contents of an Arrow array."""
    chosen = strings.take(pa.array(at))
    _, ends, contents = chosen.buffers()
    return memoryview(contents).cast("B")[:np.frombuffer(ends, "<i8")[len(at)]]


class Aligner:
    """Two tokenizers and the links between their tokens."""

    def __init__(self, first: str, second: str):
        self.first, self.second = ByteTokens(first), PieceTokens(second)
        self.strings = [pa.array(t.strings, pa.large_binary()) for t in (self.first, self.second)]
        self.lengths = [np.array(list(map(len, t.strings))) for t in (self.first, self.second)]
        self.width = len(self.second.strings)
        # Every id of both sides twice, followed by what stands after it within and at the end of its group.
        self.decimals = pa.array([b"%d" % i + mark for t, marks in ((self.first, b",|"), (self.second, b",;"))
                                  for i in range(len(t.strings)) for mark in (marks[:1], marks[1:])], pa.large_binary())
        # A pair of ids is one number, first id times ``width`` plus second id.
        self.kind = "<u4" if len(self.first.strings) * self.width <= 1 << 32 else "<u8"

    def links(self, text: str, a: list[int], b: list[int]) -> tuple[int, np.ndarray, str]:
        """The number of groups, the linked pairs and the digest of all groups of one text."""
        whole, sides = b" " + text.encode(), (np.array(a, np.int64), np.array(b, np.int64))
        if any(joined(strings, ids) != whole for strings, ids in zip(self.strings, sides, strict=True)):
            return 0, np.array([], self.kind), ""
        a, b = sides
        ends_a, ends_b = (np.cumsum(lengths[ids]) for lengths, ids in zip(self.lengths, sides, strict=True))
        inner_a, inner_b = (np.array(x, np.int64) for x in align(ends_a.tolist(), ends_b.tolist()))
        # Each token end closes one link: with the token of the other side that holds the byte before it.
        pairs = np.concatenate([a * self.width + b[np.searchsorted(ends_b, ends_a)],
                                a[np.searchsorted(ends_a, ends_b[inner_b])] * self.width + b[inner_b]])
        last_a, last_b = np.ones(len(a), np.int64), np.ones(len(b), np.int64)
        last_a[inner_a] = last_b[inner_b] = 0
        stops_a, stops_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        # In the written groups, a token stands after all tokens of earlier groups and those before it in its own.
        order = np.empty(len(a) + len(b), np.int64)
        earlier_b = np.concatenate([[0], stops_b])[np.cumsum(last_a) - last_a]
        order[np.arange(len(a)) + earlier_b] = 2 * a + last_a
        order[np.arange(len(b)) + stops_a[np.cumsum(last_b) - last_b]] = 2 * (len(self.strings[0]) + b) + last_b
        digest = hashlib.sha256(joined(self.decimals, order)[:-1]).hexdigest()
        return len(stops_a), pairs.astype(self.kind), digest


def _linked(docs: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """Per document: numbers of tokens and groups, the digest of the groups and the linked pairs."""
    def run(batches):
        aligner = worker_cache(("alignment", paths), lambda: Aligner(*paths))
        for batch in slices(batches):
            texts, rows = batch["text"].to_pylist(), []
            for text, a, b in zip(texts, aligner.first.encode(texts), aligner.second.encode(texts), strict=True):
                groups, pairs, digest = aligner.links(text, a, b) if text else (0, np.array([], aligner.kind), "")
                rows.append((len(a) if groups else 0, len(b) if groups else 0, groups, len(pairs), digest,
                             pairs.tobytes()))
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"])

    return texts_of(docs).mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                                          "groups_sha256 string, pairs binary")


def _pair_counts(linked: DataFrame, kind: str, width: int) -> DataFrame:
    """(pair, n, best): documents that hold each pair, and whether no pair of its first token has more."""
    def run(batches):
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(held or [np.array([], kind)]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs.astype("i8")), pa.array(n.astype("i8"))], ["pair", "n"])

        for batch in slices(batches):
            for pairs in batch["pairs"].to_pylist():
                held.append(np.unique(np.frombuffer(pairs, kind)))
                size += len(held[-1])
            if size > GATHERED_PAIRS:
                yield counted()
                held, size = [], 0
        yield counted()

    counts = (linked.select("pairs").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
              .withColumn("first", F.expr(f"pair div {width}")).checkpoint())
    most = counts.groupBy("first").agg(F.max("n").alias("most"))
    # At most one row for each token of the first vocabulary.
    return counts.join(F.broadcast(most), "first").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Pairs, counts and marks of the most frequent pairs, at most FREQUENT_PAIRS, and their least count."""
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count(F.lit(1)).alias("pairs")).collect()
    least, held = 64, 0
    for power, pairs in sorted(sizes, reverse=True):  # at most 64 rows
        if held + pairs > FREQUENT_PAIRS:
            break
        least, held = power, held + pairs
    least = 1 << least if held else (1 << 63) - 1
    table = counts.filter(F.col("n") >= least).orderBy("pair").toArrow()
    return (*(table[c].to_numpy() for c in ("pair", "n", "best")), least)


def align_tokens(docs: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """Align the tokens of a byte-level vocabulary with those of a sentencepiece model in every text.

    One row per document: doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of tokens that share
    bytes), n_best (links whose pair is in as many documents as any pair of its first token),
    count_sum (documents that hold a link's pair, summed over links), groups_sha256 (digest of
    ``a1,a2|b1;a3|b2,b3``, the ids in order).

    Texts that are null or empty, or that one vocabulary does not give back byte for byte, have zeros and an
    empty digest.  Repeated rows are documents of their own; other columns are ignored.
    """
    spark, folder = docs.sparkSession, os.environ.get("TOKENIZER_DIR", "")
    paths = (first or os.path.join(folder, BYTE_VOCABULARY), second or os.path.join(folder, PIECE_VOCABULARY))
    aligner = Aligner(*paths)
    kind, width = aligner.kind, aligner.width
    written = fresh_dir(spark, "alignment")
    _linked(docs, paths).withColumn("row", F.monotonically_increasing_id()).write.parquet(written)
    linked = spark.read.parquet(written)
    counts = _pair_counts(linked, kind, width).checkpoint()
    frequent = spark.sparkContext.broadcast(_frequent(counts))

    def run(batches):
        pairs, n, best, _ = frequent.value
        for batch in slices(batches):
            bests, sums, rare = [], [], []
            for packed in batch["pairs"].to_pylist():
                linked = np.frombuffer(packed, kind).astype("i8")
                at = np.minimum(np.searchsorted(pairs, linked), max(len(pairs) - 1, 0))
                known = pairs[at] == linked if len(pairs) else np.zeros(len(linked), bool)
                bests.append(int(best[at[known]].sum()))
                sums.append(int(n[at[known]].sum()))
                rare.append(linked[~known])
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(bests, pa.int64()), pa.array(sums, pa.int64()),
                 pa.array(rare, pa.list_(pa.int64()))], ["row", "n_best", "count_sum", "rare"])

    looked_up = (linked.select("row", "pairs").mapInArrow(run, "row long, n_best long, count_sum long, rare array<long>")
                 .checkpoint())
    rare = looked_up.select("row", F.explode("rare").alias("pair")).join(counts.filter(F.col("n") < frequent.value[3]), "pair")
    sums = (looked_up.select("row", "n_best", "count_sum")
            .unionByName(rare.select("row", F.col("best").cast("long").alias("n_best"), F.col("n").alias("count_sum")))
            .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return linked.drop("pairs").join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def align_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two vocabularies aligned over every document."""
    return align_tokens(read_table(spark, tables_dir, "documents"))
