"""Grouping words with their spelling variants by permuterm rotations.

A word with a terminator, such as ``form$``, is turned so that every place stands at its
end once: ``$form``, ``orm$f``, ``rm$fo`` and so on.  Skip the character at the end, and the
prefix left is shared by all words that differ in this place only, and is itself a whole
rotation of the word without that character.  In sorted order a prefix and its rotations
stand together, so one scan over groups of neighbours finds every replaced, inserted and deleted
character.  A group holds at most one word for each character of the alphabet, and one more.

Words are counted before any rotation is made.  A task sums up what a group says about each
of its words, so pairs are never written out.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.batches import slices, texts_of
from statlake.session import checkpoint_root
from statlake.sources.tables import read_table

MIN_LETTERS = 6
MIN_COUNT = 5
# How many times more frequent a variant's main form is.
MAIN_FORM_TIMES = 5
TYPO_EVERY = 199
# Words that a task counts before it passes the counts on.
COUNTED_WORDS = 200_000
_TERMINATOR = "$"


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, typo_every: int | None = None) -> DataFrame:
    """(word, n) of the runs of Latin letters in all texts, A-Z lower-cased, of ``min_letters`` or more.

    With ``typo_every``, one in so many distinct words of a document loses a letter first,
    chosen by a checksum of doc_id and word: made-up typing errors to measure recall with.
    """
    runs = re.compile(f"[a-zÀ-ÿ]{{{min_letters},}}")

    def flushed(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                          ["word", "n"])

    def run(batches):
        counts = Counter()
        for batch in slices(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                found = runs.findall(text.encode().lower().decode())  # bytes.lower() changes A-Z alone
                if typo_every is None:
                    counts.update(found)
                    continue
                start = zlib.crc32(f"{doc_id}:".encode())
                for word, n in Counter(found).items():
                    chosen = zlib.crc32(word.encode(), start)
                    if chosen % typo_every == 0:
                        at = chosen % len(word)
                        word = word[:at] + word[at + 1:]
                        if len(word) < min_letters:
                            continue
                    counts[word] += n
            if len(counts) > COUNTED_WORDS:
                yield flushed(counts)
                counts = Counter()
        yield flushed(counts)

    return texts_of(docs).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def rotations(words: DataFrame) -> DataFrame:
    """Every rotation of every word (word, n): as a whole, and without the character at its end.

    Columns: prefix, word, n, whole, and ``first``: whether the skipped character differs from the
    one before it in the word.  Deleting any character of a run gives the same word, so one of them counts.
    """
    marked = F.concat("word", F.lit(_TERMINATOR))
    turned = F.concat(F.expr("substr(marked, at + 1)"), F.expr("substr(marked, 1, at)"))
    rows = (words.withColumn("marked", marked)
            .select("word", "n", "marked", F.explode(F.sequence(F.lit(1), F.length("marked"))).alias("at"))
            .withColumn("turned", turned))
    skipped = F.expr("substr(marked, at, 1)")
    whole = F.struct(F.col("turned").alias("prefix"), F.lit(True).alias("whole"), F.lit(False).alias("first"))
    without = F.struct(F.expr("left(turned, length(turned) - 1)").alias("prefix"), F.lit(False).alias("whole"),
                       ((F.col("at") == 1) | (skipped != F.expr("substr(marked, at - 1, 1)"))).alias("first"))
    both = F.when(skipped == _TERMINATOR, F.array(whole)).otherwise(F.array(whole, without))
    return rows.select("word", "n", F.explode(both).alias("r")).select("r.*", "word", "n")


def _rank(n: Column, word: Column) -> Column:
    """Orders neighbours: the most frequent first, then the one whose word comes first."""
    return F.struct((-n).alias("n"), word.alias("word"))


def neighbours(words: DataFrame) -> DataFrame:
    """(word, n_near, near_n, near) for each word (word, n) with words one edit away.

    n_near is their number, ``near`` the most frequent of them, by code points the first among equals.
    """
    groups = (rotations(words).groupBy("prefix")
              .agg(F.collect_list(F.when(~F.col("whole"), F.struct("word", "n", "first"))).alias("skipping"),
                   F.max(F.when(F.col("whole"), F.struct("word", "n"))).alias("whole"))
              .filter((F.size("skipping") > 1) | ((F.size("skipping") == 1) & F.col("whole").isNotNull())))
    ranks = F.transform("skipping", lambda w: _rank(w["n"], w["word"]))
    groups = groups.select("skipping", "whole", F.slice(F.array_sort(ranks), 1, 2).alias("best"),
                           F.filter("skipping", lambda w: w["first"]).alias("longer"))
    # Words of one length: each sees all others of the group, the best one or else the second best.
    replaced = groups.filter(F.size("skipping") > 1).select(
        F.explode("skipping").alias("w"), (F.size("skipping") - 1).alias("seen"), "best").select(
        "w.word", "seen", F.when(F.col("best")[0]["word"] == F.col("w.word"), F.col("best")[1])
        .otherwise(F.col("best")[0]).alias("near"))
    indels = groups.filter(F.col("whole").isNotNull() & (F.size("longer") > 0))
    deleted = indels.select(F.explode("longer").alias("w"), "whole").select(
        "w.word", F.lit(1).alias("seen"), _rank(F.col("whole.n"), F.col("whole.word")).alias("near"))
    inserted = indels.select("whole.word", F.size("longer").alias("seen"), F.array_min(
        F.transform("longer", lambda w: _rank(w["n"], w["word"]))).alias("near"))
    return (replaced.unionByName(deleted).unionByName(inserted).groupBy("word")
            .agg(F.sum("seen").alias("n_near"), F.min("near").alias("near"))
            .select("word", "n_near", (-F.col("near.n")).alias("near_n"), F.col("near.word").alias("near")))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the links (word, form) of each word end.  The links have no cycles.

    Every round doubles the length of the path behind each link, so few rounds are needed.
    """
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = links.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        links = jumped.select("word", "root")
        if jumped.filter("moved").isEmpty():
            return links


def group_variants(words: DataFrame) -> DataFrame:
    """One row per word (word, n): its main form and the root of its group.

    Columns: word, form (the most frequent word one edit away, if it is at least five times as
    frequent, else null), root (the end of the forms of forms, or the word itself), n, n_near (words one
    edit away), form_n.  Words are distinct and not null; an empty table gives no rows.
    """
    checkpoint_root(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    is_main = F.col("near_n") >= MAIN_FORM_TIMES * F.col("n")
    judged = (words.join(neighbours(words), "word", "left")
              .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                      F.when(is_main, F.col("near")).alias("form"), F.when(is_main, F.col("near_n")).alias("form_n"))
              .checkpoint())
    return (judged.join(roots(judged.filter("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def document_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent words of all documents, some with made-up typing errors, grouped with their variants."""
    words = count_words(read_table(spark, tables_dir, "documents"), typo_every=TYPO_EVERY)
    return group_variants(words.filter(F.col("n") >= MIN_COUNT))
