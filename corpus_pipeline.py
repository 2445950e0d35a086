"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Documents without a doc_id, or with one that repeats, are told apart by row.  Every stage takes the documents that the one before it kept, and is written as Parquet
and read again, so that a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm import bpe, decontaminate, exact_dedup, near_dedup, toxicity
from statlake.llm.batches import without_rows
from statlake.session import fresh_dir
from statlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity models, learnt from the labelled ones, do not reject."""
    labels = read_table(spark, tables_dir, "labels").withColumn("junk", 1 - F.col("quality"))

    def rejected(rows: DataFrame) -> DataFrame:
        known = labels
        if rows is not docs:  # numbered anew, as ids repeat
            numbers = rows.select(F.col("row.doc_id").alias("given"), "doc_id")
            known = labels.withColumnRenamed("doc_id", "given").join(numbers, "given").drop("given")
        return toxicity.toxicity(rows, known, ["junk", "toxic"]).filter("rejected")

    return without_rows(docs, rejected)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return without_rows(docs, lambda rows: exact_dedup.exact_duplicates(rows).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles."""
    return without_rows(docs, lambda rows: near_dedup.near_duplicates(rows).filter("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark items in them."""
    benchmark = read_table(spark, tables_dir, "benchmark")
    return without_rows(docs, lambda rows: decontaminate.contaminated(rows, benchmark))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document, with digests of the ids and of the decoded text."""
    return bpe.encode(docs, keep_ids=True)


STAGES = [("toxicity", drop_toxic), ("exact dedup", drop_copies), ("near dedup", drop_near_copies),
          ("benchmark decontamination", drop_benchmark_leaks), ("encoding", encode)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; what lies between them goes to the shared checkpoint folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
