"""Exact deduplication of texts that stays balanced when one text fills much of the corpus.

Copies are combined in three steps, each of which groups by the whole normalised
text and not only by its digest:

1. every task reduces its own rows to one per text (a partial aggregation);
2. these rows meet in ``SALTS`` groups per digest, so no single task receives
   what all tasks hold of a frequent text;
3. the winners of the salts are combined into one row per text.

Only digests travel when documents look up the group they belong to.  Two texts
with one SHA-256 digest would stop the job rather than merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.sources.tables import read_table

SALTS = 16

#: The same result in SQL, for small tables: one window over the normalised text.
EXACT_DUPLICATES_SQL = r"""
WITH d AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS t
           FROM documents)
SELECT doc_id, min(doc_id) OVER (PARTITION BY t) AS keep_id,
       count(*) OVER (PARTITION BY t) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY t) AS kept, sha256(t) AS text_sha256
FROM d
"""


def _normalised(docs: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return docs.select("doc_id", text.alias("text")).withColumn("text_sha256", F.sha2("text", 256))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after each run of ASCII white space became one
    space; a null text counts as empty.  The smallest doc_id of a group stays.
    Rows that repeat a doc_id count each in group_size and share its verdict; a
    null doc_id is kept only if its group has no other id.  Other columns are ignored.
    """
    texts = _normalised(docs)
    salted = (texts.withColumn("_salt", F.spark_partition_id() % SALTS)
              .groupBy("text_sha256", "_salt", "text")
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n")))
    groups = (salted.repartition("text_sha256").groupBy("text_sha256", "text")
              .agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("n"))
              .groupBy("text_sha256")
              .agg(F.min("keep_id").alias("keep_id"), F.max("n").alias("group_size"),
                   F.count(F.lit(1)).alias("texts")))
    one_text = F.when(F.col("texts") > 1, F.raise_error(F.lit("two texts share a SHA-256 digest"))
                      .cast("long")).otherwise(F.col("group_size"))
    # Dealt anew, so that both sides of the join are plain shuffles, which Spark splits at a frequent text.
    groups = groups.select("text_sha256", "keep_id", one_text.alias("group_size")).repartition("keep_id")
    return (texts.select("doc_id", "text_sha256").join(groups, "text_sha256")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def exact_document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays and the size of its group."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
