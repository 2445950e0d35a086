"""Exactly-once publishing of streaming results into versioned tables.

``foreachBatch`` may run a batch again after a failure.  Every writer here is
idempotent per batch: a batch's output goes to ``<table>/batch=<id>`` and is
skipped when that folder was already committed, and merged tables keep the
row of the greatest batch per key, so a replayed batch writes the same rows.

Keyed tables are compacted every few batches into ``<table>/compact=<id>``
(the latest row per key up to that batch), so that reading the current table
costs one compacted table plus the batches after it, not the whole history.
"""

from __future__ import annotations

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.sinks.tables import filesystem_of


def batch_folder(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/batch={batch_id:012d}"


def batch_committed(table_dir: str, batch_id: int) -> bool:
    filesystem, path = filesystem_of(batch_folder(table_dir, batch_id))
    return filesystem.get_file_info(f"{path}/_SUCCESS").type == pafs.FileType.File


def append_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one batch's rows once; a replay of a committed batch writes nothing."""
    if not batch_committed(table_dir, batch_id):
        df.write.mode("overwrite").parquet(batch_folder(table_dir, batch_id))


def read_batches(spark: SparkSession, table_dir: str, schema: str | None = None,
                 before: int | None = None) -> DataFrame | None:
    """All committed batch rows of a table, with a ``batch`` column; None when empty."""
    filesystem, path = filesystem_of(table_dir)
    if filesystem.get_file_info(path).type == pafs.FileType.NotFound:
        return None
    committed = [info.base_name for info in filesystem.get_file_info(pafs.FileSelector(path))
                 if info.type == pafs.FileType.Directory and info.base_name.startswith("batch=")
                 and filesystem.get_file_info(f"{info.path}/_SUCCESS").type == pafs.FileType.File]
    if before is not None:
        committed = [name for name in committed if int(name.split("=", 1)[1]) < before]
    if not committed:
        return None
    paths = [f"{table_dir.rstrip('/')}/{name}" for name in committed]
    reader = spark.read.option("basePath", table_dir)
    if schema is not None:
        reader = reader.schema(schema + ", batch bigint")
    return reader.parquet(*paths)


def read_last_batch(spark: SparkSession, table_dir: str, schema: str, before: int) -> DataFrame | None:
    """The rows of the last committed batch below ``before``; None when there is none."""
    earlier = [b for b in _committed(table_dir, "batch=") if b < before]
    return spark.read.schema(schema).parquet(batch_folder(table_dir, earlier[-1])) if earlier else None


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the greatest batch (keys may be null).

    A batch writes a key once, so columns can be picked one by one; numbers then need no sort.
    """
    others = [c for c in rows.columns if c not in keys and c != "batch"]
    return rows.groupBy(*keys).agg(*(F.max_by(c, "batch").alias(c) for c in others))


def _committed(table_dir: str, prefix: str) -> list[int]:
    filesystem, path = filesystem_of(table_dir)
    if filesystem.get_file_info(path).type == pafs.FileType.NotFound:
        return []
    ids = []
    for info in filesystem.get_file_info(pafs.FileSelector(path)):
        if (info.type == pafs.FileType.Directory and info.base_name.startswith(prefix)
                and filesystem.get_file_info(f"{info.path}/_SUCCESS").type
                == pafs.FileType.File):
            ids.append(int(info.base_name.split("=", 1)[1]))
    return sorted(ids)


def compact_folder(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/compact={batch_id:012d}"


def read_current(spark: SparkSession, table_dir: str, keys: list[str], schema: str,
                 upto: int | None = None) -> DataFrame | None:
    """The latest row per key: the newest compaction plus the batches written after it."""
    compactions = [c for c in _committed(table_dir, "compact=") if upto is None or c <= upto]
    base = compactions[-1] if compactions else None
    batches = [b for b in _committed(table_dir, "batch=")
               if (base is None or b > base) and (upto is None or b <= upto)]
    parts = []
    if base is not None:
        parts.append(spark.read.schema(schema).parquet(compact_folder(table_dir, base))
                     .withColumn("batch", F.lit(base).cast("bigint")))
    if batches:
        paths = [batch_folder(table_dir, b) for b in batches]
        parts.append(spark.read.schema(schema + ", batch bigint")
                     .option("basePath", table_dir).parquet(*paths))
    if not parts:
        return None
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return latest_per_key(rows, keys)


def maybe_compact(spark: SparkSession, table_dir: str, keys: list[str], schema: str,
                  batch_id: int, every: int = 10) -> None:
    """Every ``every`` batches, write the current table as a compaction (once per batch)."""
    if batch_id == 0 or batch_id % every != 0:
        return
    filesystem, path = filesystem_of(compact_folder(table_dir, batch_id))
    if filesystem.get_file_info(f"{path}/_SUCCESS").type == pafs.FileType.File:
        return
    current = read_current(spark, table_dir, keys, schema, upto=batch_id)
    if current is not None:
        current.write.mode("overwrite").parquet(compact_folder(table_dir, batch_id))
