"""Versioned Parquet tables: each write is a new complete version folder.

Plain Parquet has no in-place ``MERGE``.  A table here is a folder of version
folders ``v-<sequence>-<id>``; Spark's commit protocol writes ``_SUCCESS`` only
when a version is complete, and readers take the newest complete version.  A
failed or retried write therefore never changes what readers see, and old
versions stay until an operator prunes them.  One writer per table is assumed.

A merged table (:func:`merge_latest`) is split into buckets by key.  A version holds
only the buckets it changed, and a small file in it names the version that holds each of
the others, which must therefore be kept as long as it is named.
"""

from __future__ import annotations

import json
import re
import time
import uuid

from pyarrow import fs as pafs
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = "_buckets.json"


def pyarrow_uri(path: str, default_fs: str = "file:///") -> str:
    """``path`` as pyarrow names the place that Spark means by it.

    A path without a scheme lies on ``default_fs``; Spark's ``s3a`` and ``s3n`` are ``s3`` here.
    """
    if not re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", path) and not default_fs.startswith("file:"):
        if not path.startswith("/"):
            raise ValueError(f"a relative path is unclear on {default_fs}: {path!r}")
        path = default_fs.rstrip("/") + path
    return re.sub(r"^s3[an]://", "s3://", path)


def located(path: str) -> str:
    """:func:`pyarrow_uri` with the cluster's default file system.

    Tasks cannot ask for that setting, so the driver calls this before it sends them a path.
    """
    context = SparkContext._active_spark_context
    if context is None:
        return pyarrow_uri(path)
    return pyarrow_uri(path, context._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///")


def filesystem_of(path: str) -> tuple[pafs.FileSystem, str]:
    """A pyarrow file system and the path within it (local paths and URIs)."""
    from statlake.session import local_path

    uri = located(path)
    if "://" in uri and not uri.startswith("file:"):
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), local_path(uri)


def new_version_name() -> str:
    """A version folder name that sorts after every earlier one."""
    return f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def complete_versions(path: str, prefix: str = "v-") -> list[str]:
    """Names of the committed versions below a table folder, oldest first."""
    filesystem, root = filesystem_of(path)
    if filesystem.get_file_info(root).type == pafs.FileType.NotFound:
        return []
    names = []
    for info in filesystem.get_file_info(pafs.FileSelector(root)):
        if info.type == pafs.FileType.Directory and info.base_name.startswith(prefix):
            marker = filesystem.get_file_info(f"{info.path}/_SUCCESS")
            if marker.type == pafs.FileType.File:
                names.append(info.base_name)
    return sorted(names)


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new complete version of the table at ``path``; return its folder."""
    target = f"{path.rstrip('/')}/{new_version_name()}"
    df.write.mode("errorifexists").parquet(target)
    return target


def _buckets_of(path: str, version: str) -> dict | None:
    """Of a version of a merged table, the number of buckets and the version that holds each one."""
    filesystem, root = filesystem_of(f"{path.rstrip('/')}/{version}/{BUCKETS}")
    if filesystem.get_file_info(root).type == pafs.FileType.NotFound:
        return None
    with filesystem.open_input_stream(root) as stored:
        return json.loads(stored.read())


def _bucket_paths(path: str, held: dict[str, str], numbers=None) -> list[str]:
    return [f"{path.rstrip('/')}/{version}/bucket={n}" for n, version in held.items()
            if numbers is None or int(n) in numbers]


def read_newest_version(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The newest complete version of a table, or None when it has none."""
    versions = complete_versions(path)
    if not versions:
        return None
    buckets = _buckets_of(path, versions[-1])
    if buckets is None:
        paths = [f"{path.rstrip('/')}/{versions[-1]}"]
    else:
        paths = _bucket_paths(path, buckets["held_by"])
        schema = schema or T.StructType.fromJson(buckets["schema"])
    if not paths:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)


def merge_latest(spark: SparkSession, updates: DataFrame, path: str, keys: list[str],
                 order: str, buckets: int = 64, unique: bool = False) -> str:
    """Upsert ``updates`` into the table at ``path``: per key the row with the greatest ``order``.

    Only the buckets that hold a key of ``updates`` are read and written again.  ``buckets`` counts
    when the table is made; a bucket may be larger than a task's memory, as adaptive execution
    splits large ones over several tasks.  With ``unique``, ``updates`` have one row per key already, which saves
    grouping them again.  Merging the same rows again gives an equal table, and applying batches
    in ``order`` gives the same table as one merge.  Returns the new version's folder.
    """
    versions = complete_versions(path)
    earlier = _buckets_of(path, versions[-1]) if versions else None
    held = dict(earlier["held_by"]) if earlier else {}
    count = earlier["count"] if earlier else buckets
    others = [c for c in updates.columns if c not in keys]

    def winners(rows: DataFrame) -> DataFrame:
        best = F.max_by(F.struct(*others), F.col(order))
        return rows.groupBy(*keys).agg(best.alias("_w")).select(*keys, "_w.*")

    bucket = F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int")
    merged = updates if unique else winners(updates)
    if versions:
        merged = merged.checkpoint()
        if earlier:
            touched = {row.n for row in merged.select(bucket.alias("n")).distinct().toLocalIterator()}
            current = _bucket_paths(path, held, touched)
        else:  # a table written whole gets its buckets now
            current = [f"{path.rstrip('/')}/{versions[-1]}"]
        if current:
            merged = winners(spark.read.schema(updates.schema).parquet(*current).unionByName(merged))
    name = new_version_name()
    target = f"{path.rstrip('/')}/{name}"
    (merged.withColumn("bucket", bucket).hint("rebalance", F.col("bucket")).sortWithinPartitions("bucket", *keys)
     .write.mode("errorifexists").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .partitionBy("bucket").parquet(target))

    filesystem, root = filesystem_of(target)
    filesystem.create_dir(root, recursive=True)
    written = [info.base_name for info in filesystem.get_file_info(pafs.FileSelector(root))]
    held |= {folder.removeprefix("bucket="): name for folder in written if folder.startswith("bucket=")}
    with filesystem.open_output_stream(f"{root}/{BUCKETS}") as out:
        out.write(json.dumps({"count": count, "held_by": held, "schema": updates.schema.jsonValue()}).encode())
    with filesystem.open_output_stream(f"{root}/_SUCCESS"):
        pass  # the version counts from here on
    return target
