"""An object store on any file system pyarrow can reach (local, HDFS, S3, GCS).

Objects are written, read and deleted on the executors, one object at a time and
in blocks; payloads never pass through the driver.  A write goes to a
hidden temporary name and is then renamed over the key, so a retried or killed
task never leaves a partial object at a key.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from statlake.session import ensure_python_tasks
from statlake.sinks.tables import filesystem_of, located

WRITTEN_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("md5", T.StringType()),
])
_WRITTEN_ARROW = pa.schema([("key", pa.string()), ("n_bytes", pa.int64()), ("md5", pa.string())])


def object_path(base: str, key: str) -> str:
    """Where the object with this key lies below ``base``.

    A key may begin with a scheme, as in ``http://host/name``; it is a folder of its own.
    """
    parts = re.sub("^([A-Za-z][A-Za-z0-9+.-]*:)//+", r"\1/", key).split("/")
    if any(part in ("", ".", "..") for part in parts) or "\\" in key:
        raise ValueError(f"object key would leave the store: {key!r}")
    return "/".join([base.rstrip("/"), *parts])


def put_stream(filesystem: pafs.FileSystem, path: str, blocks: Iterable[bytes]) -> tuple[int, str]:
    """Write blocks of bytes at ``path`` as they come; return their length and MD5.

    They go to a temporary sibling that is renamed at the end.  If a block fails to come or to be
    written, the sibling is removed and ``path`` stays as it was.
    """
    folder, _, name = path.rpartition("/")
    filesystem.create_dir(folder, recursive=True)
    temporary = f"{folder}/.{uuid.uuid4().hex}.tmp"
    size, digest = 0, hashlib.md5()
    try:
        with filesystem.open_output_stream(temporary, compression=None) as out:
            for block in blocks:
                out.write(block)
                size += len(block)
                digest.update(block)
        filesystem.move(temporary, path)
    except BaseException:
        if _is_stored(filesystem, temporary):
            filesystem.delete_file(temporary)
        raise
    return size, digest.hexdigest()


def _digest(filesystem: pafs.FileSystem, path: str) -> tuple[int, str]:
    """Length and MD5 of a stored object, read in blocks."""
    size, digest = 0, hashlib.md5()
    with filesystem.open_input_stream(path, compression=None) as stream:
        while block := stream.read(1 << 20):
            size += len(block)
            digest.update(block)
    return size, digest.hexdigest()


def _is_stored(filesystem: pafs.FileSystem, path: str) -> bool:
    return filesystem.get_file_info(path).type == pafs.FileType.File


def _writer(root: str, staging: str, replace: bool):
    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = filesystem_of(root)
        for batch in batches:
            done = []
            for key, content in zip(batch["key"], batch["content"], strict=True):
                key, content = key.as_py(), content.as_py() or b""
                path, source_key = object_path(base, key), None  # a key outside the store fails here
                if replace or not _is_stored(filesystem, path):
                    source_key = f"{staging}/{uuid.uuid4().hex}"
                    size, digest = put_stream(filesystem, object_path(base, source_key), [content])
                else:
                    size, digest = len(content), hashlib.md5(content).hexdigest()
                done.append({"key": key, "n_bytes": size, "md5": digest, "source_key": source_key})
            yield pa.RecordBatch.from_pylist(done, schema=_WRITTEN_ARROW.append(pa.field("source_key", pa.string())))
    return write_batches


def new_staging_folder() -> str:
    """A folder of a store, relative to its root, for the objects of one run that are not in place yet."""
    return f".staging/{uuid.uuid4().hex}"


def remove_staging_folder(root: str, staging: str) -> None:
    """Remove what is left of a folder that this run got from :func:`new_staging_folder`."""
    filesystem, base = filesystem_of(root)
    path = f"{base.rstrip('/')}/{staging}"
    if filesystem.get_file_info(path).type == pafs.FileType.Directory:
        filesystem.delete_dir(path)


def write_objects(objects: DataFrame, root: str, replace: bool = True) -> DataFrame:
    """Store every ``(key, content)`` row at ``root/key``, replacing what is there.

    All contents are written to a staging folder of the store first, and only then renamed to their keys.
    A run that fails before that changes no object and leaves no file.  Both steps run on the executors,
    so the number of objects is not bound by the driver.  Of several rows with one key, one stays.

    Without ``replace``, keys that hold an object already keep it untouched.
    Runs at once and returns the written keys with their length and MD5, kept
    in a reliable checkpoint so that the writes are not repeated by later
    actions.
    """
    ensure_python_tasks(objects.sparkSession)
    staging = new_staging_folder()
    schema = T.StructType([*WRITTEN_SCHEMA.fields, T.StructField("source_key", T.StringType())])
    try:
        written = (objects.select("key", "content").mapInArrow(_writer(located(root), staging, replace), schema)
                   .checkpoint(eager=True))
        move_objects(written.filter("source_key IS NOT NULL").dropDuplicates(["key"]), root)
    finally:
        remove_staging_folder(root, staging)
    return written.drop("source_key")


def _reader(root: str):
    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = filesystem_of(root)
        for batch in batches:
            found = []
            for key in batch.column("key").to_pylist():
                path = object_path(base, key)
                if _is_stored(filesystem, path):
                    size, digest = _digest(filesystem, path)
                    found.append({"key": key, "n_bytes": size, "md5": digest})
            yield pa.RecordBatch.from_pylist(found, schema=_WRITTEN_ARROW)
    return read_batches


def read_objects(keys: DataFrame, root: str) -> DataFrame:
    """Length and MD5 of the objects stored at the given keys (absent keys give no row)."""
    ensure_python_tasks(keys.sparkSession)
    return keys.select("key").mapInArrow(_reader(located(root)), WRITTEN_SCHEMA)


def _deleter(root: str, key_column: str):
    def delete_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = filesystem_of(root)
        for batch in batches:
            for key in batch.column(key_column).to_pylist():
                path = object_path(base, key)
                info = filesystem.get_file_info(path)
                if info.type == pafs.FileType.NotFound:
                    continue
                filesystem.delete_file(path)
                if filesystem.get_file_info(path).type != pafs.FileType.NotFound:
                    raise OSError(f"delete of {key!r} was refused")
            yield batch
    return delete_batches


def delete_objects(keys: DataFrame, root: str, key_column: str = "key") -> DataFrame:
    """Remove the objects at the given keys; an absent key is not an error.

    Runs at once; any refused delete fails the job.  Returns the input rows
    (each key is now absent), kept in a reliable checkpoint.
    """
    ensure_python_tasks(keys.sparkSession)
    deleted = keys.mapInArrow(_deleter(located(root), key_column), keys.schema)
    return deleted.checkpoint(eager=True)


def _mover(source_root: str, root: str):
    def move_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = filesystem_of(root)
        source_base = filesystem_of(source_root)[1]
        for batch in batches:
            for row in batch.select(["source_key", "key", "md5"]).to_pylist():
                source, target = object_path(source_base, row["source_key"]), object_path(base, row["key"])
                if (not _is_stored(filesystem, source) and _is_stored(filesystem, target)
                        and _digest(filesystem, target)[1] == row["md5"]):
                    continue  # moved by an earlier attempt of this task
                filesystem.create_dir(target.rpartition("/")[0], recursive=True)
                filesystem.move(source, target)
            yield batch
    return move_batches


def move_objects(moves: DataFrame, root: str, source_root: str | None = None) -> DataFrame:
    """Rename every ``source_key`` object over ``key`` (replacing it); runs at once.

    ``source_key`` lies below ``source_root``, which is ``root`` by default and on the same file system.
    ``md5`` is the object's digest: a source that is gone is no error if ``key`` holds
    that content already, so a repeated task or run ends well.
    """
    ensure_python_tasks(moves.sparkSession)
    moved = moves.mapInArrow(_mover(located(source_root or root), located(root)), moves.schema)
    return moved.checkpoint(eager=True)


def _stager(root: str):
    def stage_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = filesystem_of(root)
        for batch in batches:
            written = []
            for status, content, key in zip(batch["status"], batch["content"], batch["staged_key"], strict=True):
                if status.as_py() == 200:
                    path = object_path(base, key.as_py())
                    written.append(put_stream(filesystem, path, [content.as_py() or b""]))
                else:
                    written.append((None, None))
            kept = batch.drop_columns(["content"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array([n for n, _ in written], pa.int64()),
                 pa.array([digest for _, digest in written], pa.string())],
                names=[*kept.schema.names, "n_bytes", "md5"])
    return stage_batches


def stage_fetched(fetched: DataFrame, root: str) -> DataFrame:
    """Write the content of every status-200 row to its ``staged_key``; keep the metadata.

    Input columns: the caller's columns plus ``status``, ``content`` and
    ``staged_key``.  Output: the same rows without ``content``, plus ``n_bytes``
    and ``md5`` (null unless status is 200), in a reliable checkpoint.
    """
    fields = [f for f in fetched.schema.fields if f.name != "content"]
    schema = T.StructType(fields + [T.StructField("n_bytes", T.LongType()),
                                    T.StructField("md5", T.StringType())])
    ensure_python_tasks(fetched.sparkSession)
    return fetched.mapInArrow(_stager(located(root)), schema).checkpoint(eager=True)
