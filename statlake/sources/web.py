"""Where the mirror's files come from: the web, or a table standing in for it.

Both sources answer the same question for a DataFrame of URLs: what status and
bytes each one returns.  ``status`` is null when a URL cannot be reached at
all; ``content`` is only meaningful for status 200.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statlake.operators.joins import join_checked
from statlake.session import ensure_python_tasks
from statlake.sinks.objects import object_path, put_stream, stage_fetched
from statlake.sinks.tables import filesystem_of, located


class TableWeb:
    """Responses looked up in a table ``(url, status, content)``, one row per URL."""

    def __init__(self, responses: DataFrame):
        self.responses = responses.select("url", F.col("status").cast("int").alias("status"),
                                          "content")

    def statuses(self, urls: DataFrame) -> DataFrame:
        """``urls`` with the status each URL returns (null when it is not served)."""
        return urls.join(self.responses.select("url", "status"), "url", "left")

    def fetch(self, urls: DataFrame) -> DataFrame:
        """``urls`` with status and content; the bytes of other URLs are not moved."""
        urls = urls.checkpoint()
        served = join_checked(self.responses, urls.select("url").distinct(), ["url"], "left_semi")
        return urls.join(served, "url", "left")

    def store(self, urls: DataFrame, root: str) -> DataFrame:
        """Store what each URL serves at its ``staged_key``; see :meth:`HttpWeb.store`."""
        return stage_fetched(self.fetch(urls).select(*urls.columns, "status", "content"), root)


class _Unreachable(Exception):
    """A request that failed on the network's side."""


def _blocks_of(response, ends: float) -> Iterator[bytes]:
    """A response's body in blocks; fails if it is cut short or still arriving at time ``ends``."""
    import http.client

    try:
        while block := response.read1(1 << 16):
            yield block
            if time.monotonic() > ends:
                raise _Unreachable("the response takes too long")
    except (OSError, ValueError, http.client.HTTPException) as error:
        raise _Unreachable from error
    if getattr(response, "length", None):
        raise _Unreachable("the response was cut short")


class HttpWeb:
    """Live HTTP(S) fetches on the executors.

    ``max_concurrency`` bounds the number of requests in flight: the URLs are
    spread over that many partitions and each task fetches one URL at a time.
    ``timeout`` (seconds) ends a request that hangs or drips; such a URL gets a null
    status and fails its directory's sync.  ``file://`` URLs are refused unless
    ``allow_file_scheme`` is set, so a link on a remote page cannot read an
    executor's files.
    """

    def __init__(self, timeout: float = 30.0, max_concurrency: int = 16,
                 headers: dict[str, str] | None = None, allow_file_scheme: bool = False):
        self.timeout = timeout
        self.max_concurrency = max_concurrency
        self.headers = dict(headers or {})
        self.allow_file_scheme = allow_file_scheme

    def _requester(self) -> Callable:
        """A function that requests a URL and passes the blocks of a good response to ``take``.

        It returns the status and what ``take`` returned; null where there is no such thing.
        """
        timeout, headers, allow_file = self.timeout, self.headers, self.allow_file_scheme

        def request(url: str | None, take: Callable):
            import http.client
            import urllib.error
            import urllib.parse
            import urllib.request

            scheme = (url or "").split(":", 1)[0].lower()
            if not (scheme in ("http", "https") or (scheme == "file" and allow_file)):
                return None, None
            ends = time.monotonic() + timeout
            try:
                # Characters that a request line cannot hold; escapes in the URL stay as they are.
                address = urllib.parse.quote(url, safe="%/:=&?~#+!$,;'@()*[]")
                response = urllib.request.urlopen(urllib.request.Request(address, headers=headers), timeout=timeout)
            except urllib.error.HTTPError as error:
                return error.code, None
            except (OSError, ValueError, http.client.HTTPException):
                return None, None
            with response:
                try:
                    status = getattr(response, "status", None) or 200
                    return status, take(_blocks_of(response, ends)) if status == 200 else None
                except _Unreachable:
                    return None, None
        return request

    def _map(self, urls: DataFrame, answer: Callable, fields: list[tuple[str, T.DataType, pa.DataType]]) -> DataFrame:
        """``urls`` with the fields that ``answer`` returns for each row, one request at a time for each task."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k, row in enumerate(batch.to_pylist()):  # one file at a time leaves the task
                    values = [pa.array([v], kind) for v, (_, _, kind) in zip(answer(row), fields, strict=True)]
                    yield pa.RecordBatch.from_arrays([*batch.slice(k, 1).columns, *values],
                                                     [*batch.schema.names, *(name for name, _, _ in fields)])

        schema = T.StructType([*urls.schema.fields, *(T.StructField(name, kind) for name, kind, _ in fields)])
        ensure_python_tasks(urls.sparkSession)
        return urls.repartition(self.max_concurrency).mapInArrow(run, schema)

    def fetch(self, urls: DataFrame) -> DataFrame:
        """``urls`` with status and content, fetched at most ``max_concurrency`` at a time.

        Downloaded bytes stay in the task that fetched them.  Every body becomes one cell; use
        :meth:`store` for large files.
        """
        request = self._requester()
        return self._map(urls, lambda row: request(row["url"], b"".join),
                         [("status", T.IntegerType(), pa.int32()), ("content", T.BinaryType(), pa.binary())])

    def store(self, urls: DataFrame, root: str) -> DataFrame:
        """Stream what each URL serves to its ``staged_key`` below ``root``, holding one block at a time.

        Runs at once and returns ``urls`` with status, n_bytes and md5 (null unless the status is 200) in a
        reliable checkpoint.  A response that breaks off leaves no object.
        """
        request, place = self._requester(), located(root)

        def answer(row):
            filesystem, base = filesystem_of(place)
            path = object_path(base, row["staged_key"])
            status, written = request(row["url"], lambda blocks: put_stream(filesystem, path, blocks))
            return status, *(written or (None, None))

        return self._map(urls, answer, [("status", T.IntegerType(), pa.int32()), ("n_bytes", T.LongType(), pa.int64()),
                                        ("md5", T.StringType(), pa.string())]).checkpoint()

    def statuses(self, urls: DataFrame) -> DataFrame:
        """``urls`` with the status each URL returns (fetches them)."""
        return self.fetch(urls).drop("content")
