"""Fetching remote files on executors and landing their bytes on shared storage.

A manifest DataFrame (``feed, asset, partition_key, url, path``) is fetched with ``mapInPandas``: each task opens its
URLs with the standard library opener (``http``, ``https``, ``file`` and ``data`` URLs) and, for an HTTP 200 answer only,
copies the bytes piece by piece to a temporary name beside the target, which is then moved into place. A file of any
size therefore needs little memory, and a landing that breaks off leaves the earlier file whole. Rows that name the
same URL and path share one download. Paths may be on any
file system that PyArrow opens by its URI, such as ``s3://``, ``gs://``, ``hdfs://`` or a mounted folder.
"""

from __future__ import annotations

import sys
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Code of this module runs in Python workers; ship it by value so executors need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MANIFEST = ["feed", "asset", "partition_key", "url", "path"]
DOWNLOAD_SCHEMA = "url string, path string, http_status int, bytes long, landed boolean, error string"
STATUS_SCHEMA = f"feed string, asset string, partition_key string, {DOWNLOAD_SCHEMA}"
PIECE = 1 << 20  # bytes that are held at once


def month_of_key(partition_key: Column) -> Column:
    """``YYYY-MM-01`` partition key -> ``YYYY-MM`` month label."""
    return F.date_format(F.to_date(partition_key), "yyyy-MM")


def open_url(url: str, timeout: float = 60.0) -> tuple[int, BinaryIO | None]:
    """Open a URL; returns (status, stream). HTTP errors come back as their status, not raised."""
    try:
        found = urllib.request.urlopen(url, timeout=timeout)
        return getattr(found, "status", None) or 200, found
    except urllib.error.HTTPError as err:
        return err.code, None


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def land(path: str, stream: BinaryIO) -> int:
    """Copy a stream to ``path``, which changes only once all bytes have arrived; returns their number."""
    store, target = file_system(path)
    store.create_dir(target.rpartition("/")[0], recursive=True)
    temporary, size = f"{target}.part-{uuid.uuid4().hex}", 0
    try:
        with store.open_output_stream(temporary) as out:
            while piece := stream.read(PIECE):
                size += out.write(piece)
        store.move(temporary, target)
    except BaseException:
        if store.get_file_info(temporary).type != fs.FileType.NotFound:
            store.delete_file(temporary)
        raise
    return size


def _fetcher(opener: Callable[[str], tuple[int, BinaryIO | None]]):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                status, size, error = None, None, None
                try:
                    status, stream = opener(row.url)
                    if status == 200:
                        with stream:
                            size = land(row.path, stream)
                    else:
                        error = f"HTTP {status}"
                except Exception as exc:  # network failures are reported per file, not fatal
                    error = f"{type(exc).__name__}: {exc}"
                out.append((*row, status, size, size is not None, error))
            yield pd.DataFrame(out, columns=["url", "path", "http_status", "bytes", "landed", "error"])
    return fetch


def fetch_files(manifest: DataFrame, opener: Callable[[str], tuple[int, BinaryIO | None]] = open_url) -> DataFrame:
    """Fetch the URL of every manifest row on the executors, once for each path, and land 200 answers; one status row each."""
    rows = manifest.select(*MANIFEST)
    downloads = rows.select("url", "path").distinct().repartition(max(1, rows.sparkSession.sparkContext.defaultParallelism)) \
        .mapInPandas(_fetcher(opener), DOWNLOAD_SCHEMA).withColumnsRenamed({"url": "from", "path": "to"})
    return rows.join(downloads, F.col("url").eqNullSafe(F.col("from")) & F.col("path").eqNullSafe(F.col("to"))).drop("from", "to")
