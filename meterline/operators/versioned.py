"""A small keyed summary kept as numbered, committed versions under one folder.

Each write goes to a new ``version=N`` folder and counts only once Spark has committed
it (its ``_SUCCESS`` marker exists); readers take the newest committed version. A run
that fails midway leaves the previous version current, and nothing is overwritten in
place, so a summary can be rewritten from data read out of itself.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION = re.compile(r"^version=(\d+)$")


class VersionedSummary:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, fmt: str = "csv",
                 options: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.fmt = fmt
        self.options = {"header": "true"} if fmt == "csv" and options is None else (options or {})

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def _versions(self) -> tuple[list[int], list[int]]:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return [], []
        every, committed = [], []
        for status in fs.listStatus(root):
            m = _VERSION.match(status.getPath().getName())
            if not m:
                continue
            n = int(m.group(1))
            every.append(n)
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                committed.append(n)
        return sorted(every), sorted(committed)

    def current_path(self) -> str | None:
        _, committed = self._versions()
        return f"{self.root}/version={committed[-1]:08d}" if committed else None

    def read(self) -> DataFrame:
        """The newest committed version; an empty frame with the schema when there is none."""
        path = self.current_path()
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.format(self.fmt).schema(self.schema).options(**self.options).load(path)

    def write(self, df: DataFrame) -> str:
        every, _ = self._versions()
        path = f"{self.root}/version={(every[-1] + 1 if every else 1):08d}"
        df.write.format(self.fmt).options(**self.options).mode("errorifexists").save(path)
        return path
