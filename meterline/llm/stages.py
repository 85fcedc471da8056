"""Tables that a job with several steps writes between them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from meterline.session import workspace

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Stages:
    """The stored steps of one run, in a new folder that all executors see. A lost executor costs one step."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.path, self.count = spark, workspace(spark, job), 0

    @property
    def newest(self) -> str:
        """Folder of the step stored last."""
        return f"{self.path}/{self.count}"

    def remove(self, folder: str) -> None:
        """Delete a folder that this run stored and that nothing reads any more."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def store(self, rows: DataFrame, by: str | None = None, apart: str | None = None) -> DataFrame:
        """Write ``rows`` and read them back. The step's shuffle files go as soon as it has ended.

        Rows stored ``by`` a column lie in buckets, so that later joins on it leave them where they are. Those with different
        values of the column ``apart`` lie in folders of their own.
        """
        self.count += 1
        path, before = self.newest, self.spark.conf.get(CLEANUP)
        self.spark.conf.set(CLEANUP, "true")
        try:
            if by is None:
                rows.write.partitionBy(*[apart] if apart else []).parquet(path)
            else:
                buckets, name = int(self.spark.conf.get("spark.sql.shuffle.partitions")), f"stage_{uuid.uuid4().hex}"
                rows.repartition(buckets, by).write.bucketBy(buckets, by).option("path", path).saveAsTable(name)
                return self.spark.table(name)
        finally:
            self.spark.conf.set(CLEANUP, before)
        return self.spark.read.schema(rows.schema).parquet(path)
