"""Session construction and the shared work folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "meterline", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC wall clock, AQE and skew handling on.

    On a large cluster leave ``shuffle_partitions`` high (a few per core) and let AQE
    coalesce small shuffle outputs and split skewed ones; scans keep Spark's default
    128 MB file splits, so tasks stay small whatever the table size.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage; jobs never fall back to a
    machine-local folder there. In local mode, when nothing is configured, a fresh
    temporary folder is made and registered so that tests can run.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="meterline-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, job_name: str) -> str:
    """A new folder for one run of a job, under the shared root. Never reused."""
    return f"{shared_root(spark)}/meterline/{job_name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def folder_names(spark: SparkSession, path: str) -> set[str]:
    """Names of what lies in the folder ``path``; none if it does not exist."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "*")
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p) or []
    return {status.getPath().getName() for status in found}


def read_partitioned_parquet(spark: SparkSession, path: str, schema=None):
    """Parquet folder whose partition values stay strings (``1674445100.000002`` is a load id, not a number)."""
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    before = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    finally:
        spark.conf.set(key, before)
