"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.session import path_exists, read_partitioned_parquet


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows under ``batch_id=<n>``; a replayed batch replaces its own folder only."""
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
            .partitionBy("batch_id").parquet(path)
    finally:
        spark.conf.set(key, before)


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows written by earlier batches (all of them, or those with ``batch_id < before``)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema + ", batch_id long")
    df = read_partitioned_parquet(spark, path, schema + ", batch_id string").withColumn("batch_id", F.col("batch_id").cast("long"))
    return df.where(F.col("batch_id") < before) if before is not None else df


def latest_per_key(log: DataFrame, key: list[str], value_cols: list[str]) -> DataFrame:
    """The newest value of each key in a log of batch outputs (greatest ``batch_id`` wins)."""
    best = F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("v")
    return log.groupBy(*key).agg(best).select(*key, *[F.col(f"v.{c}").alias(c) for c in value_cols])


def run_to_end(query) -> None:
    """Block until an available-now query has processed everything, then surface any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
