"""Timing-run reports: the fastest run of each sweep, masked run rows, mean extract times.

A run logged twice appears as identical rows with the same run id; they are collapsed
first. Per-sweep minima come from a grouped aggregate joined back, not a window, so a
sweep holding many rows is pre-aggregated on the map side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.sources.tables import read_table

MEASURES = ["extract_workers", "normalize_workers", "load_workers", "buffer_max_items", "execution_time"]


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per run id (repeat rows of a run are copies)."""
    return runs.dropDuplicates(["run_id"])


def sweep_minimum(runs: DataFrame) -> DataFrame:
    return (runs.where(F.col("execution_time").isNotNull())
            .groupBy("sweep_id").agg(F.min("execution_time").alias("best_time")))


def best_combination(runs: DataFrame) -> DataFrame:
    """Per sweep the fastest run; ties go to the earliest start, then the smallest run id."""
    ordered = F.min(F.struct("execution_time", "started_at", "run_id", "phase", "extract_workers",
                             "normalize_workers", "load_workers", "buffer_max_items")).alias("b")
    best = distinct_runs(runs).where(F.col("execution_time").isNotNull()).groupBy("sweep_id").agg(ordered)
    return best.select("sweep_id", "b.phase", "b.run_id", "b.extract_workers", "b.normalize_workers",
                       "b.load_workers", "b.buffer_max_items", "b.execution_time")


def masked_rows(runs: DataFrame) -> DataFrame:
    """Every row kept; measurements blanked unless the row ties its sweep's fastest time."""
    best = sweep_minimum(runs)
    j = runs.join(best, "sweep_id", "left")
    keep = F.col("execution_time").isNotNull() & (F.col("execution_time") == F.col("best_time"))
    return j.select("run_id", "sweep_id", "phase",
                    *[F.when(keep, F.col(c)).alias(c) for c in MEASURES])


def extract_by_workers(runs: DataFrame) -> DataFrame:
    """Mean and minimum extract time per buffer size and worker count across sweeps."""
    ext = distinct_runs(runs.where(F.col("phase") == "extract"))
    return (ext.groupBy("buffer_max_items", "extract_workers")
            .agg(F.count(F.lit(1)).alias("runs"), F.avg("execution_time").alias("mean_time"),
                 F.min("execution_time").alias("min_time")))


def run_timing_best_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_combination(read_table(spark, data_dir, "run_timings"))


def run_timing_masked_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return masked_rows(read_table(spark, data_dir, "run_timings"))


def run_extract_timing_by_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_by_workers(read_table(spark, data_dir, "run_timings"))


TIMING_BEST_COMBINATION_SQL = """
with r as (select distinct * from run_timings where execution_time is not null),
b as (select *, row_number() over (partition by sweep_id order by execution_time, started_at, run_id) as k from r)
select sweep_id, phase, run_id, extract_workers, normalize_workers, load_workers, buffer_max_items, execution_time
from b where k = 1
"""

TIMING_MASKED_ROWS_SQL = """
with m as (select sweep_id, min(execution_time) as best from run_timings group by 1)
select r.run_id, r.sweep_id, r.phase,
  case when r.execution_time = m.best then r.extract_workers end as extract_workers,
  case when r.execution_time = m.best then r.normalize_workers end as normalize_workers,
  case when r.execution_time = m.best then r.load_workers end as load_workers,
  case when r.execution_time = m.best then r.buffer_max_items end as buffer_max_items,
  case when r.execution_time = m.best then r.execution_time end as execution_time
from run_timings r left join m on r.sweep_id = m.sweep_id
"""

EXTRACT_TIMING_BY_WORKERS_SQL = """
with r as (select distinct * from run_timings where phase = 'extract')
select buffer_max_items, extract_workers, count(distinct run_id)::bigint as runs,
       avg(execution_time) as mean_time, min(execution_time) as min_time
from r group by 1, 2
"""
