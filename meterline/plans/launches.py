"""Launch documents landed with a declared nested schema: the derived payload table, the
flattened root table, child tables of arrays, row ids linking them, and the current
version of each launch across loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.operators.nested import child_rows, flatten, row_id
from meterline.session import workspace
from meterline.sources.tables import read_table

ROOT_TABLE = "launches"
ROOT_SCALARS = ["id", "load_id", "fetched_at", "flight_number", "name", "date_utc", "date_precision", "success",
                "upcoming", "rocket"]
CORE_FIELDS = ["core", "flight", "gridfins", "legs", "reused", "landing_attempt", "landing_success", "landing_type"]
LATEST_COLUMNS = ["id", "load_id", "fetched_at", "flight_number", "success", "details"]


def launch_payloads(launches: DataFrame) -> DataFrame:
    """One row per payload id of each launch row, with the launch id, flight number and load."""
    return launches.select(F.explode("payloads").alias("id"), F.col("id").alias("launch_id"), "flight_number",
                           "load_id")


def flatten_launches(launches: DataFrame) -> DataFrame:
    """The root table: scalars copied, ``links`` flattened to ``links__...`` columns, arrays left out."""
    links = launches.schema["links"].dataType
    return launches.select(*ROOT_SCALARS, *flatten(links, ["links"]), "details")


def core_children(launches: DataFrame) -> DataFrame:
    rows = child_rows(launches, F.col("cores"), [F.col("id").alias("launch_id"), "load_id"])
    return rows.select("launch_id", "load_id", "list_idx", *[F.col(f"element.{f}").alias(f) for f in CORE_FIELDS])


def scalar_children(launches: DataFrame, fields=("payloads", "crew")) -> DataFrame:
    """Elements of several scalar arrays with their positions, in one pass over the launches."""
    arrays = F.array(*[F.struct(F.lit(f"{ROOT_TABLE}__{name}").alias("table_name"),
                                F.col(name).cast("array<string>").alias("elements")) for name in fields])
    rows = launches.select(F.col("id").alias("launch_id"), "load_id", F.explode(arrays).alias("child")) \
        .select("child.table_name", "launch_id", "load_id", F.posexplode("child.elements").alias("list_idx", "value"))
    return rows.withColumn("list_idx", F.col("list_idx").cast("long"))


def launch_row_ids(launches: DataFrame, fields=("payloads", "crew", "cores")) -> DataFrame:
    """Root and child rows with ``row_id`` fixed by (table, launch id, load id, position),
    the parent's id for children, and the root's id."""
    def places(name: str):
        table = F.lit(f"{ROOT_TABLE}__{name}").alias("table_name")
        return F.coalesce(F.transform(name, lambda _, i: F.struct(table, i.cast("long").alias("list_idx"))), F.array())

    root = F.array(F.struct(F.lit(ROOT_TABLE).alias("table_name"), F.lit(None).cast("long").alias("list_idx")))
    rows = launches.select(F.col("id").alias("launch_id"), "load_id",
                           F.explode(F.concat(root, *map(places, fields))).alias("row")).select("launch_id", "load_id", "row.*")
    root_id = row_id(F.lit(ROOT_TABLE), F.col("launch_id"), F.col("load_id"), F.lit(None))
    return rows.select("table_name", "launch_id", "load_id", "list_idx",
                       row_id(F.col("table_name"), F.col("launch_id"), F.col("load_id"), F.col("list_idx")).alias("row_id"),
                       F.when(F.col("list_idx").isNotNull(), root_id).alias("parent_id"), root_id.alias("root_id"))


def latest_versions(launches: DataFrame) -> DataFrame:
    """One row per launch id: the version with the greatest fetched_at, then the greatest load_id."""
    best = F.max(F.struct("fetched_at", "load_id", *[c for c in LATEST_COLUMNS if c not in ("fetched_at", "load_id")]))
    return launches.groupBy("id").agg(best.alias("v")).select(*[F.col(f"v.{c}").alias(c) if c != "id" else "id"
                                                               for c in LATEST_COLUMNS])


def version_changes(launches: DataFrame) -> DataFrame:
    """Per launch id, each version whose ``success`` or ``details`` differs from the previous one.

    Versions are the distinct (id, load) rows ordered by fetched time, then load id; the
    first version of an id is not a change. Nulls compare as values. An id recurs in a
    handful of loads, so the per-id window sorts a few rows.
    """
    versions = launches.select("id", "load_id", "fetched_at", "success", "details").dropDuplicates(["id", "load_id"])
    w = Window.partitionBy("id").orderBy("fetched_at", "load_id")
    prev = (versions.withColumn("previous_load_id", F.lag("load_id").over(w))
            .withColumn("previous_success", F.lag("success").over(w))
            .withColumn("_prev_details", F.lag("details").over(w)))
    success_changed = ~F.col("success").eqNullSafe(F.col("previous_success"))
    details_changed = ~F.col("details").eqNullSafe(F.col("_prev_details"))
    return (prev.where(F.col("previous_load_id").isNotNull() & (success_changed | details_changed))
            .select("id", "load_id", "fetched_at", "previous_load_id", "success", "previous_success",
                    details_changed.alias("details_changed")))


def upsert_current(current: DataFrame, arriving: DataFrame) -> DataFrame:
    """Merge arriving versions into the current table: an id's newer version replaces the older one."""
    both = current.select(*LATEST_COLUMNS).unionByName(arriving.select(*LATEST_COLUMNS))
    return latest_versions(both)


def run_launch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return launch_payloads(read_table(spark, data_dir, "launch_docs"))


def run_nested_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_launches(read_table(spark, data_dir, "launch_docs"))


def run_nested_child_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    return core_children(read_table(spark, data_dir, "launch_docs"))


def run_nested_scalar_children(spark: SparkSession, data_dir: str) -> DataFrame:
    return scalar_children(read_table(spark, data_dir, "launch_docs"))


def run_nested_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return launch_row_ids(read_table(spark, data_dir, "launch_docs"))


def run_launch_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return version_changes(read_table(spark, data_dir, "launch_docs"))


def run_launch_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each load in turn to the stored current table (upsert by id), then read it."""
    docs = read_table(spark, data_dir, "launch_docs")
    path = workspace(spark, "launch-current") + "/current"
    empty = spark.createDataFrame([], docs.select(*LATEST_COLUMNS).schema)
    upsert_current(empty, docs).write.parquet(path)
    return spark.read.parquet(path)


LAUNCH_PAYLOADS_SQL = """
select unnest(payloads) as id, id as launch_id, flight_number, load_id from launch_docs
"""

NESTED_FLATTEN_SQL = """
select id, load_id, fetched_at, flight_number, name, date_utc, date_precision, success, upcoming, rocket,
       links.patch.small as links__patch__small, links.patch.large as links__patch__large,
       links.webcast as links__webcast, links.article as links__article, links.wikipedia as links__wikipedia,
       details
from launch_docs
"""

NESTED_CHILD_CORES_SQL = """
select id as launch_id, load_id, (i - 1)::bigint as list_idx, cores[i].core as core, cores[i].flight as flight,
       cores[i].gridfins as gridfins, cores[i].legs as legs, cores[i].reused as reused,
       cores[i].landing_attempt as landing_attempt, cores[i].landing_success as landing_success,
       cores[i].landing_type as landing_type
from (select *, unnest(range(1, len(cores) + 1)) as i from launch_docs where len(cores) > 0)
"""

NESTED_SCALAR_CHILDREN_SQL = """
select 'launches__payloads' as table_name, id as launch_id, load_id, (i - 1)::bigint as list_idx, payloads[i] as value
from (select *, unnest(range(1, len(payloads) + 1)) as i from launch_docs where len(payloads) > 0)
union all
select 'launches__crew', id, load_id, (i - 1)::bigint, crew[i]
from (select *, unnest(range(1, len(crew) + 1)) as i from launch_docs where len(crew) > 0)
"""

LAUNCH_LATEST_STATE_SQL = """
select id, load_id, fetched_at, flight_number, success, details from (
  select *, row_number() over (partition by id order by fetched_at desc, load_id desc) as k
  from (select distinct * from launch_docs)) where k = 1
"""

LAUNCH_VERSION_CHANGES_SQL = """
with v as (select distinct on (id, load_id) id, load_id, fetched_at, success, details from launch_docs),
p as (select *, lag(load_id) over w as previous_load_id, lag(success) over w as previous_success,
             lag(details) over w as prev_details
      from v window w as (partition by id order by fetched_at, load_id))
select id, load_id, fetched_at, previous_load_id, success, previous_success,
       details is distinct from prev_details as details_changed
from p
where previous_load_id is not null
  and (success is distinct from previous_success or details is distinct from prev_details)
"""
