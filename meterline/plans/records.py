"""Reports that follow REST documents across loads or join their collections."""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Context, Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions import jsonkinds as J
from meterline.operators.committed import CommittedTables
from meterline.plans.api import USABLE_DOCS_SQL, documents, load_status, replace_load
from meterline.session import workspace
from meterline.sources.tables import read_table

VERSION = "collection string, id string, version long, valid_from string, valid_to string, value string, body string"
LOADS = "collection string, load_id string, number long"
#: Collection and field that refer to documents, the collection they are in, and whether the field is an array.
LINKS = [("launches", "rocket", "rockets", False), ("launches", "crew", "crew", True), ("crew", "launches", "launches", True)]


def json_value(v: object) -> str:
    """A text that two JSON values share exactly if they are equal: keys in order, numbers by value."""
    if isinstance(v, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{json_value(v[k])}" for k in sorted(v)) + "}"
    if isinstance(v, list):
        return "[" + ",".join(map(json_value, v)) + "]"
    if isinstance(v, Decimal):
        return str(v.normalize(Context(prec=max(1, len(v.as_tuple().digits))))) if v else "0"
    return json.dumps(v)


@F.pandas_udf(T.StringType())
def same_value(bodies: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """``json_value`` of JSON texts, which built-in functions have no form of."""
    for texts in bodies:
        yield texts.map(lambda t: json_value(json.loads(t, parse_int=Decimal, parse_float=Decimal)))


def history(store: CommittedTables) -> DataFrame:
    """All versions of all documents so far."""
    return store.read("ended", VERSION).unionAll(store.read("current", VERSION, newest=True))


def extend_history(spark: SparkSession, api_raw: DataFrame, root: str) -> CommittedTables:
    """Apply the usable loads that the history under ``root`` does not have yet.

    Each version of a document holds from one load until the first later one where the document differs or is absent.
    Only versions that still hold are touched again: they are compared with the new loads and stored anew, and versions that
    have ended are only ever added to. Loads count by the order of their first fetch, and per collection.
    """
    store = CommittedTables(spark, root)
    ended, current, old_loads = store.read("ended", VERSION), store.read("current", VERSION, newest=True), store.read("loads", LOADS)
    docs = documents(api_raw).withColumnRenamed("table_name", "collection").join(old_loads, ["collection", "load_id"], "left_anti")
    if docs.isEmpty():
        return store
    run = store.new_run()
    last = old_loads.groupBy("collection").agg(F.max("number").alias("last"))
    order = Window.partitionBy("collection").orderBy("first_fetched", "load_id")
    store.write(run, "loads", docs.select("collection", "load_id").distinct().join(load_status(api_raw), "load_id").join(last, "collection", "left")
                .select("collection", "load_id", (F.coalesce("last", F.lit(0)) + F.row_number().over(order)).cast("long").alias("number")))
    loads = spark.read.schema(LOADS).parquet(f"{root}/loads/run={run}")
    doc = J.parse_document(F.col("body"))
    newest = docs.where(J.is_string(J.field(doc, "id"))).withColumn("id", J.as_string(J.field(doc, "id"))) \
        .groupBy("collection", "load_id", "id").agg(F.max_by("body", "record_id").alias("body"))
    seen = newest.join(loads, ["collection", "load_id"]).select(
        "collection", "id", "number", F.lit(None).cast("long").alias("version"), F.col("load_id").alias("valid_from"), same_value("body").alias("value"), "body")
    held = current.join(loads, "collection", "left_semi").join(last, "collection").select("collection", "id", F.col("last").alias("number"), "version", "valid_from", "value", "body")
    by_id = Window.partitionBy("collection", "id").orderBy("number")
    starts = F.col("version").isNotNull() | F.lag("number").over(by_id).isNull() | (F.lag("number").over(by_id) != F.col("number") - 1) \
        | (F.lag("value").over(by_id) != F.col("value"))
    marked = seen.unionAll(held).withColumn("start", starts.cast("int")).withColumn("nth", F.sum("start").over(by_id))
    known = F.max("version").over(Window.partitionBy("collection", "id"))
    runs = marked.withColumn("known", known).groupBy("collection", "id", "nth").agg(
        F.max("number").alias("until"), F.min_by(F.struct("valid_from", "value", "body", "known"), "number").alias("first"))
    # Documents that were absent when the last run ended go on from the number of versions that they had.
    before = ended.groupBy("collection", "id").agg(F.max("version").alias("before"))
    after = loads.select("collection", (F.col("number") - 1).alias("until"), F.col("load_id").alias("valid_to"))
    versions = runs.join(before, ["collection", "id"], "left").join(after, ["collection", "until"], "left").select(
        "collection", "id", (F.col("nth") + F.coalesce(F.col("first.known") - 1, "before", F.lit(0))).alias("version"),
        "first.valid_from", "valid_to", "first.value", "first.body")
    store.write(run, "versions", versions)
    versions = spark.read.schema(VERSION).parquet(f"{root}/versions/run={run}")
    store.write(run, "ended", versions.where("valid_to is not null"))
    # Versions of collections that the new loads lack hold as they did.
    store.write(run, "current", versions.where("valid_to is null").unionAll(current.join(loads, "collection", "left_anti").select(*versions.columns)))
    store.commit(run, loads)
    return store


def launch_record(current: DataFrame) -> DataFrame:
    """Launches, successes and payloads of each rocket, from the documents of both collections (``collection``, ``id``,
    ``record_id``, ``body``). Rockets without launches, and launches of unknown rockets, have their rows too."""
    doc = J.parse_document(F.col("body"))
    newest = current.where(J.is_string(J.field(doc, "id"))).groupBy("collection", "id") \
        .agg(F.max_by("body", "record_id").alias("body")).withColumn("doc", J.parse_document(F.col("body")))
    flag = {name: F.try_variant_get("doc", f"$.{name}", "variant") for name in ("upcoming", "success")}
    true, false = [{n: F.coalesce(F.to_json(v) == text, F.lit(False)) for n, v in flag.items()} for text in ("true", "false")]
    flown = ~true["upcoming"]
    launches = newest.where("collection = 'launches'").withColumn("rocket_id", J.as_string(J.field(F.col("doc"), "rocket"))).where("rocket_id is not null") \
        .groupBy("rocket_id").agg(
            F.count_if(~flown).alias("upcoming"), F.count_if(flown).alias("launches"), F.count_if(flown & true["success"]).alias("successes"),
            F.count_if(flown & false["success"]).alias("failures"),
            F.sum(F.when(flown, F.coalesce(F.array_size(F.try_variant_get("doc", "$.payloads", "array<variant>")), F.lit(0))).otherwise(0)).alias("payloads"))
    rockets = newest.where("collection = 'rockets'").select(F.col("id").alias("rocket_id"), J.as_string(J.field(F.col("doc"), "name")).alias("name"))
    count = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("upcoming", "launches", "successes", "failures", "payloads")}
    rate = F.when(F.col("successes") + F.col("failures") > 0, F.col("successes") / (F.col("successes") + F.col("failures")))
    return rockets.join(launches, "rocket_id", "full").select(
        "rocket_id", "name", count["upcoming"], count["launches"], count["successes"], count["failures"], rate.alias("success_rate"), count["payloads"])


def broken_links(docs: DataFrame) -> DataFrame:
    """Ids that documents refer to but that no document of the target collection in the same load has.

    ``docs`` has ``table_name``, ``load_id`` and ``body``. References are counted per target before they meet the ids.
    """
    doc = J.parse_document(F.col("body"))
    parsed = docs.select(F.col("table_name").alias("collection"), "load_id", doc.alias("doc"), J.field(doc, "id").alias("key")) \
        .withColumn("id", F.when(J.is_string(F.col("key")), J.as_string(F.col("key"))))
    links = [F.struct(F.lit(collection).alias("source"), F.lit(f"{collection}.{name}").alias("link"), F.lit(target).alias("target"),
                      (F.try_variant_get("doc", f"$.{name}", "array<variant>") if many else F.array(J.field(F.col("doc"), name))).alias("values"))
             for collection, name, target, many in LINKS]
    references = parsed.select("collection", "load_id", "id", F.explode(F.array(*links)).alias("l")).where("l.source = collection") \
        .select("load_id", "id", "l.link", F.col("l.target").alias("collection"), F.explode("l.values").alias("v")).where(J.is_string(F.col("v"))) \
        .groupBy("load_id", "link", "collection", J.as_string(F.col("v")).alias("target_id")) \
        .agg(F.count("*").alias("num_references"), F.countDistinct("id").alias("num_documents"))
    known = parsed.where("id IS NOT NULL").select("load_id", "collection", F.col("id").alias("target_id")).distinct()
    return references.join(known, ["load_id", "collection", "target_id"], "left_anti") \
        .select("load_id", "link", "target_id", "num_references", "num_documents")


def run_snapshot_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return broken_links(documents(read_table(spark, data_dir, "api_raw")))


def run_rocket_launch_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return launch_record(replace_load(spark, read_table(spark, data_dir, "api_raw"), workspace(spark, "launch-record")))


def _references_sql(collection: str, field: str, target: str, many: bool) -> str:
    values = f"unnest(json_extract(body, '$.{field}[*]'))" if many else f"json_extract(body, '$.{field}')"
    return f"select load_id, '{collection}.{field}' as link, '{target}' as target, id, {values} as v from d where collection = '{collection}'"


SNAPSHOT_LINK_AUDIT_SQL = f"""
with d as (select *, case when json_type(body, '$.id') = 'VARCHAR' then body ->> '$.id' end as id from ({USABLE_DOCS_SQL})),
r as ({" union all ".join(_references_sql(*link) for link in LINKS)}),
s as (select load_id, link, target, id, v ->> '$' as target_id from r where json_type(v) = 'VARCHAR')
select load_id, link, target_id, count(*)::bigint as num_references, count(distinct id)::bigint as num_documents
from s where not exists (select 1 from d where d.load_id = s.load_id and d.collection = s.target and d.id = s.target_id)
group by 1, 2, 3
"""
