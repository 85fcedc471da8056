"""GeoJSON FeatureCollections written and read by Spark.

Features are serialised with built-in JSON functions and gathered into one collection
per input partition (one line of text each); coalesce first for a single collection.
Reading takes each collection line and turns its ``features`` array into rows, keeping
the geometry's coordinates as JSON text so polygons of any depth survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def feature_text(feature_id: Column, geometry_json: Column, properties: Column,
                 geometry_error: Column | None = None) -> Column:
    """One GeoJSON Feature; null properties are written as null, a missing geometry as null.

    ``geometry_error`` adds a foreign member naming why a row has no geometry.
    """
    parts = [F.lit('{"type":"Feature","id":'), feature_id.cast("string"),
             F.lit(',"geometry":'), F.coalesce(geometry_json, F.lit("null")),
             F.lit(',"properties":'), F.to_json(properties, {"ignoreNullFields": "false"})]
    if geometry_error is not None:
        member = F.to_json(F.struct(geometry_error.alias("geometry_error")), {"ignoreNullFields": "false"})
        parts += [F.lit(","), F.regexp_replace(member, r"^\{|\}$", "")]
    return F.concat(*parts, F.lit("}"))


def write_feature_collections(features: DataFrame, path: str, single: bool = True,
                              mode: str = "errorifexists") -> None:
    """Write ``feature_id, feature`` rows as FeatureCollections, features in id order."""
    src = features.coalesce(1) if single else features
    grouped = (src.withColumn("_part", F.spark_partition_id())
               .groupBy("_part")
               .agg(F.array_sort(F.collect_list(F.struct("feature_id", "feature"))).alias("fs")))
    text = F.concat(F.lit('{"type":"FeatureCollection","features":['),
                    F.array_join(F.transform("fs", lambda s: s["feature"]), ","), F.lit("]}"))
    grouped.select(text.alias("value")).write.mode(mode).text(path)


def read_feature_collections(spark: SparkSession, path: str, properties: T.StructType) -> DataFrame:
    """Rows ``feature_id, <properties>, geometry_type, coordinates`` (coordinates as JSON text)."""
    feature = T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("geometry", T.StructType([T.StructField("type", T.StringType()),
                                                T.StructField("coordinates", T.StringType())])),
        T.StructField("properties", properties),
    ])
    schema = T.StructType([T.StructField("type", T.StringType()),
                           T.StructField("features", T.ArrayType(feature))])
    coll = spark.read.schema(schema).json(path)
    f = coll.select(F.explode("features").alias("f"))
    return f.select(F.col("f.id").alias("feature_id"),
                    *[F.col(f"f.properties.{p.name}").alias(p.name) for p in properties.fields],
                    F.col("f.geometry.type").alias("geometry_type"),
                    F.col("f.geometry.coordinates").alias("coordinates"))
