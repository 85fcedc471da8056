"""REST collections as a Spark data source: one unpaginated GET per collection.

Each collection is one input partition, so collections are fetched in parallel by
separate tasks. A response whose status is not 200 fails the read; a 200 answer must be a
JSON array, and every element becomes one row holding its JSON text.

    spark.dataSource.register(RestCollections)
    spark.read.format("rest_collections").option("base_url", url)
         .option("collections", "rockets,crew,launches").load()
"""

from __future__ import annotations

import json
import sys
import urllib.request

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Code of this module runs in Python workers; ship it by value so executors need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "collection string, position bigint, item string"


class RestCollectionError(RuntimeError):
    pass


def get_collection(base_url: str, collection: str, timeout: float = 60.0) -> list:
    url = f"{base_url.rstrip('/')}/{collection}"
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        status = getattr(resp, "status", None) or 200
        if status != 200:
            raise RestCollectionError(f"GET {url}: HTTP {status}")
        body = json.loads(resp.read().decode("utf-8"))
    if not isinstance(body, list):
        raise RestCollectionError(f"GET {url}: expected a JSON array")
    return body


class _Reader(DataSourceReader):
    def __init__(self, options):
        self.base_url = options["base_url"]
        self.collections = [c.strip() for c in options.get("collections", "").split(",") if c.strip()]
        self.timeout = float(options.get("timeout", "60"))

    def partitions(self):
        return [InputPartition(c) for c in self.collections]

    def read(self, partition):
        collection = partition.value
        for i, item in enumerate(get_collection(self.base_url, collection, self.timeout)):
            yield collection, i, json.dumps(item, ensure_ascii=False)


class RestCollections(DataSource):
    @classmethod
    def name(cls):
        return "rest_collections"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return _Reader(self.options)


def read_collections(spark, base_url: str, collections: list[str]):
    """``collection, position, item`` rows of each collection, fetched once each."""
    spark.dataSource.register(RestCollections)
    return (spark.read.format("rest_collections").option("base_url", base_url)
            .option("collections", ",".join(collections)).load())
