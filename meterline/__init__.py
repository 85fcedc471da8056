"""meterline: incremental ingestion and analytics for city taxi trips and REST collections, on Spark.

The library lands monthly trip files and zone shapes, reloads time partitions idempotently,
normalises nested JSON documents into parent and child tables, and computes zone statistics,
weekly totals and hour-by-weekday profiles, on demand or as request files arrive.

Modules:
    sources    readers and writers at the edges (Parquet tables, CSV, GeoJSON, REST, file fetch)
    functions  column expressions (time parts, rounding, WKT parsing, JSON value kinds)
    operators  reusable DataFrame operators (calendars, zone joins, upserts, normalisation)
    plans      the jobs, each a function of a SparkSession and the folder holding the tables
    streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
