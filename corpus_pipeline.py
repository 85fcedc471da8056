"""Turn a table of documents into packed training sequences.

Unreadable documents go first, so that later steps do not spend work on them; then lines that repeat across
the corpus, near duplicates of which one stays, documents that hold benchmark passages, and at last the
documents that are left are packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.contamination import drop_contaminated
from meterline.llm.line_dedup import drop_repeated_lines
from meterline.llm.packing import pack_documents
from meterline.llm.quality import grade_documents, ratings_of, train_quality
from meterline.llm.set_join import near_duplicate_groups
from meterline.session import workspace
from meterline.sources.tables import read_table


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model takes as readable."""
    model = train_quality(docs, ratings_of(read_table(spark, sf_dir, "labels")))
    return grade_documents(docs, model).where("keep").select("doc.*")


def keep_first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that occurred before."""
    return drop_repeated_lines(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near duplicates.

    Rows are numbered first, as ids may be null or repeat. A document without an id gives way to one with an id.
    """
    path = workspace(spark, "numbered")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(path)
    numbered = spark.read.parquet(path)
    groups = near_duplicate_groups(numbered.select(F.col("row").alias("doc_id"), "doc.text")) \
        .select(F.col("doc_id").alias("row"), "component_id")
    first = numbered.select("row", "doc.doc_id").join(groups, "row").groupBy("component_id") \
        .agg(F.min(F.struct(F.isnull("doc_id").alias("without"), "doc_id", "row")).alias("first")).select("first.row")
    return numbered.join(first, "row", "left_semi").select("doc.*")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents and their places in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", keep_readable),
    ("lines", keep_first_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next stage reads it."""
    docs, path = read_table(spark, sf_dir, "documents"), workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
