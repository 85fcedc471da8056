"""Grade documents by ordinal regression on graded ratings.

A cumulative-link (proportional odds) model shares one set of hashed-text weights between all grades and
separates them by ordered thresholds: P(grade > k) = sigmoid(w·x - threshold_k). It gives the expected
grade of a document and the probability that it reaches the grade that a selection asks for.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.textfeatures import REPEATED, labelled_sample, sample_shares, shares, telling_features, text_features
from meterline.sources.tables import read_table

SAMPLE_ROWS = 8000
FEATURES = 384
KEPT_FROM = 1  # the lowest grade that is kept


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    columns: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: np.ndarray) -> np.ndarray:
        """P(grade > k) for each row and threshold k."""
        return sigmoid((features @ self.weights)[:, None] - self.thresholds)


def fit_ordinal(features: np.ndarray, grades: np.ndarray, columns: np.ndarray, steps: int = 400,
                penalty: float = 1e-4) -> OrdinalModel:
    """Maximum likelihood by Adam steps; thresholds stay ordered as a first value and positive gaps."""
    top = max(1, int(grades.max())) if len(grades) else 1
    width = features.shape[1]
    values = np.concatenate([np.zeros(width), [-1.0], np.zeros(top - 1)])
    first, second = np.zeros_like(values), np.zeros_like(values)
    above = np.concatenate([np.ones((len(grades), 1)), grades[:, None] > np.arange(top), np.zeros((len(grades), 1))], 1)
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        weights, gaps = values[:width], np.exp(values[width + 1:])
        thresholds = values[width] + np.concatenate([[0], np.cumsum(gaps)])
        tails = sigmoid((features @ weights)[:, None] - thresholds)
        padded = np.concatenate([np.ones((len(rows), 1)), tails, np.zeros((len(rows), 1))], 1)
        slopes = padded * (1 - padded)
        chance = np.maximum(padded[rows, grades] - padded[rows, grades + 1], 1e-12)
        by_score = -(slopes[rows, grades] - slopes[rows, grades + 1]) / chance / max(1, len(rows))
        by_threshold = np.zeros_like(padded)
        by_threshold[rows, grades] = slopes[rows, grades] / chance
        by_threshold[rows, grades + 1] -= slopes[rows, grades + 1] / chance
        by_threshold = by_threshold[:, 1:-1].mean(0) if len(rows) else np.zeros(top)
        later = np.cumsum(by_threshold[::-1])[::-1]
        slope = np.concatenate([by_score @ features + penalty * weights, [later[0]], later[1:] * gaps])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        values = values - 0.2 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    gaps = np.exp(values[width + 1:])
    return OrdinalModel(columns, values[:width], values[width] + np.concatenate([[0], np.cumsum(gaps)]))


def train_quality(documents: DataFrame, ratings: DataFrame, sample_rows: int = SAMPLE_ROWS,
                  features: int = FEATURES) -> OrdinalModel:
    """A model of ``ratings`` (``doc_id``, ``grade`` from 0), fitted on at most ``sample_rows`` of them.

    Without any rated text nothing is known, so the model then keeps all texts.
    """
    tokens, counts, targets = labelled_sample(documents, ratings, sample_rows, text_features, ["grade"])
    if not tokens:
        return OrdinalModel(np.array([REPEATED]), np.zeros(1), np.array([-np.inf]))
    grades = targets[:, 0]
    columns = np.unique(np.concatenate([telling_features(tokens, grades > k, features // max(1, grades.max()))
                                        for k in range(max(1, grades.max()))]))
    return fit_ordinal(sample_shares(tokens, counts, columns), grades, columns)


def grade_documents(documents: DataFrame, model: OrdinalModel, kept_from: int = KEPT_FROM) -> DataFrame:
    """``doc`` (each input row), ``expected_grade``, ``keep_probability`` = P(grade >= ``kept_from``), ``keep``.

    Null and empty texts hold nothing to grade: their numbers are 0 and they are not kept. Repeated rows
    are graded alike, and all columns of the input are left as they are.
    """
    out = pa.schema([("expected_grade", pa.float64()), ("keep_probability", pa.float64()), ("keep", pa.bool_())])

    def grade(batches):
        for batch in batches:
            for part in (batch.slice(a, 1000) for a in range(0, batch.num_rows, 1000)):
                tokens, bounds = text_features(part.column("text"))
                tails = model.tails(shares(tokens, bounds, model.columns)) * (np.diff(bounds) > 0)[:, None]
                kept = tails[:, kept_from - 1]
                yield pa.RecordBatch.from_arrays([part.column("doc"), *[pa.array(x) for x in (tails.sum(1), kept, kept >= 0.5)]],
                                                 names=["doc", *out.names])

    rows = documents.select(F.struct("*").alias("doc"), "text")
    schema = T.StructType([rows.schema["doc"], T.StructField("expected_grade", T.DoubleType()),
                           T.StructField("keep_probability", T.DoubleType()), T.StructField("keep", T.BooleanType())])
    return rows.mapInArrow(grade, schema)


def ratings_of(labels: DataFrame) -> DataFrame:
    """Grades from the label columns: 0 unreadable, 1 readable but toxic, 2 readable and clean."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
                         .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2).alias("grade"))


def run_grade_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is readable enough to keep."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = train_quality(documents, ratings_of(read_table(spark, sf_dir, "labels")))
    return grade_documents(documents, model).select("doc.doc_id", "expected_grade", "keep_probability", "keep")
