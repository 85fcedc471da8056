"""Predict harm categories with a classifier chain.

Categories are predicted one after another. Each has a linear model over hashed words and word beginnings that also sees the
probabilities of the categories before it. In training, those come from models that did not see the row
(out-of-fold predictions), so that later models learn how far earlier ones can be trusted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.quality import OrdinalModel, fit_ordinal
from meterline.llm.textfeatures import REPEATED, labelled_sample, sample_shares, shares, telling_features, stem_features
from meterline.sources.tables import read_table

SAMPLE_ROWS = 8000
FEATURES = 192
FOLDS = 4
#: Label categories in the order of the chain.
CATEGORIES = ["unreadable", "toxic"]


@dataclass
class Chain:
    """One two-grade model per category, over its own features and the categories before it."""

    names: list[str]
    models: list[OrdinalModel]

    def predict(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        found = np.empty((len(bounds) - 1, 0))
        for model in self.models:
            own = np.concatenate([shares(tokens, bounds, model.columns), found], axis=1)
            found = np.concatenate([found, model.tails(own)[:, :1]], axis=1)
        return found


def fit_chain(tokens: list[np.ndarray], counts: list[np.ndarray], targets: np.ndarray, names: list[str],
              features: int = FEATURES, folds: int = FOLDS) -> Chain:
    """Fit the chain on sampled rows; ``targets`` has a 0/1 column per category, in chain order."""
    earlier, models = np.empty((len(tokens), 0)), []
    fold = np.arange(len(tokens)) % folds
    for number in range(len(names)):
        target = targets[:, number]
        columns = telling_features(tokens, target == 1, features)
        own = np.concatenate([sample_shares(tokens, counts, columns), earlier], axis=1)
        models.append(fit_ordinal(own, target, columns))
        if number < len(names) - 1:
            unseen = np.zeros((len(tokens), 1))
            for held in range(folds):
                model = fit_ordinal(own[fold != held], target[fold != held], columns)
                unseen[fold == held] = model.tails(own[fold == held])[:, :1]
            earlier = np.concatenate([earlier, unseen], axis=1)
    return Chain(names, models)


def train_chain(documents: DataFrame, labels: DataFrame, names: list[str], sample_rows: int = SAMPLE_ROWS) -> Chain:
    """Chain fitted on at most ``sample_rows`` documents labelled 0/1 in every column of ``names``.

    Without any labelled text nothing is known, so the chain then takes no text as harmful.
    """
    tokens, counts, targets = labelled_sample(documents, labels, sample_rows, stem_features, names)
    if not tokens:
        return Chain(names, [OrdinalModel(np.array([REPEATED]), np.zeros(1 + i), np.array([np.inf])) for i in range(len(names))])
    return fit_chain(tokens, counts, targets, names)


def score_documents(documents: DataFrame, chain: Chain) -> DataFrame:
    """``doc`` (each input row) and a probability per category, named ``<category>_probability``.

    Null and empty texts hold no words and get probability 0. Repeated rows are scored alike.
    """
    names = [f"{n}_probability" for n in chain.names]

    def score(batches):
        for batch in batches:
            for part in (batch.slice(a, 1000) for a in range(0, batch.num_rows, 1000)):
                tokens, bounds = stem_features(part.column("text"))
                found = chain.predict(tokens, bounds) * (np.diff(bounds) > 0)[:, None]
                yield pa.RecordBatch.from_arrays([part.column("doc"), *[pa.array(c) for c in found.T.copy()]],
                                                 names=["doc", *names])

    rows = documents.select(F.struct("*").alias("doc"), "text")
    return rows.mapInArrow(score, T.StructType([rows.schema["doc"], *[T.StructField(n, T.DoubleType()) for n in names]]))


def run_score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probabilities of each category for every document, and whether it is taken as toxic."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").withColumn("unreadable", 1 - F.col("quality"))
    scored = score_documents(documents, train_chain(documents, labels, CATEGORIES))
    return scored.select("doc.doc_id", "unreadable_probability", "toxic_probability",
                         (F.col("toxic_probability") >= 0.5).alias("toxic"))
