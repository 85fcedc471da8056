"""Hashed text features and small labelled samples for the linear text models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.wordhash import ALPHANUMERIC, SPACED, hashed_bytes, mix, utf8_buffers

#: Kind of every byte, for word shapes: capital, small or non-ASCII letter, digit; other signs stay themselves.
KINDS = np.arange(256, dtype=np.uint8)
KINDS[ord("A"):ord("Z") + 1] = ord("A")
KINDS[ord("a"):ord("z") + 1] = KINDS[128:] = ord("a")
KINDS[ord("0"):ord("9") + 1] = ord("0")
STEM_BYTES = 5
REPEATED = np.uint64(1)  # stands for a word equal to the one before it


def stem_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``text_features`` and, as features of their own, the first ``STEM_BYTES`` of each lower-cased word."""
    return text_features(texts, stems=True)


def text_features(texts: pa.Array, stems: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of each text, and each text's bounds in them: its lower-cased words, word shapes
    (``Aa&`` for ``Word&&``) and marks of repeated words."""
    raw, bounds = utf8_buffers(texts)
    plain, plain_bounds = hashed_bytes(raw, bounds, ALPHANUMERIC)
    kinds = KINDS[raw]
    changes = np.ones(len(raw), bool)
    changes[1:] = kinds[1:] != kinds[:-1]
    changes[bounds[:-1][bounds[:-1] < len(raw)]] = True
    shapes, shape_bounds = hashed_bytes(kinds[changes], np.concatenate([[0], np.cumsum(changes)])[bounds], CASED)
    spaced, spaced_bounds = hashed_bytes(raw, bounds, SPACED)
    again = np.flatnonzero(spaced[1:] == spaced[:-1]) + 1
    again = again[~np.isin(again, spaced_bounds)]
    parts = [(plain, plain_bounds), (~shapes, shape_bounds),
             (np.full(len(again), REPEATED), np.searchsorted(again, spaced_bounds))]
    if stems:
        parts.append((mix(hashed_bytes(raw, bounds, ALPHANUMERIC, STEM_BYTES)[0]), plain_bounds))
    rows = np.concatenate([np.repeat(np.arange(len(b) - 1), np.diff(b)) for _, b in parts])
    order = np.argsort(rows, kind="stable")
    return np.concatenate([t for t, _ in parts])[order], sum(b for _, b in parts)


CASED = np.where(SPACED > 0, np.arange(1, 257), 0).astype(np.uint64)


def shares(tokens: np.ndarray, bounds: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """A row per text: how much of it each feature of ``columns`` (sorted hashes) makes up, on a log scale."""
    at = np.minimum(np.searchsorted(columns, tokens), len(columns) - 1)
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    hit = columns[at] == tokens
    counts = np.bincount(rows[hit] * len(columns) + at[hit], minlength=(len(bounds) - 1) * len(columns))
    return np.log1p(counts.reshape(-1, len(columns))) / np.log(np.diff(bounds) + 2.0)[:, None] ** 0.5


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int, featurise, targets: list[str]):
    """Features and targets of at most ``rows`` labelled documents, chosen by a hash of their id.

    Returns the token hashes, their bounds, and an array with a column per target. Labels with a null
    target or without a document with text are left out.
    """
    chosen = labels.dropna(subset=["doc_id", *targets]).select("doc_id", *targets).dropDuplicates(["doc_id"]) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def distinct_tokens(batches):
        for batch in batches:
            tokens, bounds = featurise(batch.column("text"))
            parts = [np.unique(tokens[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.tobytes() for x, _ in parts], pa.binary()),
                 pa.array([n.astype(np.int32).tobytes() for _, n in parts], pa.binary()),
                 *[batch.column(t) for t in targets]], names=["tokens", "counts", *targets])

    found = documents.select("doc_id", "text").where("text is not null") \
        .join(F.broadcast(chosen), "doc_id").select("text", *[F.col(t).cast("int").alias(t) for t in targets]) \
        .mapInArrow(distinct_tokens, "tokens binary, counts binary, " + ", ".join(f"{t} int" for t in targets)).toArrow()
    tokens = [np.frombuffer(x.as_py(), np.uint64) for x in found.column("tokens")]
    counts = [np.frombuffer(x.as_py(), np.int32) for x in found.column("counts")]
    return tokens, counts, np.stack([found.column(t).to_numpy() for t in targets], axis=1) if tokens else \
        np.empty((0, len(targets)), int)


def telling_features(tokens: list[np.ndarray], target: np.ndarray, most: int, least_rows: int = 5) -> np.ndarray:
    """The ``most`` features whose presence differs most between rows with and without ``target``, and
    the mark of repeated words, which tells by its number more than by its presence."""
    flat = np.concatenate(tokens) if tokens else np.empty(0, np.uint64)
    features, at = np.unique(flat, return_inverse=True)
    flags = np.repeat(target.astype(float), [len(t) for t in tokens])
    rows, with_target = np.bincount(at, minlength=len(features)), np.bincount(at, flags, len(features))
    share = target.mean() if len(target) else 0
    score = (with_target - rows * share) ** 2 / np.maximum(rows * share * (1 - share), 1e-9) * (rows >= least_rows)
    return np.union1d(features[np.argsort(-score, kind="stable")[:most]], [REPEATED])


def sample_shares(tokens: list[np.ndarray], counts: list[np.ndarray], columns: np.ndarray) -> np.ndarray:
    """``shares`` of sampled rows, whose tokens are held as distinct values with counts."""
    return np.concatenate([shares(np.repeat(t, n), np.array([0, n.sum()]), columns) for t, n in zip(tokens, counts)]) \
        if tokens else np.empty((0, len(columns)))
