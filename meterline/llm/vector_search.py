"""Exact top-k inner-product search by columnar branch and bound.

Candidates lie in vertical layout, one array per dimension. A query adds up its scores one block of
dimensions after another; after each block the Cauchy-Schwarz bound on what the remaining dimensions
can add removes candidates that can no longer reach the query's k best, and the survivors are compacted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.sources.tables import read_table

SCALE = 1024
TOP = 10
DIMENSION_BLOCK = 8
#: Queries sent to the executors at a time; more queries take more passes over the candidates.
QUERIES_PER_PASS = 4096

MATCHES = "query_id long, vec_id long, score long"


def whole_components(vector: str, scale: int = SCALE) -> Column:
    """Components as whole numbers, ``floor(scale * x)``; null for a vector that is null or holds a
    null, infinite or NaN component. Numbers beyond the range of long are cut to it."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def mass_left(vertical: np.ndarray) -> np.ndarray:
    """Length of what each column still holds from each block of dimensions on."""
    squares = np.add.reduceat(vertical.astype(float) ** 2, np.arange(0, len(vertical), DIMENSION_BLOCK), axis=0)
    return np.sqrt(np.concatenate([np.cumsum(squares[::-1], axis=0)[::-1], np.zeros((1, vertical.shape[1]))]))


def search_block(vertical: np.ndarray, left: np.ndarray, query: np.ndarray, top: int, alive: np.ndarray,
                 reached: float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Columns of ``alive`` that may be among its ``top`` best for ``query``, and their scores.

    ``left`` is ``mass_left(vertical)``; ``reached`` is a score that the query's ``top``-th match has already.
    """
    own = mass_left(query[:, None])[:, 0]
    scores = np.zeros(len(alive), np.int64)
    for number, at in enumerate(range(0, len(query), DIMENSION_BLOCK), 1):
        block = vertical[at:at + DIMENSION_BLOCK]
        scores = scores + query[at:at + DIMENSION_BLOCK] @ (block if len(alive) == block.shape[1] else block[:, alive])
        gain = left[number, alive] * own[number] * (1 + 1e-9)
        least = max(reached, np.partition(scores - gain, -top)[-top]) if len(alive) > top else reached
        keep = scores + gain >= least
        alive, scores = alive[keep], scores[keep]
    return alive, scores


def _search(queries: list[tuple[int, list[int]]], top: int):
    """Task function giving each query's best matches among the task's candidates."""
    def search(batches):
        best = {i: (np.empty(0, np.int64), np.empty(0, np.int64)) for i, _ in queries}
        for batch in batches:
            vectors, ids = batch.column("vector"), batch.column("vec_id").to_numpy()
            sizes = np.diff(vectors.offsets.to_numpy())
            for size in {len(v) for _, v in queries if v} & set(sizes.tolist()):
                rows = np.flatnonzero(sizes == size)
                flat = vectors.take(pa.array(rows)).flatten().to_numpy()
                vertical = np.ascontiguousarray(flat.reshape(-1, size).T)
                left = mass_left(vertical)
                for query_id, query in queries:
                    if len(query) != size:
                        continue
                    old_ids, old = best[query_id]
                    found, scores = search_block(vertical, left, np.array(query), top, np.flatnonzero(ids[rows] != query_id),
                                                 old[-1] if len(old) == top else -np.inf)
                    new_ids = np.concatenate([old_ids, ids[rows[found]]])
                    new = np.concatenate([old, scores])
                    order = np.lexsort([new_ids, -new])[:top]
                    best[query_id] = new_ids[order], new[order]
        for query_id, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query_id)), pa.array(ids), pa.array(scores)],
                                             names=["query_id", "vec_id", "score"])
    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """The ``top`` best matches of each row for which ``is_query`` holds, among all other rows.

    Needs ``vec_id`` and ``embedding``. Scores are inner products of the whole-number components and
    must fit in a long; equal scores go to the smaller ``vec_id``. Rows without an id, or whose vector is
    null or holds a null or non-finite component, take no part; vectors match only those of their own
    length. Rows that repeat a query's id are never its matches; other repeated rows count as often as
    they occur. Columns: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.
    """
    usable = vectors.where(F.col("vec_id").isNotNull()).withColumn("vector", whole_components("embedding")) \
        .where("vector is not null")
    queries = usable.where(is_query).select("vec_id", "vector").dropDuplicates(["vec_id"])
    passes = queries.count() // QUERIES_PER_PASS + 1
    found = None
    for number in range(passes):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).collect()
        part = usable.select("vec_id", "vector") \
            .mapInArrow(_search([(r["vec_id"], r["vector"]) for r in rows], top), MATCHES)
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten nearest vectors of every hundredth vector of a folder."""
    return nearest_vectors(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)
