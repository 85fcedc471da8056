"""Find passages of benchmark items inside documents, so that they can be kept out of training data.

The search is Wu-Manber multi-pattern matching over words: a shift table of word pairs tells how far
a cursor may jump, buckets of equal last word pairs choose the windows worth testing, and comparing
all words confirms an occurrence. Many cursors advance together through a batch of texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.wordhash import ALPHANUMERIC, hashed_words, runs
from meterline.sources.tables import read_table

WINDOW = 10
#: Bytes of benchmark text searched for in one pass; a larger benchmark takes more passes.
BYTES_PER_PASS = 1 << 20
SHIFT_BITS = 18
STRETCH = 512  # words that one cursor covers

SPANS = T.ArrayType(T.StructType([T.StructField("begin", T.LongType()), T.StructField("end", T.LongType())]))


@dataclass
class Patterns:
    """Word windows of one length, ordered by their last block, with the items that hold each."""

    words: np.ndarray
    blocks: np.ndarray
    shifts: np.ndarray
    owners: list[np.ndarray]

    @property
    def length(self) -> int:
        return self.words.shape[1]

    @property
    def block(self) -> int:
        return min(2, self.length)


def compile_patterns(texts: list[str | None], window: int = WINDOW) -> list[Patterns]:
    """Search tables for each window length; an item shorter than ``window`` words is one window."""
    words, bounds = hashed_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    found: dict[int, dict[bytes, set[int]]] = {}
    for item, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        length = min(window, b - a)
        for at in range(a, b - length + 1 if length else a):
            found.setdefault(int(length), {}).setdefault(words[at:at + length].tobytes(), set()).add(item)
    out = []
    for length, windows in sorted(found.items()):
        table = np.frombuffer(b"".join(windows), np.uint64).reshape(-1, length)
        block = min(2, length)
        shifts = np.full(1 << SHIFT_BITS, length - block + 1, np.uint8)
        for at in range(length - block + 1):
            slots = _slot(_blocks(table[:, at:at + block]))
            shifts[slots] = np.minimum(shifts[slots], length - block - at)
        last = _blocks(table[:, length - block:])
        order = np.argsort(last, kind="stable")
        owners = [np.array(sorted(x)) for x in windows.values()]
        out.append(Patterns(table[order], last[order], shifts, [owners[i] for i in order]))
    return out


def _blocks(words: np.ndarray) -> np.ndarray:
    return runs(np.ascontiguousarray(words).reshape(-1), words.shape[1])[::words.shape[1]]


def _slot(blocks: np.ndarray) -> np.ndarray:
    return (blocks >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)


def occurrences(patterns: Patterns, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and pattern number of every occurrence in ``words``."""
    back = patterns.length - patterns.block
    blocks = runs(words, patterns.block)
    if len(words) < patterns.length:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    slots = _slot(blocks)
    at = np.arange(back, len(blocks), STRETCH)
    stop = np.minimum(at + STRETCH, len(blocks))
    hits = []
    while len(at):
        shift = patterns.shifts[slots[at]]
        hits.append(at[shift == 0])
        at = at + np.maximum(shift, 1)
        at, stop = at[at < stop], stop[at < stop]
    ends = np.concatenate(hits)
    low = np.searchsorted(patterns.blocks, blocks[ends], "left")
    many = np.searchsorted(patterns.blocks, blocks[ends], "right") - low
    starts = np.repeat(ends - back, many)
    tested = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
    for i in range(patterns.length):
        same = words[starts + i] == patterns.words[tested, i]
        starts, tested = starts[same], tested[same]
    return starts, tested


def _search(patterns: list[Patterns], item_ids: list[str | None], schema: pa.Schema):
    """Batch function that appends a batch's occurrences to those of earlier passes."""
    def search(batches):
        for batch in batches:
            words, bounds = hashed_words(batch.column("text"), ALPHANUMERIC)
            spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            for group in patterns:
                starts, found = occurrences(group, words)
                rows = np.searchsorted(bounds, starts, "right") - 1
                inside = starts + group.length <= bounds[rows + 1]
                order = np.argsort(starts[inside], kind="stable")
                rows, starts, found = rows[inside][order], starts[inside][order], found[inside][order]
                for row, part in zip(*_grouped(rows)):
                    begins = np.unique(starts[part]) - bounds[row]
                    cut = np.flatnonzero(np.diff(begins) > group.length) + 1
                    spans[row] += [{"begin": int(x[0]), "end": int(x[-1]) + group.length}
                                   for x in np.split(begins, cut)]
                    owners = np.unique(np.concatenate([group.owners[p] for p in np.unique(found[part])]))
                    items[row] = sorted({*items[row], *(x for i in owners if (x := item_ids[i]) is not None)})
            columns = {"doc": batch.column("doc"), "text": batch.column("text"),
                       "n_words": pa.array(np.diff(bounds), pa.int64()),
                       "spans": pa.array(spans, schema.field("spans").type),
                       "items": pa.array(items, schema.field("items").type)}
            yield pa.RecordBatch.from_arrays([columns[n] for n in schema.names], names=schema.names)
    return search


def _grouped(rows: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    found, first = np.unique(rows, return_index=True)
    return found, [slice(a, b) for a, b in zip(first, [*first[1:], len(rows)])]


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  bytes_per_pass: int = BYTES_PER_PASS) -> DataFrame:
    """Occurrences of benchmark windows in each row of ``documents`` (needs ``text``).

    Returns ``doc`` (the whole input row), ``n_words``, ``n_hit`` (words inside any occurrence) and
    ``items`` (sorted ids, as text, of the items that occur). Every input row gives one row, repeated
    rows too; null and empty texts have no words. Items with null or empty text match nothing; an item
    without an id marks words but is not listed. The benchmark is searched for in bounded passes.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // bytes_per_pass + 1
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text") \
        .withColumn("pass", F.pmod(F.xxhash64("text"), F.lit(passes)))
    out = documents.select(F.struct("*").alias("doc"), "text", F.array().cast(SPANS).alias("spans"),
                           F.array().cast("array<string>").alias("items"))
    fields = out.schema
    for number in range(passes):
        rows = items.where(F.col("pass") == number).collect()
        names = ["doc", "n_words", "spans", "items"] if number == passes - 1 else ["doc", "text", "spans", "items"]
        schema = T.StructType([T.StructField(n, T.LongType()) if n == "n_words" else fields[n] for n in names])
        arrow = pa.schema([(n, {"spans": pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])),
                                "items": pa.list_(pa.string())}.get(n, pa.null())) for n in names])
        search = _search(compile_patterns([r["text"] for r in rows], window), [r["item_id"] for r in rows], arrow)
        out = out.mapInArrow(search, schema)
    hit = F.aggregate(F.array_sort("spans"), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to")),
                      lambda s, x: F.struct((s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["to"], x["begin"]))).alias("n"),
                                            F.greatest(s["to"], x["end"]).alias("to")), lambda s: s["n"])
    return out.select("doc", "n_words", hit.alias("n_hit"), "items")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without any benchmark window, with their own columns."""
    return find_passages(documents, benchmark, window).where("n_hit = 0").select("doc.*")


def run_benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many words lie in benchmark passages and which items occur in it."""
    found = find_passages(read_table(spark, sf_dir, "documents").select("doc_id", "text"),
                          read_table(spark, sf_dir, "benchmark"))
    return found.select("doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
