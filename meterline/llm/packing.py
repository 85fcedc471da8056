"""Pack tokenised documents into training sequences of one length with little padding.

Documents are cut into full windows and a rest. Which rests share a window is solved on the histogram
of their lengths: short combinations of lengths that fill a window are enumerated, non-negative least
squares finds how often to repeat each, the counts are rounded, and what is left is packed greedily.
The histogram has one entry per length, so the plan's size does not depend on the number of documents.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.session import workspace
from meterline.sources.tables import read_table

SEQUENCE = 2048
END_ID = 1
#: Splits a text before byte-pair merging: contractions, letters, digits, other signs, white space.
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Texts where a blank may belong to a longer run of white space; they are encoded whole.
BLANK_RUN = re.compile(r" \s|\s \Z")
CACHED_WORDS = 400_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, rank long"


class WordIds(dict):
    """Token ids (little-endian, 32 bits each) of blank-led words, encoded on first use."""

    def __init__(self, rank_file: str):
        import tiktoken

        self.rank_file = rank_file
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("words", pat_str=PRETOKENS, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})

    def ids(self, text: str) -> bytes:
        try:
            found = self.encoding.encode(text, allowed_special="all")
        except ValueError:  # it cannot split very long runs of white space
            found = self.slow.encode(text, add_special_tokens=False).ids
        return np.array(found, "<u4").tobytes()

    @cached_property
    def slow(self):
        """A tokenizer that splits any text, from the .json file of the same vocabulary beside the ranks."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(os.path.splitext(self.rank_file)[0] + ".json")

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = self.ids(word)
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a whole text. No token spans a single blank, so words can be encoded one by one."""
        if BLANK_RUN.search(text):
            return self.ids(text)
        first, *rest = text.split(" ")
        return self[first] + b"".join([self[" " + word] for word in rest])


@lru_cache(maxsize=1)
def word_ids(rank_file: str) -> WordIds:
    """The words encoded so far by this Python process."""
    return WordIds(rank_file)


def _cut(rank_file: str, sequence: int):
    """Batch function giving the pieces of each document, numbered within their length and task."""
    def cut(batches):
        from pyspark import TaskContext

        part, seen, words = TaskContext.get().partitionId(), np.zeros(sequence + 1, np.int64), word_ids(rank_file)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = words.encode(text.as_py() or "") + end
                for start in range(0, len(ids), 4 * sequence):
                    piece = ids[start:start + 4 * sequence]
                    length = len(piece) // 4
                    rows.append((doc_id, start // 4, length, zlib.crc32(piece), len(ids) // 4, part, seen[length]))
                    seen[length] += 1
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "rank"]
            types = [pa.int64()] * 5 + [pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else
                                             [pa.array([], t) for t in types], names=names)
    return cut


def combinations(sequence: int) -> np.ndarray:
    """Shallow length combinations that fill a window: a + b, a + a + b and a + a + a + b, zero-padded."""
    a = np.arange(1, sequence)
    out = []
    for copies in (1, 2, 3):
        b = sequence - copies * a
        keep = (b > 0) & ((copies > 1) | (a <= b))
        out.append(np.stack([a[keep]] * copies + [np.zeros(keep.sum(), int)] * (3 - copies) + [b[keep]], axis=1))
    return np.concatenate(out)


def repeat_counts(columns: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: repeats of each combination whose summed lengths come close to the
    histogram, by multiplicative updates (each keeps the repeats non-negative)."""
    wanted = histogram.astype(float)
    wanted[0] = 0
    filled = columns > 0
    pull = (wanted[columns] * filled).sum(1)
    repeats = np.full(len(columns), wanted.sum() / max(1, filled.sum()))
    for _ in range(steps):
        reached = np.bincount(columns.ravel(), (repeats[:, None] * filled).ravel(), len(wanted))
        repeats = repeats * pull / np.maximum((reached[columns] * filled).sum(1), 1e-9)
    return repeats


def plan_windows(histogram: np.ndarray, sequence: int = SEQUENCE) -> list[tuple[list[int], int]]:
    """Windows as (lengths, repeats) that use up ``histogram`` (pieces by length) exactly."""
    left = histogram.astype(np.int64).copy()
    plan = [([sequence], int(left[sequence]))] if left[sequence] else []
    left[sequence] = 0
    columns = combinations(sequence)
    repeats = np.rint(repeat_counts(columns, left)).astype(np.int64)
    for i in np.argsort(-repeats, kind="stable"):
        if not repeats[i]:
            break
        lengths, copies = np.unique(columns[i][columns[i] > 0], return_counts=True)
        times = int(min(repeats[i], (left[lengths] // copies).min()))
        if times:
            left[lengths] -= times * copies
            plan.append((np.repeat(lengths, copies).tolist(), times))
    while left.any():
        room, lengths, spare = sequence, [], left.copy()
        while len(fits := np.flatnonzero(spare[:room + 1])):
            lengths.append(int(fits[-1]))
            spare[fits[-1]] -= 1
            room -= lengths[-1]
        used = np.bincount(lengths, minlength=len(left))
        times = int((left[used > 0] // used[used > 0]).min())
        left -= times * used
        plan.append((lengths, times))
    return plan


def _place(plan: list[tuple[list[int], int]], schema: list[str]):
    """Batch function that gives the n-th piece of a length its window and offset."""
    slots, first, taken = [], 0, {}
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            begin = taken.get(length, 0)
            slots.append((length, begin, first, offset))
            taken[length] = begin + times
            offset += length
        first += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    keys = (table[:, 0] << 48) + table[:, 1]

    def place(batches):
        for batch in batches:
            number = batch.column("number").to_numpy()
            at = np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + number, "right") - 1
            extra = {"sequence_id": table[at, 2] + number - table[at, 1], "offset": table[at, 3]}
            yield pa.RecordBatch.from_arrays([pa.array(extra[n]) if n in extra else batch.column(n) for n in schema],
                                             names=schema)
    return place


def pack_documents(documents: DataFrame, rank_file: str, sequence: int = SEQUENCE) -> DataFrame:
    """Pieces of every document with their place in sequences of at most ``sequence`` tokens.

    Needs ``doc_id`` and ``text``; other columns are ignored. ``rank_file`` holds the tokenizer's ranks
    and must be readable by executors. Each document is its text's ids and an end id, so a null or
    empty text is one end id. Repeated rows are packed as separate documents. Columns: ``doc_id``,
    ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.
    """
    spark = documents.sparkSession
    path = workspace(spark, "packing")
    documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(_cut(rank_file, sequence), PIECES).write.parquet(path)
    pieces = spark.read.parquet(path)
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    histogram = np.zeros(sequence + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["part", "length"]).withColumn("number", F.col("before") + F.col("rank"))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return numbered.drop("part", "rank", "before") \
        .mapInArrow(_place(plan_windows(histogram, sequence), names), ", ".join(f"{n} long" for n in names))


def run_pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document of a folder packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
