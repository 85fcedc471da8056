"""Cut out every passage that occurs more than once in a corpus, byte by byte.

The index is a family of sparse suffix arrays. A suffix array lists places of the texts in an order in which
equal beginnings are neighbours. Here it holds *landmarks* only: of each string of ``length`` bytes the place
whose next bytes have the least hash. Equal strings have their landmark at the same place, so no repeated
string is missed, and neighbouring strings mostly share one, which leaves about one entry in fifty bytes. Strings
that follow each other and share a landmark form a *stretch*. Landmarks are ordered by the fingerprints of the
bytes that follow them and of their stretch.

Texts are added in batches. Each batch gets a suffix array of its own, which is merged with the sorted levels of
the index to find equal stretches; what is new in it becomes a level, and levels that hold equally many batches
are merged into one, so that there are never more than log2(batches) of them. Where stretches differ but share a
landmark, their strings are compared one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.stages import Stages
from meterline.llm.wordhash import mix, utf8_buffers
from meterline.sources.tables import read_table

LENGTH = 200  # bytes of the shortest passage that counts
BATCHES = 4
SPAN = 1 << 20  # bytes of text that are hashed at once
PIECES = 4096  # stretches whose strings are hashed at once
PART = 1000  # stretches with one landmark from which on their strings are dealt out to several tasks

_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: A random-looking factor for each byte value.
CODES = mix(np.arange(1, 257, dtype=np.uint64))

ENTRY = "row long, landmark long, stretch long, start long, lead int, strings int, repeated boolean"
PIECE = "row long, landmark long, part int, start long, piece binary"


def _powers(base: np.uint64, size: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, base, np.uint64)]))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - width + 1], ahead[width - 1:len(values)])


def stretches(raw: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Columns ``landmark, stretch, start, lead, strings`` of the texts in ``raw``; ``ends`` has each byte's end of text.

    ``lead`` is how far the landmark lies behind the start.
    """
    if len(raw) < length:
        return np.empty((5, 0), np.int64)
    known = length // 2  # bytes by which a landmark is chosen
    down = _powers(_INVERSE, len(raw))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(CODES[raw] * _powers(_BASE, len(raw))[:-1])])
    marks = mix((sums[known:] - sums[:-known]) * down[:len(raw) - known + 1])
    low = np.uint64((1 << 32) - 1)
    at = (_least((marks & ~low) | np.arange(len(marks), dtype=np.uint64), length - known + 1) & low).astype(np.int64)
    start = np.flatnonzero(np.arange(len(at)) + length <= ends[:len(at)])
    at = at[start]
    first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (start[1:] != start[:-1] + 1))[:len(at)])
    begin, last = start[first], start[np.append(first[1:], len(start)) - 1]
    text = (sums[last + length] - sums[begin]) * down[begin]
    return np.stack([marks[at[first]].view(np.int64), mix(text + (at[first] - begin).astype(np.uint64)).view(np.int64),
                     begin, at[first] - begin, last - begin + 1])


def _repeats(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows share all keys with another row, and which are the first with theirs."""
    order = np.lexsort(keys)
    new = np.ones(len(order) + 1, bool)
    new[1:-1] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    repeated, first = np.empty(len(order), bool), np.empty(len(order), bool)
    first[order] = new[:-1]
    repeated[order] = ~(new[:-1] & new[1:])
    return repeated, first


def _entries(length: int, span: int):
    """The suffix array entries of each batch of texts. Repeats within a batch are settled at once: only the
    first of them keeps its fingerprints, so that a frequent passage does not load one task."""
    names = [field.split()[0] for field in ENTRY.split(", ")]

    def entries(batches):
        for batch in batches:
            raw, bounds = utf8_buffers(batch.column("text"))
            rows, ends = batch.column("row").to_numpy(), np.repeat(bounds[1:], np.diff(bounds))
            parts = []
            for a in range(0, len(raw), span):
                part = stretches(raw[a:a + span + length - 1], ends[a:a + span + length - 1] - a, length)
                part[2] += a
                parts.append(part)
            landmark, stretch, start, lead, strings = np.concatenate(parts, axis=1) if parts else np.empty((5, 0), np.int64)
            repeated, first = _repeats(stretch, landmark)
            text = np.searchsorted(bounds, start, "right") - 1
            columns = [pa.array(rows[text]), pa.array(landmark, mask=~first), pa.array(stretch, mask=~first),
                       pa.array(start - bounds[text]), pa.array(lead.astype(np.int32)), pa.array(strings.astype(np.int32)),
                       pa.array(repeated)]
            yield pa.RecordBatch.from_arrays(columns, names=names)
    return entries


def _pieces(length: int):
    """The text of each stretch that ``crowded`` lists."""
    names = [field.split()[0] for field in PIECE.split(", ")]

    def pieces(batches):
        for batch in batches:
            raw, bounds = utf8_buffers(batch.column("text"))
            lists = batch.column("crowded")
            text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            found = lists.flatten()
            for a in range(0, len(text), PIECES):
                own, part = text[a:a + PIECES], found.slice(a, PIECES)
                start, strings = part.field("start").to_numpy(), part.field("strings").to_numpy()
                sizes = strings.astype(np.int64) + length - 1
                edges = np.concatenate([[0], np.cumsum(sizes)])
                data = raw[np.repeat(bounds[own] + start - edges[:-1], sizes) + np.arange(edges[-1])]
                piece = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([pa.array(batch.column("row").to_numpy()[own]), part.field("landmark"),
                                                  part.field("part"), part.field("start"), piece], names=names)
    return pieces


def _strings(length: int):
    """Fingerprint and place of each string of the pieces."""
    most = length - length // 2 + 1
    up, down = _powers(_BASE, length + most - 2), _powers(_INVERSE, most - 1)

    def strings(batches):
        for batch in batches:
            for part in (batch.slice(a, PIECES) for a in range(0, batch.num_rows, PIECES)):
                data = part.column("piece").cast(pa.large_binary())
                edges = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]
                raw = np.append(np.frombuffer(data.buffers()[2], np.uint8)[:edges[-1]], np.zeros(length + most, np.uint8))
                codes = CODES[raw[edges[:-1, None] + np.arange(length + most - 1)]] * up
                sums = np.concatenate([np.zeros((len(data), 1), np.uint64), np.cumsum(codes, 1)], axis=1)
                prints = mix((sums[:, length:length + most] - sums[:, :most]) * down).view(np.int64)
                piece, offset = np.nonzero(np.arange(most) <= np.diff(edges)[:, None] - length)
                columns = [prints[piece, offset], (part.column("landmark").to_numpy()[piece] >> 32).astype(np.int32),
                           part.column("row").to_numpy()[piece], part.column("start").to_numpy()[piece] + offset]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["string", "mark", "row", "start"])
    return strings


def _equal_neighbours(batches):
    """Places of the strings, sorted by fingerprint, that are equal to one beside them."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch])
        string, mark = table["string"].to_numpy(), table["mark"].to_numpy()
        same = (string[1:] == string[:-1]) & (mark[1:] == mark[:-1])
        keep = np.append(False, same) | np.append(same, False)
        yield from table.select(["row", "start"]).filter(pa.array(keep[:len(table)])).combine_chunks().to_batches()
        held = batch.slice(batch.num_rows - 1) if batch.num_rows else held


def _cut(length: int, schema: T.StructType):
    """Take the strings that begin at ``starts`` (with ``strings`` more each) out of their text."""
    def cut(batches):
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("doc").field("text"), batch.column("spans")):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if spans.is_valid:
                    start, strings = [spans.values.field(n).to_numpy() for n in ("start", "strings")]
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + strings + length - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                out.append((len(data), int(gone.sum()), int(begins.sum()), data[~gone].tobytes()))
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *[pa.array(c, t) for c, t in zip(
                columns, [pa.int64()] * 3 + [pa.binary()])]], names=schema.fieldNames())
    return cut


class PassageIndex:
    """Suffix arrays of the texts (``row``, ``text``) added so far, in levels of 1, 2, 4, ... batches."""

    span = SPAN

    def __init__(self, stages: Stages, length: int = LENGTH):
        self.stages, self.length = stages, length
        self.levels: list[tuple[int, DataFrame, str]] = []  # batches, entries and their folder
        self.found: list[DataFrame] = []  # repeated stretches that the levels don't hold

    def add(self, texts: DataFrame) -> None:
        """Index a batch, and note which of its stretches, and of those indexed before, are repeated."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, newer, *one), (_, older, *other) = self.levels.pop(), self.levels.pop()
            merged = self.stages.store(newer.unionAll(older).repartition("landmark").sortWithinPartitions("landmark", "stretch"))
            self.levels.append((2 * size, merged, self.stages.newest))
            for folder in one + other:
                self.stages.remove(folder)
        array = texts.select("row", "text").mapInArrow(_entries(self.length, self.span), ENTRY).withColumn("added", F.lit(True))
        for _, level, _ in self.levels:
            array = array.unionAll(level.withColumn("added", F.lit(False)))
        # Entries without fingerprints are settled; they are dealt out by their row.
        same = Window.partitionBy("landmark", "stretch", F.when(F.col("landmark").isNull(), F.col("row")))
        order = same.orderBy("added", "row", "start")
        scanned = self.stages.store(
            array.withColumn("number", F.row_number().over(order)).withColumn("next", F.lead("row").over(order))
            .withColumn("repeated", F.col("repeated") | F.col("landmark").isNull() | (F.col("number") > 1) | F.col("next").isNotNull())
            .withColumn("added", F.col("added") & (F.col("number") == 1) & F.col("landmark").isNotNull())
            .where("added or repeated")
            .select("row", *[F.when(F.col("added"), F.col(c)).alias(c) for c in ("landmark", "stretch")], "start", "lead", "strings", "repeated", "added"),
            apart="added")
        self.found.append(scanned.where("NOT added").select("row", "start", "strings"))
        self.levels.append((1, scanned.where("added").drop("added"), self.stages.newest + "/added=true"))

    def repeated(self, texts: DataFrame) -> DataFrame:
        """``row``, ``start``, ``strings``: where repeated strings begin, as runs. ``texts`` holds all that was added."""
        entries = self.levels[0][1]
        for _, level, _ in self.levels[1:]:
            entries = entries.unionAll(level)
        most = self.length - self.length // 2 + 1
        shared = entries.groupBy("landmark").agg(F.min("stretch").alias("low"), F.max("stretch").alias("high"), F.count("*").alias("n")) \
            .where("low < high").select("landmark", F.ceil(most / F.least(F.ceil(F.col("n") / PART), F.lit(most))).cast("int").alias("width"))
        # Equal strings have their landmark equally far in, so the strings of a frequent landmark are dealt out by that.
        narrow = entries.join(shared, "landmark").withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((most - 1) / F.col("width")).cast("int")))) \
            .withColumn("skip", F.greatest(F.lit(0), F.expr("lead - (part + 1) * width + 1"))) \
            .withColumn("left", F.least(F.col("strings"), F.expr("lead - part * width + 1")) - F.col("skip")).where("left > 0")
        crowded = narrow.groupBy("row").agg(F.collect_list(F.struct(
            (F.col("start") + F.col("skip")).alias("start"), F.col("left").alias("strings"), "landmark", "part")).alias("crowded"))
        strings = texts.join(crowded, "row").select("row", "text", "crowded").mapInArrow(_pieces(self.length), PIECE) \
            .repartition("landmark", "part").mapInArrow(_strings(self.length), "string long, mark int, row long, start long")
        single = self.stages.store(strings.sortWithinPartitions("string", "mark").mapInArrow(_equal_neighbours, "row long, start long")) \
            .withColumn("strings", F.lit(1))
        out = single.unionAll(entries.where("repeated").select("row", "start", "strings"))
        for found in self.found:
            out = out.unionAll(found)
        return out


def cut_repeated_passages(documents: DataFrame, length: int = LENGTH, batches: int = BATCHES) -> DataFrame:
    """Documents without the passages that occur anywhere else in them, or elsewhere in the same text.

    Every byte that lies in a string of ``length`` bytes (UTF-8) which also begins at another place goes, at all of
    its places; strings never reach from one text into the next. Needs ``text``. Returns ``doc`` (each input row),
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept`` (the bytes that stay, as a cut may
    split a character). Null texts count as empty. Repeated rows are copies of each other like any others.
    """
    stages = Stages(documents.sparkSession, "repeated-passages")
    numbered = stages.store(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), by="row")
    texts = numbered.select("row", "doc.text")
    index = PassageIndex(stages, length)
    for batch in range(batches):
        index.add(texts.where(F.col("row") % batches == batch))
    spans = index.repeated(texts).groupBy("row").agg(F.collect_list(F.struct("start", "strings")).alias("spans"))
    schema = T.StructType([numbered.schema["doc"], *[T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")],
                           T.StructField("kept", T.BinaryType())])
    return numbered.join(spans, "row", "left").select("doc", "spans").mapInArrow(_cut(length, schema), schema)


def run_cut_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document of a folder repeats elsewhere, and a digest of the rest."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return cut_repeated_passages(documents).select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
