"""A Merkle manifest of a dataset: one digest that stands for all rows, and a short proof for each of them.

Rows are the leaves of one tree per group, in the order of their ids; the roots of the groups, in the order of
the groups' names, are the leaves of a last tree. Leaves are not sorted to find their places. The ids of a group are
merged into bitmaps, and a directory of the bitmaps' bit counts tells how many ids come before each of them. The rank
of an id in its bitmap, added to that, is the leaf's place. Places are then gathered in slot arrays of ``SLOTS``
nodes; a task reduces such an array by ``LEVELS`` levels, and so on until a group has one node left.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.stages import Stages

BITMAP_BITS = 15  # of an id: the size that Spark's bitmap functions have
STEP_BITS = 16  # of an id that each step of the directory covers
LEVELS = 10
SLOTS = 1 << LEVELS
BITMAP = ["grp", "known", "high"]


def digest(*parts: Column) -> Column:
    """SHA-256 (lowercase hex) of the parts: ``-`` for null, else the value's bytes in UTF-8, ``:`` and the value."""
    texts = [p.cast("string") for p in parts]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hash(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def directory(bitmaps: DataFrame) -> DataFrame:
    """For each bitmap (``n`` bits set) how many ids of its group come ``before`` it, and the group's ``nodes``.

    Counts are added up step by step of the id, so that no window holds more than ``2 ** STEP_BITS`` rows.
    """
    steps = ["grp", "known", "highest", "higher", "high"]
    out = bitmaps.withColumn("higher", F.shiftright("high", STEP_BITS)).withColumn("highest", F.shiftright("high", 2 * STEP_BITS))
    counts, before = out.select(*steps, "n"), F.lit(0)
    for depth in range(len(steps) - 1, 0, -1):
        counts = counts.groupBy(*steps[:depth + 1]).agg(F.sum("n").alias("n"))
        earlier = Window.partitionBy(*steps[:depth]).orderBy(steps[depth]).rowsBetween(Window.unboundedPreceding, -1)
        out = out.join(counts.select(*steps[:depth + 1], F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(f"before_{depth}")),
                       steps[:depth + 1])
        before = before + F.col(f"before_{depth}")
    nodes = counts.groupBy("grp").agg(F.sum("n").alias("nodes"))
    return out.join(nodes, "grp").select(*BITMAP, "bits", before.alias("before"), "nodes")


def _place(names: list[str]):
    """The place of each leaf: the ids before its bitmap, and the bits before its own."""
    def place(leaves: pa.Table, bitmap: pa.Table) -> pa.Table:
        bits = np.unpackbits(np.frombuffer(bitmap["bits"][0].as_py(), np.uint8), bitorder="little").astype(np.int64)
        rank = (np.cumsum(bits) - bits)[leaves["number"].to_numpy() & ((1 << BITMAP_BITS) - 1)]
        found = {"place": pa.array(rank + bitmap["before"][0].as_py()), "nodes": pa.array([bitmap["nodes"][0].as_py()] * len(leaves))}
        return pa.table({n: found[n] if n in found else leaves[n] for n in names})
    return place


def _reduce(slots: pa.Table) -> pa.Table:
    """Reduce a slot array: the ``top`` node, and each node's ``path`` to it.

    A path has a part per level: ``-`` for a node alone in its run, else ``<`` or ``>``, for a sibling on the
    left or right, and the sibling.
    """
    place = slots["place"].to_numpy() % SLOTS
    level = [""] * len(place)
    for slot, node in zip(place, slots["node"].to_pylist()):
        level[slot] = node
    levels = [level]
    for _ in range(min(LEVELS, (slots["nodes"][0].as_py() - 1).bit_length())):
        levels.append([_hash(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    paths = [""]
    for level in reversed(levels[:-1]):
        siblings = [f"<{level[i - 1]}" if i % 2 else f">{level[i + 1]}" if i + 1 < len(level) else "-" for i in range(len(level))]
        paths = [sibling + paths[i // 2] for i, sibling in enumerate(siblings)]
    return slots.append_column("path", pa.array([paths[i] for i in place], pa.string())) \
        .append_column("top", pa.array([levels[-1][0]] * len(place), pa.string()))


def _tree(stages: Stages, nodes: DataFrame) -> DataFrame:
    """``nodes`` (``grp``, ``place``, ``nodes`` in the group, ``node``, any others) with their ``path`` to the ``top``."""
    schema = T.StructType([*nodes.schema, T.StructField("path", T.StringType()), T.StructField("top", T.StringType())])
    array = F.shiftright("place", LEVELS)
    low = stages.store(nodes.groupBy("grp", array.alias("array")).applyInArrow(_reduce, schema))
    if low.where(F.col("nodes") > SLOTS).isEmpty():
        return low
    above = _tree(stages, low.where(F.col("place") % SLOTS == 0).select(
        "grp", array.alias("place"), F.shiftright(F.col("nodes") + SLOTS - 1, LEVELS).alias("nodes"), F.col("top").alias("node")))
    return low.drop("top").withColumn("array", array) \
        .join(above.select("grp", F.col("place").alias("array"), F.col("path").alias("rest"), "top"), ["grp", "array"]) \
        .withColumn("path", F.concat("path", "rest")).select(*schema.fieldNames())


def build_manifest(rows: DataFrame) -> DataFrame:
    """The tree over ``rows``: ``id`` (long), ``grp`` (string), ``leaf`` (digest) and ``held`` (the digest that a copy of
    the row has, to be checked against the tree).

    Returns ``id``, ``grp``, ``leaf``, ``held``, ``path``, ``subroot`` and ``root``. Groups come in the order of their names'
    bytes, null first. Rows without an id come first in their group, in the order of their digests. Rows that share an id in
    their group are one leaf and one row of the result: the digest of their different digests in ascending order.
    """
    stages = Stages(rows.sparkSession, "manifest")
    number = F.coalesce("id", F.conv(F.substring("leaf", 1, 15), 16, 10).cast("long"))
    found = F.array_sort(F.collect_set(F.struct("leaf", "held")))

    def joined(name: str) -> Column:
        return F.when(F.size("found") == 1, F.col("found")[0][name]) \
            .otherwise(F.sha2(F.array_join(F.transform("found", lambda x: x[name]), ""), 256)).alias(name)

    leaves = stages.store(
        rows.select(F.coalesce(F.concat(F.lit("="), "grp"), F.lit("")).alias("grp"), F.isnotnull("id").alias("known"), "leaf", "held",
                    number.alias("number")).groupBy("grp", "known", "number").agg(found.alias("found"))
        .select("grp", "known", "number", joined("leaf"), joined("held"), F.shiftright("number", BITMAP_BITS).alias("high")))
    bitmaps = leaves.groupBy(*BITMAP).agg(F.bitmap_construct_agg(F.col("number").bitwiseAND((1 << BITMAP_BITS) - 1)).alias("bits")) \
        .withColumn("n", F.bitmap_count("bits"))
    schema = "grp string, known boolean, number long, held string, node string, place long, nodes long"
    placed = leaves.withColumnRenamed("leaf", "node").groupBy(*BITMAP).cogroup(directory(stages.store(bitmaps)).groupBy(*BITMAP)) \
        .applyInArrow(_place([c.split()[0] for c in schema.split(", ")]), schema)
    trees = _tree(stages, placed)
    # One row per group goes through this window.
    groups = trees.where("place = 0").select(F.col("grp").alias("name"), F.lit("").alias("grp"), F.col("top").alias("node"),
                                             (F.row_number().over(Window.orderBy("grp")) - 1).cast("long").alias("place"),
                                             F.count("*").over(Window.partitionBy()).alias("nodes"))
    roots = _tree(stages, groups).select(F.col("name").alias("grp"), F.col("path").alias("rest"), F.col("top").alias("root"))
    return trees.join(roots, "grp").select(
        F.when(F.col("known"), F.col("number")).alias("id"), F.when(F.col("grp") != "", F.substring("grp", 2, 1 << 30)).alias("grp"),
        F.col("node").alias("leaf"), "held", F.concat("path", "rest").alias("path"), F.col("top").alias("subroot"), "root")


def check_copies(manifest: DataFrame) -> DataFrame:
    """``manifest`` with ``proof`` (the digest of the path's siblings), ``folded`` (the root that the held copy leads to)
    and ``verified`` (whether that is the manifest's root)."""
    schema = T.StructType([*manifest.schema, T.StructField("proof", T.StringType()), T.StructField("folded", T.StringType())])

    def fold(batches):
        for batch in batches:
            proofs, roots = [], []
            for path, node in zip(batch.column("path").to_pylist(), batch.column("held").to_pylist()):
                siblings, at = [], 0
                while at < len(path):
                    side, sibling = path[at], path[at + 1:at + 65]
                    if side == "-":
                        node, at = _hash(node), at + 1
                        continue
                    siblings.append(sibling)
                    node, at = _hash(sibling, node) if side == "<" else _hash(node, sibling), at + 65
                proofs.append(_hash(*siblings))
                roots.append(node)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(proofs, pa.string()), pa.array(roots, pa.string())],
                                             names=schema.fieldNames())

    return manifest.mapInArrow(fold, schema).withColumn("verified", F.col("folded") == F.col("root"))
