"""Connected components of an edge table, with DataFrame operations only."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.stages import Stages


def _stars(edges: DataFrame, towards_larger: bool) -> DataFrame:
    """Link neighbours of each node to the least of them: its larger neighbours, or its smaller ones and itself."""
    both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) \
        if towards_larger else edges
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    if towards_larger:
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")) \
            .unionAll(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node it is connected with) for every node of ``edges`` (``a``, ``b``).

    Alternates between linking larger neighbours and linking smaller neighbours to a node's least
    neighbour until each component is a star. Every round is written to the shared folder, so lost
    executors cost one round and no node's neighbours are ever gathered in one row.
    """
    stages, folders = Stages(edges.sparkSession, "components"), []
    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        current = stages.store(current)
        folders.append(stages.newest)
        if len(folders) > 1:  # nothing reads the round before the last any more
            stages.remove(folders.pop(0))
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before, current = state, _stars(_stars(current, True), False)
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionAll(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _between(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) whose nodes are not in one group yet, with their groups ``x`` and ``y``."""
    return pairs.join(groups.select(F.col("node").alias("a"), F.col("component").alias("x")), "a", "left") \
        .join(groups.select(F.col("node").alias("b"), F.col("component").alias("y")), "b", "left") \
        .select("a", "b", F.coalesce("x", "a").alias("x"), F.coalesce("y", "b").alias("y")).where("x != y")


def linked_within_lists(entries: DataFrame, near: Callable[[Column, Column], Column],
                        similar: Callable[[DataFrame], DataFrame], pairs: DataFrame | None = None) -> DataFrame:
    """Links that join up all similar nodes which meet in a list, without comparing all pairs of a list.

    ``entries`` has ``list``, ``node`` and ``info``. ``near`` is a cheap necessary condition on two infos and
    ``similar`` keeps the pairs (``a``, ``b``) that really are; ``pairs`` are further ones to compare. Every node
    is compared with the least of its lists' least nodes first, then with those that are still in another group.
    The largest group of each list stays as it is: only nodes outside it are compared with the list's nodes of
    other groups. Links found after the first ones join groups, so a node that is in many lists adds few.
    """
    stages = Stages(entries.sparkSession, "lists")

    def joined(groups: DataFrame, more: DataFrame) -> DataFrame:
        return groups.select(F.col("node").alias("a"), F.col("component").alias("b")) \
            .unionAll(_between(similar(more), groups).select(F.greatest("x", "y"), F.least("x", "y")).distinct())

    leader = entries.groupBy("list").agg(F.min(F.struct("node", "info")).alias("leader"))
    stars = stages.store(entries.join(leader, "list").where("node > leader.node").where(near(F.col("info"), F.col("leader.info")))
                         .select(F.col("leader.node").alias("a"), F.col("node").alias("b")).distinct())
    first = stars.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    groups = connected_components(similar(first if pairs is None else first.unionAll(pairs.select("a", "b")).distinct()))
    groups = connected_components(joined(groups, _between(stars, groups).select("a", "b")))
    grouped = stages.store(entries.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    main = grouped.groupBy("list", "component").count() \
        .groupBy("list").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    outside = grouped.join(main, "list").where("component != main") \
        .select("list", *[F.col(c).alias(f"other_{c}") for c in ("node", "info", "component")])
    rest = grouped.join(outside, "list").where("component != other_component") \
        .where(near(F.col("info"), F.col("other_info"))) \
        .select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct()
    return joined(groups, rest)


def compare_short_lists(names: list[str], near: Callable[[np.ndarray, np.ndarray], np.ndarray], long_list: int):
    """For ``mapInArrow``: candidate pairs of each list; one longer than ``long_list`` is handed on entry by entry.

    The columns ``names`` are integers, the list and the node first. Rows come sorted by list, with equal ones together.
    ``near`` takes these columns of the two sides of some pairs and tells which can be similar. A pair has its nodes in
    the second column and in ``other``, and null elsewhere.
    """
    def pairs(rows: np.ndarray) -> np.ndarray:
        first = np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1]))
        counts = np.diff(np.append(first, rows.shape[1]))
        end = np.repeat(first + counts, counts)
        at, out = np.arange(rows.shape[1]), [np.empty((2, 0), np.int64)]
        for step in range(1, int(counts.max(initial=0))):
            at = at[at + step < end[at]]
            x, y = rows[:, at], rows[:, at + step]
            found = near(x, y) & (x[1] != y[1])
            out.append(np.stack([x[1, found], y[1, found]]))
        found = np.sort(np.concatenate(out, axis=1), axis=0)
        found = found[:, np.lexsort(found)]
        return found[:, np.append(True, (found[:, 1:] != found[:, :-1]).any(axis=0))[:found.shape[1]]]

    def whole_lists(batches):
        """Batches cut so that a list lies in one of them, unless it is long; with a mark for long lists."""
        rest = np.empty((len(names), 0), np.int64)
        current = None
        for batch in batches:
            rows = np.concatenate([rest, np.stack([batch.column(n).to_numpy() for n in names])], axis=1)
            rows = rows[:, np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))[:rows.shape[1]]]
            if current is not None:
                same = rows[0] == current
                yield rows[:, same], True
                rows = rows[:, ~same]
            if not rows.shape[1]:
                rest = rows
                continue
            current = None
            first = np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1]))
            counts = np.diff(np.append(first, rows.shape[1]))
            large = np.repeat(counts > long_list, counts)
            last = rows[0] == rows[0, -1]
            yield rows[:, large], True
            yield rows[:, ~large & ~last & np.repeat(counts > 1, counts)], False
            if large[-1]:
                current, rest = rows[0, -1], np.empty((len(names), 0), np.int64)
            else:
                rest = rows[:, last]
        yield rest, False

    def compare(batches):
        for rows, handed_on in whole_lists(batches):
            if handed_on and rows.shape[1]:
                columns = [*[pa.array(c) for c in rows], pa.nulls(rows.shape[1], pa.int64())]
            elif rows.shape[1]:
                found = pairs(rows)
                columns = [pa.nulls(found.shape[1], pa.int64())] * len(names) + [pa.array(found[1])]
                columns[1] = pa.array(found[0])
            else:
                continue
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "other"])
    return compare
