"""Repair conversations whose turns were damaged, with the cheapest edits.

Training needs a conversation to be an optional system turn, then user and assistant turns by turns, with an
answer at the end. Turns can be kept, given another role, deleted, or inserted. What is cheapest is found by dynamic
programming over four positions in that pattern. Only the role and the fault of a turn matter, so a turn is one of a
few symbols, and the costs of the four positions, less their least one, take only a few values. For every block of
``BLOCK`` symbols and every such cost vector the result is therefore computed beforehand (the method of the Four
Russians), and a conversation is processed block by block from its end. To find the edits themselves, blocks are
expanded again from the start, which also picks the first of equally cheap edits in the order of their letters.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.stages import Stages

BLOCK = 4
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3  # costs; the last comes on top for a truncated turn that stays
#: Positions in the pattern: before everything, after the system turn, after a user turn, after an assistant turn.
START, OPENED, ASKED, ANSWERED = range(4)
#: The role that may come next, besides a system turn at the start, and the position after it.
NEXT = {START: ("user", ASKED), OPENED: ("user", ASKED), ASKED: ("assistant", ANSWERED), ANSWERED: ("user", ASKED)}
KINDS = ["s", "u", "a", ""]  # first letters of roles; the last stands for all others
UNUSABLE = 2 * len(KINDS)  # symbol of a blank or repeated turn; others are 2 * kind + (1 if truncated)
SYMBOLS = UNUSABLE + 1
FAULTS = ["", "blank", "duplicate", "truncated"]


def choices(symbol: int | None, position: int) -> list[tuple[str, int, int, bool]]:
    """``(letter, cost, position after it, whether it uses up the turn)`` of the edits, in the order of their letters."""
    role, after = NEXT[position]
    insert = ("I", INSERT, after, False)
    if symbol is None:
        return [insert]
    if symbol == UNUSABLE:
        return [("D", DELETE, position, True), insert]
    kind, extra = KINDS[symbol // 2], TRUNCATED * (symbol % 2)
    found = [("D", DELETE, position, True), insert]
    if kind == role[0]:
        found.append(("K", KEEP + extra, after, True))
    elif kind == "s" and position == START:
        found.append(("K", KEEP + extra, OPENED, True))
    return [*found, ("R", REROLE + extra, after, True)]


def before(symbol: int | None, costs: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from each position on, given that cost after the turn (or, without one, at the end)."""
    used = [min([c + costs[p] for _, c, p, uses in choices(symbol, position) if uses], default=costs[position]) for position in range(4)]
    for _ in range(3):  # turns that may have to be inserted one after another
        used = [min(used[position], INSERT + used[NEXT[position][1]]) for position in range(4)]
    return tuple(used)


ENDED = before(None, (0, 99, 99, 0))  # nothing at all, or an answer, may be the end


@lru_cache(maxsize=1)
def block_tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All normalised cost vectors, and for each of them and each symbol, then for each block, the next vector and cost.

    A block's number has its last symbol as the lowest digit to the base ``SYMBOLS``.
    """
    vectors = [tuple(c - min(ENDED) for c in ENDED)]
    moves, costs = [], []
    for vector in vectors:  # grows until no symbol leads to a new vector
        for symbol in range(SYMBOLS):
            found = before(symbol, vector)
            costs.append(min(found))
            found = tuple(c - min(found) for c in found)
            if found not in vectors:
                vectors.append(found)
            moves.append(vectors.index(found))
    one, cost = np.array(moves).reshape(-1, SYMBOLS), np.array(costs).reshape(-1, SYMBOLS)
    to, total = one, cost
    for _ in range(BLOCK - 1):
        total = (total[:, None, :] + cost[to].transpose(0, 2, 1)).reshape(len(vectors), -1)
        to = one[to].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, one, cost, to, total


def cheapest(symbols: bytes) -> tuple[int, str]:
    """Least cost of a conversation, and the letters of the edits; of equally cheap ones the first in ASCII order."""
    vectors, one, cost, to, total = block_tables()
    odd, vector, spent = len(symbols) % BLOCK, 0, min(ENDED)
    ends = []
    digits = np.frombuffer(symbols[odd:], np.uint8).reshape(-1, BLOCK).astype(np.int64) @ (SYMBOLS ** np.arange(BLOCK)[::-1])
    for number in digits[::-1]:
        ends.append(vector)
        spent += total[vector, number]
        vector = to[vector, number]
    blocks = [symbols[a:a + BLOCK] for a in range(odd, len(symbols), BLOCK)]
    if odd:
        blocks.insert(0, symbols[:odd])
        ends.append(vector)
        for symbol in reversed(symbols[:odd]):
            spent += cost[vector, symbol]
            vector = one[vector, symbol]
    spent += vectors[vector][START]
    letters, position = [], START

    for block, end in zip(blocks, reversed(ends)):
        inner = [vectors[end]]
        for symbol in reversed(block):
            inner.append(before(symbol, inner[-1]))
        for symbol, now, later in zip(block, inner[::-1], inner[-2::-1]):
            uses = False
            while not uses:
                letter, _, position, uses = next(
                    c for c in choices(symbol, position) if c[1] + (later if c[3] else now)[c[2]] == now[position])
                letters.append(letter)
    while position not in (START, ANSWERED):
        letters.append("I")
        position = NEXT[position][1]
    return int(spent), "".join(letters)


PLAN = ["gaps", *FAULTS[1:], "illegal", "cost", "audit"]
PLAN_SCHEMA = "conv_id long, " + ", ".join(f"{n} {'string' if n == 'audit' else 'long'}" for n in PLAN)
TURN_SCHEMA = "conv_id long, position long, role string, text string, digest string"
OUT_ROWS = 1000  # rows that a task hands on at once


def _rows(batches, names: list[str]):
    """Rows of all batches, one by one; a conversation may begin in one batch and end in another."""
    for batch in batches:
        yield from zip(*[batch.column(n).to_pylist() for n in names])


def _plan(batches):
    """What each conversation lacks and its cheapest edits; a byte per turn is all that is held."""
    out = []
    for conv_id, turns in groupby(_rows(batches, ["conv_id", "turn", "kind", "fault"]), key=itemgetter(0)):
        symbols, faults, illegal, numbers, last, span = bytearray(), [0] * len(FAULTS), 0, 0, None, 0
        before_this = None
        for _, turn, kind, fault in turns:
            symbols.append(UNUSABLE if 0 < fault < 3 else 2 * kind + (fault == 3))
            faults[fault] += 1
            if before_this is not None:
                illegal += KINDS[before_this] + KINDS[kind] not in ("su", "ua", "au")
            before_this = kind
            if turn is not None and turn != last:
                span += 1 if last is None else turn - last
                numbers, last = numbers + 1, turn
        cost, audit = cheapest(bytes(symbols))
        out.append((conv_id, span - numbers, *faults[1:], illegal, cost, audit))
        if len(out) == OUT_ROWS:
            yield _batch(out, PLAN_SCHEMA)
            out = []
    yield _batch(out, PLAN_SCHEMA)


def _apply(batches):
    """Turns of the repaired conversations and, after those of each one, a row with their digest."""
    out = []
    for conv_id, rows in groupby(_rows(batches, ["conv_id", "audit", "role", "text"]), key=itemgetter(0)):
        letters, position, sha, number = iter(next(rows)[1]), START, sha256(), 0
        for _, _, role, text in chain(rows, [(None, None, None, None)]):
            for letter in letters:
                if letter == "D":
                    break
                needed, after = NEXT[position]
                new_role = role if letter == "K" else needed
                position = OPENED if new_role[0] == "s" else after
                new_text = "" if letter == "I" else text
                sha.update(f"{chr(10) * (number > 0)}{new_role}:{new_text}".encode())
                out.append((conv_id, number, new_role, new_text, None))
                number += 1
                if letter != "I":
                    break
            if len(out) >= OUT_ROWS:
                yield _batch(out, TURN_SCHEMA)
                out = []
        out.append((conv_id, None, None, None, sha.hexdigest()))
    yield _batch(out, TURN_SCHEMA)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], types[t]) for i, (_, t) in enumerate(fields)],
                                      names=[n for n, _ in fields])


def _class(role: Column) -> Column:
    """Place of a role's first letter in ``KINDS``."""
    first = F.substring(role, 1, 1)
    return F.when(first == "s", 0).when(first == "u", 1).when(first == "a", 2).otherwise(3)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired turns, and a report per conversation, of ``turns`` (``conv_id`` long, ``turn`` long, ``role``, ``text``).

    Turns are taken in the order of their number, null first, then of role and text. Null roles and texts count as one
    space. A turn is faulty if it is blank, else if the same role said the same before, else if it does not end in
    ``.``, ``!`` or ``?``. The report has ``gaps`` (missing turn numbers), a count per first fault, ``illegal`` (neighbours
    whose roles do not follow each other), ``cost``, ``audit`` (a letter per edit: delete, insert, keep, rerole) and ``digest``
    (SHA-256 of the repaired ``role:text`` lines). Repaired turns are numbered by ``position`` from 0. Other columns are
    ignored, a null ``conv_id`` is a conversation of its own, and an empty table gives empty tables. Conversations may be
    of any length: their turns stream through a task, which holds no more than a byte and a letter for each.
    """
    stages = Stages(turns.sparkSession, "turn-repair")
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), 1).when(F.col("seen") > 1, 2) \
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), 3).otherwise(0)
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "seen")
    stored = stages.store(rows.withColumn("seen", F.row_number().over(seen)).select(
        "conv_id", "turn", "role", "text", _class(F.col("role")).alias("kind"), fault.alias("fault"), F.row_number().over(ordered).alias("number")))
    plans = stages.store(stored.select("conv_id", "turn", "kind", "fault", "number").repartition("conv_id")
                         .sortWithinPartitions("conv_id", "number").mapInArrow(_plan, PLAN_SCHEMA))
    both = stored.select("conv_id", "number", F.lit(None).cast("string").alias("audit"), "role", "text").unionByName(
        plans.select("conv_id", F.lit(0).alias("number"), "audit"), allowMissingColumns=True)
    done = stages.store(both.repartition("conv_id").sortWithinPartitions("conv_id", "number")
                        .mapInArrow(_apply, TURN_SCHEMA))
    digests = done.where("digest is not null").select(F.col("conv_id").alias("same_id"), "digest")
    report = plans.join(digests, F.col("conv_id").eqNullSafe(F.col("same_id"))).drop("same_id")
    return done.where("digest is null").drop("digest"), report
