"""Conversation repair against an exhaustive search, on turns made up for the tests."""

import re
from hashlib import sha256

import numpy as np

from meterline.llm import turn_repair

SAYINGS = ["Fine.", "Why?", "so", " ", "", "Go on! \n", "é.", "No.."]


def fault_of(role, text, earlier):
    if not text.strip(" \t\n\v\f\r"):
        return "blank"
    if (role, text) in earlier:
        return "duplicate"
    return None if text.rstrip(" \t\n\v\f\r")[-1] in ".!?" else "truncated"


def walk(turns, faults):
    """Least (cost, letters, lines) of all ways to edit the turns, found step by step."""
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    states = {(0, ""): (0, "", ())}
    done = None
    for _ in range(3 * len(turns) + 4):
        new = {}
        for (i, last), (cost, letters, lines) in states.items():
            if i == len(turns) and last in ("", "a"):
                done = min(x for x in (done, (cost, letters, lines)) if x)
            steps = [("I", 3, i, r, "") for r in ("user", "assistant")]
            if i < len(turns):
                role, text = turns[i]
                steps.append(("D", 4, i + 1, None, None))
                if faults[i] not in ("blank", "duplicate"):
                    extra = 3 * (faults[i] == "truncated")
                    steps += [("K", extra, i + 1, role, text), *[("R", 3 + extra, i + 1, r, text) for r in ("user", "assistant")]]
            for letter, price, at, role, text in steps:
                if role is not None and role[0] not in after[last]:
                    continue
                key = (at, last if role is None else role[0])
                found = (cost + price, letters + letter, lines if role is None else (*lines, f"{role}:{text}"))
                new[key] = min(new.get(key, found), found)
        states = new
    return done


def test_cheapest_edits(spark):
    rng, rows, want = np.random.default_rng(5), [], {}
    for conv in range(150):
        turns = []
        for turn in range(int(rng.integers(1, 11))):
            role = str(rng.choice(["system", "user", "assistant", "user", "assistant", "tool", " "]))
            turns.append((turn * int(rng.integers(1, 3)) if turn else 0, role, str(rng.choice(SAYINGS)) + str(rng.choice(["", "", f"{turn}."]))))
        turns.sort()
        said, faults = set(), []
        for _, role, text in turns:
            faults.append(fault_of(role, text, said))
            said.add((role, text))
        numbers = {t for t, _, _ in turns}
        pairs = [a[1][0] + b[1][0] for a, b in zip(turns, turns[1:])]
        cost, audit, lines = walk([t[1:] for t in turns], faults)
        want[conv] = (max(numbers) - min(numbers) + 1 - len(numbers), *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
                      sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, sha256("\n".join(lines).encode()).hexdigest())
        rows += [(conv, *t) for t in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    repaired, report = turn_repair.repair_conversations(table)
    assert {r.conv_id: tuple(r)[1:] for r in report.collect()} == want
    roles = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.position)):
        roles[r.conv_id] = roles.get(r.conv_id, "") + r.role[0]
    assert all(re.fullmatch("s?(ua)+", r) for r in roles.values())


def test_odd_rows(spark):
    """Nulls anywhere, a long conversation, and no rows."""
    long = [(7, i, ("user", "assistant")[i % 2], f"{i}.") for i in range(30_001)]
    odd = [(None, 1, "user", "a."), (1, None, None, "b."), (1, None, "user", None), (1, 4, "user", "c.")]
    _, report = turn_repair.repair_conversations(spark.createDataFrame(long + odd, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: (r.gaps, r.blank, r.illegal, r.cost, r.audit) for r in report.collect()}
    assert found == {7: (0, 0, 0, 3, "K" * 30_001 + "I"), None: (0, 0, 0, 3, "KI"), 1: (0, 1, 2, 10, "RDR")}
    assert turn_repair.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))[1].count() == 0
