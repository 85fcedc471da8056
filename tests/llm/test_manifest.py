"""The manifest against a plain tree, on rows made up for the tests."""

from hashlib import sha256

from meterline.llm import manifest


def node(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Siblings of each leaf from the bottom up, and the root."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            siblings[leaf] += nodes[i ^ 1:(i ^ 1) + 1]
        at = [i // 2 for i in at]
        nodes = [node(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return siblings, nodes[0]


def test_proofs(spark):
    """Groups of several sizes, one beyond a slot array, ids far apart and below zero, and a copy that differs in some rows."""
    sizes = {None: 1, "": 2, "de": 5, "en": 1100, "é": 3, "fr": 8}
    rows = [((i - 3) * (1 if g == "en" else 40_000_000_007), g, node(str(i), str(g)), node("altered" * (i % 4 == 1), str(i), str(g)))
            for g, n in sizes.items() for i in range(n)]
    groups = {}
    for i, g, leaf, _ in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(g, []).append((i, leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for _, leaf in groups[g]]) for g in order}
    above, root = tree([trees[g][1] for g in order])
    want = {(g, i): (node(*siblings, *above[order.index(g)]), trees[g][1])
            for g in order for (i, _), siblings in zip(groups[g], trees[g][0])}
    table = spark.createDataFrame(rows, "id long, grp string, leaf string, held string").repartition(4)
    found = manifest.check_copies(manifest.build_manifest(table)).collect()
    assert {(r.grp, r.id): (r.proof, r.subroot) for r in found} == want and {r.root for r in found} == {root}
    assert all(r.verified == (r.held == r.leaf) for r in found) and not all(r.verified for r in found)


def test_odd_rows(spark):
    """Rows without ids come first; rows that share an id are one leaf."""
    a, b, c, d = sorted(node(x) for x in "abcd")
    table = spark.createDataFrame([(None, "x", b, b), (None, "x", a, a), (5, "x", d, d), (5, "x", c, c), (5, "x", c, c)],
                                  "id long, grp string, leaf string, held string")
    found = manifest.check_copies(manifest.build_manifest(table)).collect()
    assert {r.root for r in found} == {tree([a, b, node(c, d)])[1]} and len(found) == 3 and all(r.verified for r in found)
    assert manifest.check_copies(manifest.build_manifest(table.limit(0))).count() == 0
