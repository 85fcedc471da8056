"""Removal of repeated passages against a brute-force version, on texts made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import repeated_passages

LETTERS = np.array(list("abcdefgh é\n"))


def noise(seed, n):
    return "".join(np.random.default_rng(seed).choice(LETTERS, n))


def brute_force(texts, length):
    """Number of bytes and removed bytes, runs, and what stays, of each text."""
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i:i + length]] = seen.get(d[i:i + length], 0) + 1
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        out.append((len(d), int(gone.sum()), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("span", [1 << 20, 700])
def test_repeated_bytes_go(spark, monkeypatch, span):
    """Copies, shared passages at any place, overlaps, texts that repeat themselves, and odd texts."""
    monkeypatch.setattr(repeated_passages.PassageIndex, "span", span)
    a, b, shared = noise(1, 900), noise(2, 700), noise(3, 260)
    texts = [a, a, b, b[:350] + "x" + b[351:], noise(4, 120) + shared + noise(5, 80), shared, noise(6, 40) + shared[:230] + "!",
             shared[30:] + shared[:200], "ab" * 300, noise(7, 199), noise(8, 200), noise(8, 200) + "c", None, "", "x",
             noise(9, 150) + a[100:299], a[50:249] + noise(10, 9), a[400:700] * 2]
    texts += [noise(20 + i, 130 + i) + shared + noise(50 + i, 90) for i in range(20)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_bytes", F.lit("kept"))
    found = repeated_passages.cut_repeated_passages(rows.repartition(5)).collect()
    want = brute_force(texts, 200)
    assert {r.doc.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == dict(enumerate(want))
    assert {r.doc.n_bytes for r in found} == {"kept"}


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, noise(1, 300)), (1, noise(1, 300)), (None, noise(2, 300)), (None, None)], "doc_id long, text string")
    found = repeated_passages.cut_repeated_passages(rows).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in found) == sorted(
        [(n := len(noise(1, 300).encode()), n), (n, n), (len(noise(2, 300).encode()), 0), (0, 0)])
    assert repeated_passages.cut_repeated_passages(rows.limit(0)).count() == 0
