"""Text operations against brute-force versions, on small rows made up for the tests."""

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import (components, contamination, licences, packing, pii, quality, tool_calls,
                           toxicity, vector_search)

WORDS = "amber brook cedar delta ember frost grove heath inlet jetty knoll larch marsh north ocean pond quay ridge".split()


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Copies, edited copies, a benchmark passage, and odd texts."""
    base = [prose(i, 60 + i) for i in range(12)]
    edited = [" ".join(w if k != 7 + i else "changed" for k, w in enumerate(base[0].split())) for i in range(6)]
    odd = [None, "", "  \n\t ", "one", "Two  words", "É à x", "a" * 70_000, prose(1, 9) + "\n" + prose(5, 20)]
    return list(enumerate(base + base[:4] + edited + [prose(90, 30) + " " + base[3][:200]] + odd))


@pytest.fixture(scope="module")
def documents(spark, rows):
    """An extra column bears the name of a result column."""
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_words", F.lit("kept")).repartition(3)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_models_without_labels(spark, documents):
    """Nothing is rejected, and empty tables give empty results."""
    ratings = spark.createDataFrame([], "doc_id long, grade int, toxic int")
    for rows in (documents, documents.limit(0)):
        graded = quality.grade_documents(rows, quality.train_quality(rows, ratings)).where("doc.text rlike '[a-z]'").collect()
        assert all(r.keep for r in graded) and bool(graded) == (rows is documents)
        scored = toxicity.score_documents(rows, toxicity.train_chain(rows, ratings, ["toxic"]))
        assert scored.where("toxic_probability > 0.01").count() == 0


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(20)] + [(31, 30), (30, 30)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {i: 0 for i in range(21)} | {30: 30, 31: 30}


def test_links_of_a_group_that_fills_many_lists(spark):
    """Each node is in as many lists with leaders of their own as its number, but adds only few comparisons and links."""
    entries = spark.range(40).selectExpr("id AS node", "explode(sequence(0L, id)) AS list", "struct(id AS place) AS info")
    compared = []

    def similar(pairs):
        compared.append(pairs.count())
        return pairs

    links = components.linked_within_lists(entries, lambda x, y: F.lit(True), similar)
    assert {r.component for r in components.connected_components(links).collect()} == {0}
    assert sum(compared) < 80 and links.count() < 80


def test_passages(spark, documents, rows):
    items = [(1, rows[3][1][:150]), (2, "TWO words"), (3, None), (4, ""), (None, "one"), (5, rows[3][1][:150]), (6, prose(77, 14))]
    windows = {}
    for item, text in items:
        words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", lower(text))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item)
    want = {}
    for doc_id, text in rows:
        words, hit, names = re.findall(r"[a-z0-9\x80-\U0010ffff]+", lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i:i + size])):
                    hit |= set(range(i, i + size))
                    names |= found - {None}
        want[doc_id] = (len(words), len(hit), sorted(map(str, names)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (contamination.BYTES_PER_PASS, 100):  # in one pass and in several
        found = contamination.find_passages(documents, benchmark, bytes_per_pass=size).collect()
        assert {r.doc.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == want
    clean = contamination.drop_contaminated(documents, benchmark)
    assert clean.columns == documents.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, (_, hit, _) in want.items() if not hit}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in rng.normal(size=24).astype("f4")]) for i in range(200)]
    vectors[7] = (7, vectors[8][1])
    odd = [(300, None), (301, [1.0, None]), (302, [float("nan")] * 24), (303, [float("inf")] * 24), (None, vectors[0][1]), (304, [1.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").repartition(4)
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in vectors}
    want = [(q, n + 1, i, s) for q in range(0, 200, 20) for n, (s, i) in enumerate(
        (-s, i) for s, i in sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10])]
    assert sorted(map(tuple, vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0).collect())) == want


def test_repeated_query_rows_leave_all_matches(spark):
    rng = np.random.default_rng(6)
    vectors = [(i, [float(x) for x in rng.normal(size=24).astype("f4")]) for i in range(60)]
    table = spark.createDataFrame(vectors + vectors[:1] * 30, "vec_id long, embedding array<float>").coalesce(1)
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in vectors}
    want = [i for _, i in sorted((-int(whole[0] @ v), i) for i, v in whole.items() if i)[:10]]
    found = vector_search.nearest_vectors(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == want


def test_packing_is_an_exact_round_trip(documents, rows):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [packing.END_ID] for i, t in rows}
    pieces = packing.pack_documents(documents, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    for p in pieces:
        assert p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(np.array(ids[p.doc_id][p.start:p.start + p.length], "<u4").tobytes())
    assert sum(p.length for p in pieces) == sum(map(len, ids.values()))
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= packing.SEQUENCE


@pytest.mark.parametrize("text", ["a  b", "a \n b", " a", "a ", "a\n ", "  x", "it's  <|endoftext|> 12 34", "\x1c x"])
def test_word_by_word_ids(text):
    words = packing.word_ids(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert words.encode(text) == words.ids(text)


def test_very_long_white_space():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    text = "\n" * 1_000_000 + "a"
    ids = packing.word_ids(os.path.join(folder, "byte_bpe_50k.tiktoken")).encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids


def test_window_plan_uses_every_piece_once():
    histogram = np.random.default_rng(1).integers(0, 9, 2049)
    histogram[0] = 0
    used = np.zeros_like(histogram)
    for lengths, times in packing.plan_windows(histogram):
        assert sum(lengths) <= 2048
        np.add.at(used, lengths, times)
    assert (used == histogram).all()


def edit_similarity(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return 1 - row[-1] / max(len(a), len(b))


PII = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
       "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_base_identifiers(spark):
    """All identifiers are made up for the test."""
    def valid(kind, value):
        digits = [int(x) for x in value if x.isdigit()]
        luhn = sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in value.split(".")),
                "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]

    texts = ["a@b.example_x@d.example a@b@c.example", "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.4", "9" * 30_000, "a." * 9000 + "@" + "b." * 9000 + "c",
             "é +1 (234) 555-0134 +1-2 4111 1111 1111 1111, 4111-1111-1111-1112", None, ""]
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")) \
        .select("doc_id", pii.listed("base").alias("base")).collect()
    want = {i: ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in PII.items() for m in re.finditer(p, t or "") if valid(k, m[0]))
            for i, t in enumerate(texts)}
    assert {r.doc_id: r.base for r in found} == want


def test_contexts_discover_identifiers(spark):
    """A number of invalid form is found where valid ones stand; all are made up for the test."""
    cards = ["4111111111111111", "5500000000000004", "4012888888881881", "6011111111111117", "4222222222222220"]
    texts = [f"card: {c} paid" for c in cards] + ["card: 4111111111111112 paid", "order 4111111111111113 sent"]
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id for r in found if len(r.spans) > len(r.base)} == {5}


def test_contexts_discover_identifiers_of_other_forms(spark):
    """Numbers and handles that no base pattern covers, one of them only by way of another; all are made up for the test."""
    phones = [f"reach me at +1 (234) 555-01{i} after lunch" for i in range(10, 40)]
    mails = [f"write to user{i}@mail.example for details" for i in range(12)]
    others = ["reach me at (234) 555-0177 after lunch", "write to @some_handle for details", "the page has 12 lines in it",
              *[f"desk line 555-02{i} rings twice" for i in range(10, 14)], "desk line 555-0300 rings twice",
              *[f"reach me at 555-02{i} after lunch" for i in range(10, 14)]]
    texts = phones + mails + others
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    extra = {texts[r.doc_id][s.start:s.stop]: s.kind for r in found for s in r.spans if s not in r.base}
    assert extra == {"(234) 555-0177": "phone", "@some_handle": "email", "555-0300": "phone"} | {f"555-02{i}": "phone" for i in range(10, 14)}


def test_tool_calls(spark):
    """A made-up conversation: a chain of two calls, a call that waits for itself, and an unanswered one."""
    calls = ('{"tool_calls": [{"id": "b", "name": "add", "after": ["a"], "arguments": {"y": 2, "x": 1}},'
             ' {"id": "a", "name": "add", "arguments": {"x": "1", "z": 0}}, {"id": "c", "name": "no", "after": ["c"], "arguments": "{"}]}')
    rows = [(1, 1, "assistant", calls), (1, 2, "tool", '{"tool_call_id": "a", "content": "1"}'), (1, 3, "tool", '{"tool_call_id": "b", "content": "3"}'),
            (1, 4, "tool", '{"tool_call_id": "x"}'), (1, 5, "user", None), (None, 1, "assistant", calls), (2, 1, "assistant", "{")]
    schemas = spark.createDataFrame([("add", "x", "BIGINT", True), ("add", "y", "BIGINT", True)], "tool string, argument string, type string, required boolean")
    found = {r.call_id: r for r in tool_calls.link_tool_calls(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), schemas).collect()}
    assert {i: (r.step, r.answered) for i, r in found.items()} == {"a": (1, True), "b": (2, True), "c": (None, False)}
    assert found["b"].problems == [] and found["a"].problems == ["missing y", "unexpected z", "wrong type x"]
    assert "unknown tool" in found["c"].problems
    assert found["b"].json == '{"arguments":"{\\"x\\":1,\\"y\\":2}","id":"b","name":"add","result":"3"}'


@pytest.fixture(scope="module")
def labelled(spark):
    """Plain texts, texts of signs, and texts with made-up insults; even ids train, odd ones test."""
    rows = []
    for i in range(600):
        text = prose(i, 30)
        text = {0: " | ".join(text.split()), 1: text.replace(text.split()[3], "blockhead").replace(text.split()[9], "ninny")}.get(i // 2 % 4, text)
        rows.append((i, text, int(i // 2 % 4 != 0), int(i // 2 % 4 == 1)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_held_out_quality(spark, labelled):
    model = quality.train_quality(labelled.select("doc_id", "text"), quality.ratings_of(labelled.where("doc_id % 2 = 0")))
    held = quality.grade_documents(labelled, model).where("doc.doc_id % 2 = 1")
    assert held.where("keep = (doc.quality = 1)").count() >= 0.95 * held.count()
    odd = quality.grade_documents(spark.createDataFrame([(1, None), (2, "")], "doc_id int, text string"), model).collect()
    assert [(r.keep, r.expected_grade) for r in odd] == [(False, 0), (False, 0)]


def test_held_out_toxicity(labelled):
    table = labelled.withColumn("unreadable", 1 - F.col("quality"))
    chain = toxicity.train_chain(table.select("doc_id", "text"), table.where("doc_id % 2 = 0"), toxicity.CATEGORIES)
    held = toxicity.score_documents(table, chain).where("doc.doc_id % 2 = 1")
    assert held.where("(toxic_probability >= 0.5) = (doc.toxic = 1)").count() >= 0.95 * held.count()


def test_licences(spark):
    plain = [(i, prose(i, 30)) for i in range(300)]
    texts = ["Released under the MIT License.", prose(1, 20) + "\nLicensed under the Apache License, Version 2.0.", "the north license of ponds", None, ""]
    found = licences.scan_licences(spark.createDataFrame(plain + [(1000 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert {r.doc_id: r.licences for r in found.where("n_notices > 0").collect()} == {1000: ["mit"], 1001: ["apache"]}


def test_licence_training_counts_every_ordinary_paragraph(spark):
    known = licences.notice_grams(spark)
    rows = spark.createDataFrame([(i, f"the use of {WORDS[i % 9]}\nor in the file") for i in range(6000)], "doc_id long, text string")
    plain = licences.paragraphs(rows, sorted({g for _, of in known for g in of})).where("ordinary")
    assert plain.count() == 12_000
    assert licences.training_rows(plain, known).agg(F.sum("count")).first()[0] == 12_000 + len(known) + 1


def test_licences_without_ordinary_paragraphs(spark):
    rows = spark.createDataFrame([(1, "Released under the MIT License."), (2, None)], "doc_id long, text string")
    assert {r.doc_id: r.licences for r in licences.scan_licences(rows).collect()} == {1: ["mit"], 2: []}
    assert licences.scan_licences(rows.limit(0)).isEmpty()


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    import corpus_pipeline

    copy, alone = prose(40, 50), prose(41, 50)
    rows = [(None, alone), (None, prose(42, 50)), (7, copy), (7, copy), (None, copy), (9, copy + " end"), (7, prose(43, 50)), (None, None)]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "")
    want = [rows[i] for i in (0, 1, 2, 6, 7)]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, want))


def test_pipeline_stages_keep_the_columns_of_documents(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, folder).columns == documents.columns
    assert corpus_pipeline.run(spark, folder).where("length > 0").count() > 0
