"""Find personal data: identifiers of known form, and others that stand in the same contexts.

Base patterns give the seeds. The words around a seed become patterns, whatever the seed looks like, and patterns
and the identifiers they stand with form a graph. In each round a pattern's score is the share of its identifiers
that are known to be of one kind, and identifiers of high-scoring patterns become known; as they also stand in
other contexts, the next round finds more. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.session import workspace
from meterline.sources.tables import read_table

#: Kinds in the order in which spans are listed. Possessive repeats and look-behinds keep matching linear
#: without changing what is matched: no match can begin inside a run whose start did not match.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Words that hold a digit or an at sign may be identifiers, alone or in a row.
CANDIDATE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
CANDIDATES = CANDIDATE + r"(?:\x20[^\s0-9@]*+[0-9@]\S*+)*+"
ROUNDS = 3
SUPPORT = 3  # different known identifiers that a pattern needs
CONFIDENCE = 0.8
CONTEXT = 40  # characters on each side of an identifier in which words are looked for


def found_spans(text: str, pattern: str) -> str:
    """SQL for the matches of ``pattern`` in order, as structs of ``start``, ``stop`` (code points) and ``value``."""
    quoted = pattern.replace("\\", "\\\\")
    return f"""aggregate(
        arrays_zip(split({text}, '{quoted}', -1), regexp_extract_all({text}, '{quoted}', 0)),
        named_struct('at', 0L, 'spans', CAST(array() AS array<struct<start: bigint, stop: bigint, value: string>>)),
        (s, x) -> IF(x['1'] IS NULL, s, named_struct(
            'at', s.at + length(x['0']) + length(x['1']),
            'spans', concat(s.spans, array(named_struct('start', s.at + length(x['0']),
                                                        'stop', s.at + length(x['0']) + length(x['1']), 'value', x['1']))))),
        s -> s.spans)"""


def valid(kind: str, value: Column) -> Column:
    """What a match must hold beyond its form."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, "[.]"), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike(
            "^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        doubled = F.filter(F.split(F.reverse(digits), ""), lambda x: x != "")
        total = F.aggregate(F.transform(doubled, lambda x, i: F.when(i % 2 == 0, x.cast("int"))
                                        .otherwise(x.cast("int") * 2 - F.when(x.cast("int") > 4, 9).otherwise(0))),
                            F.lit(0), lambda a, b: a + b)
        return F.when(F.length(digits).between(16, 19), total % 10 == 0).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _valid_spans(kind: str) -> Column:
    return F.transform(F.filter(kind, lambda x: valid(kind, x["value"])),
                       lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"),
                                          x["stop"].alias("stop"), x["value"].alias("value")))


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _contexts(spans: str) -> str:
    """Adds to each span its patterns: the word before it, two words before it, one on each side, two after it."""
    before = f"reverse(split(rtrim(lower(substring(text, greatest(x.start - {CONTEXT}, 0) + 1, least(x.start, {CONTEXT})))), '\\\\s+'))"
    after = f"split(ltrim(lower(substring(text, x.stop + 1, {CONTEXT}))), '\\\\s+')"
    return f"""transform({spans}, x -> named_struct('kind', x.kind, 'start', x.start, 'stop', x.stop, 'value', x.value,
        'patterns', transform(array(named_struct('b', {before}, 'a', {after})), w -> filter(array(
            nullif(w.b[0], '') || ' _', nullif(get(w.b, 1), '') || ' ' || nullif(w.b[0], '') || ' _',
            nullif(w.b[0], '') || ' _ ' || nullif(w.a[0], ''), '_ ' || nullif(w.a[0], '') || ' ' || nullif(get(w.a, 1), '')),
            p -> p IS NOT NULL))[0]))"""


def base_spans(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` (valid matches of the base patterns by kind, then start) and ``others`` (candidate
    words outside of them), each span with its patterns. A row of candidate words is one span, unless a base span
    lies in it."""
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .select("doc_id", "text", *[F.expr(found_spans("text", p)).alias(k) for k, p in KINDS.items()],
                F.expr(found_spans("text", CANDIDATES)).alias("candidates"))
    parts = [_valid_spans(kind) for kind in KINDS]
    rows = rows.select("doc_id", "text", "candidates", F.concat(*parts).alias("base"))
    words = found_spans("c.value", CANDIDATE)
    rows = rows.withColumn("candidates", F.expr(f"""flatten(transform(candidates, c -> IF(
        exists(base, b -> b.start < c.stop AND c.start < b.stop),
        transform({words}, w -> named_struct('start', c.start + w.start, 'stop', c.start + w.stop, 'value', w.value)), array(c))))"""))
    others = F.expr("""transform(filter(candidates, c -> NOT exists(base, b -> b.start < c.stop AND c.start < b.stop)),
        c -> named_struct('kind', CAST(NULL AS string), 'start', c.start, 'stop', c.stop, 'value', c.value))""")
    rows = rows.withColumn("others", others)
    return rows.select("doc_id", F.expr(_contexts("base")).alias("base"), F.expr(_contexts("others")).alias("others"))


def discover(spans: DataFrame, rounds: int = ROUNDS, support: int = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """``value`` and ``kind`` of unseen identifiers, from a table of ``kind`` (null if unknown), ``value``
    and ``patterns``."""
    spark, path = spans.sparkSession, workspace(spans.sparkSession, "pii-patterns")
    spans.withColumn("pattern", F.explode("patterns")).groupBy("pattern", "value").agg(F.min("kind").alias("seed")).write.parquet(f"{path}/graph")
    graph = spark.read.parquet(f"{path}/graph")
    known = graph.where("seed is not null").groupBy("value").agg(F.min("seed").alias("kind"))
    seeds = known
    for number in range(rounds):
        size = graph.groupBy("pattern").agg(F.count("*").alias("size"))
        patterns = graph.drop("seed").join(known, "value").groupBy("pattern", "kind").agg(F.count("*").alias("hits")) \
            .where(F.col("hits") >= support).join(size, "pattern").where(F.col("hits") >= confidence * F.col("size"))
        new = graph.where("seed is null").join(patterns.select("pattern", "kind"), "pattern") \
            .groupBy("value").agg(F.min("kind").alias("kind"))
        seeds.unionAll(new.join(seeds, "value", "left_anti")).write.parquet(f"{path}/{number}")
        known = spark.read.parquet(f"{path}/{number}")
    return known.join(seeds, "value", "left_anti")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` (both lists of ``kind``, ``start``, ``stop``) of each row.

    Needs ``doc_id`` and ``text``; a null text is empty and gives empty lists. ``spans`` holds the base spans
    and those of discovered identifiers. Rows that repeat a ``doc_id`` each give a row.
    """
    spark, path = documents.sparkSession, workspace(documents.sparkSession, "pii")
    base_spans(documents).write.parquet(path)
    rows = spark.read.parquet(path)
    every = rows.select("doc_id", F.explode(F.concat("base", "others")).alias("span")).select("doc_id", "span.*")
    added = every.where("kind is null").drop("kind").join(discover(every), "value") \
        .groupBy(F.col("doc_id").alias("id")).agg(F.collect_set(F.struct("kind", "start", "stop")).alias("added"))
    plain = F.transform("base", lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["stop"].alias("stop")))
    spans = F.concat(plain, F.coalesce("added", F.array().cast("array<struct<kind: string, start: bigint, stop: bigint>>")))
    return rows.join(added, F.col("doc_id").eqNullSafe(F.col("id")), "left").select("doc_id", plain.alias("base"), spans.alias("spans"))


def listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, by kind as listed in ``KINDS``, then start."""
    order = F.array(*[F.lit(k) for k in KINDS])
    keyed = F.transform(spans, lambda x: F.struct(F.array_position(order, x["kind"]).alias("by"), x["start"], x["stop"], x["kind"]))
    return F.array_join(F.transform(F.array_sort(keyed), lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")


def run_find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document of a folder."""
    found = find_personal_data(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", *[_count(kind) for kind in KINDS], F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
