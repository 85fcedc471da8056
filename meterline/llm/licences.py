"""Find licence notices with a trained paragraph classifier.

A sparse multinomial logistic regression over words and word pairs predicts the licence family of a paragraph
(a line) or the class ``unknown``. It learns from notices set into half of all ordinary paragraphs of the corpus. The
threshold is calibrated on the other half, and a prediction counts only if the paragraph also holds most of the telling
words and pairs of one of the family's notices. Scoring joins word pairs with the table of weights.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.session import workspace
from meterline.sources.tables import read_table

#: Usual notices of each licence family.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0", "Released under the Apache License 2.0",
               "You may not use this file except in compliance with the Apache License"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Released under the BSD 3-Clause License"],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 License"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3",
            "You can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "mit": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
UNKNOWN = "unknown"
FALSE_ALARMS = 0.001  # share of ordinary paragraphs that may pass the threshold
TEMPLATE_SHARE = 0.8


def words(line: str) -> Column:
    return F.filter(F.split(F.regexp_replace(F.lower(line), "[^\\p{L}0-9]+", " "), " "), lambda w: w != "")


def grams(of: str) -> Column:
    """Distinct words and word pairs of an array of words."""
    pairs = F.zip_with(F.col(of), F.slice(F.col(of), 2, F.greatest(F.size(of), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(F.col(of), pairs))


def notice_grams(spark: SparkSession) -> list[tuple[str, list[str]]]:
    """Family, words and word pairs of each notice."""
    rows = spark.createDataFrame([(family, text) for family, texts in NOTICES.items() for text in texts], "family string, notice string")
    return [(r["family"], sorted(r["grams"])) for r in rows.select("family", words("notice").alias("words"))
            .select("family", grams("words").alias("grams")).collect()]


def paragraphs(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Every paragraph's ``id``, ``number`` (a hash of the id), ``grams`` (those of the ``vocabulary``, in its order), and whether it is
    ``ordinary``, which means that it does not look like a notice."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    return lines.select(F.struct("doc_id", "line").alias("id"), F.xxhash64("doc_id", "line").alias("number"), words("text").alias("words"),
                        (~F.col("text").rlike("(?i)licen[cs]|copyright|\\bCC BY")).alias("ordinary")) \
        .select("id", "number", "ordinary", F.array_intersect(F.array(*map(F.lit, vocabulary)), grams("words")).alias("grams"))


def training_rows(plain: DataFrame, known: list[tuple[str, list[str]]]) -> DataFrame:
    """``family``, ``grams`` and ``count`` of ordinary paragraphs, three in four of them with a notice set in or in their place,
    and of each notice alone, so that a corpus without ordinary paragraphs can be scanned too.

    Paragraphs that hold the same words and pairs of notices are one row.
    """
    notice = F.get(F.array(*[F.struct(F.lit(f).alias("family"), F.array(*map(F.lit, g)).alias("grams")) for f, g in known]),
                   F.pmod(F.shiftright("number", 8), F.lit(len(known))).cast("int"))
    kind = F.pmod("number", F.lit(4))
    held = F.when(kind == 0, F.col("grams")).when(kind == 1, notice["grams"]).otherwise(F.array_union("grams", notice["grams"]))
    mixed = plain.select(F.when(kind == 0, UNKNOWN).otherwise(notice["family"]).alias("family"), held.alias("grams"))
    alone = plain.sparkSession.createDataFrame([(UNKNOWN, []), *known], "family string, grams array<string>")
    return mixed.unionAll(alone).groupBy("family", F.array_sort("grams").alias("grams")).count()


def train(plain: DataFrame, known: list[tuple[str, list[str]]], vocabulary: list[str]) -> tuple[DataFrame, list[str], list[float]]:
    """Weights (``gram``, one column per family), the families, and their intercepts, learned from ordinary paragraphs."""
    spark, families, path = plain.sparkSession, [UNKNOWN, *NOTICES], workspace(plain.sparkSession, "licence-training")
    position = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double")
    training_rows(plain, known).select((position - 1).alias("label"), "grams", F.col("count").cast("double").alias("count")).write.parquet(path)
    rows = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="grams", outputCol="features") \
        .transform(spark.read.parquet(path))
    model = LogisticRegression(weightCol="count", regParam=0.002, elasticNetParam=1.0, maxIter=60, standardization=False).fit(rows)
    matrix = model.coefficientMatrix.toArray()
    weights = [(g, *map(float, matrix[:, i])) for i, g in enumerate(vocabulary) if matrix[:, i].any()]
    found = families[:model.numClasses]
    schema = "gram string, " + ", ".join(f"`{f}` double" for f in found)
    return spark.createDataFrame(weights, schema), found, [float(x) for x in model.interceptVector]


def scored(lines: DataFrame, weights: DataFrame, families: list[str], intercepts: list[float]) -> DataFrame:
    """``id``, ``grams`` (those with a weight), ``family`` and ``probability`` of each line that holds any of them.

    The table of weights has at most one row per word and pair of ``NOTICES``, so it is broadcast.
    """
    sums = [F.sum(f"`{f}`").alias(f) for f in families]
    hits = lines.select("id", F.explode("grams").alias("gram")).join(F.broadcast(weights), "gram") \
        .groupBy("id").agg(F.collect_set("gram").alias("grams"), *sums)
    odds = [F.exp(F.col(f"`{f}`") + b) for f, b in zip(families, intercepts)]
    best = F.array_max(F.array(*[F.struct(o.alias("odds"), F.lit(f).alias("family")) for f, o in zip(families, odds)]))
    return hits.select("id", "grams", best["family"].alias("family"), (best["odds"] / sum(odds)).alias("probability"))


def calibrated(held: DataFrame, weights: DataFrame, families: list[str], intercepts: list[float]) -> float:
    """The probability that all but a share of ``FALSE_ALARMS`` of held-out ordinary paragraphs stay below, at least 0.5.

    The quantile is taken over all alarms, to within a hundred-thousandth of their number.
    """
    alarms = scored(held, weights, families, intercepts).where(F.col("family") != UNKNOWN).select("probability")
    path = workspace(held.sparkSession, "licence-alarms")
    alarms.write.parquet(path)
    alarms = held.sparkSession.read.schema(alarms.schema).parquet(path)
    allowed, raised = FALSE_ALARMS * held.count(), alarms.count()
    if raised <= allowed:
        return 0.5
    return max(0.5, alarms.agg(F.percentile_approx("probability", F.lit(1 - allowed / raised), F.lit(100_000))).first()[0])


def scan_licences(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``licences`` (sorted families found) and ``n_notices`` (paragraphs that hold one) of each row.

    Needs ``doc_id`` and ``text``. Null and empty texts hold no notice, and an empty table gives none. Rows that repeat a ``doc_id`` (null
    counts as one) are treated as one document and give equal rows.
    """
    spark, path = documents.sparkSession, workspace(documents.sparkSession, "licence-paragraphs")
    known = notice_grams(spark)
    vocabulary = sorted({g for _, of in known for g in of})
    lines = paragraphs(documents, vocabulary)
    lines.write.parquet(path)
    lines = spark.read.schema(lines.schema).parquet(path)
    held = F.pmod(F.shiftright("number", 32), F.lit(2)) == 1
    weights, families, intercepts = train(lines.where(F.col("ordinary") & ~held), known, vocabulary)
    threshold = calibrated(lines.where(F.col("ordinary") & held), weights, families, intercepts)
    found = scored(lines, weights, families, intercepts).where((F.col("family") != UNKNOWN) & (F.col("probability") > threshold))
    weighted = {r["gram"] for r in weights.select("gram").collect()}
    templates = F.array(*[F.struct(F.lit(family).alias("family"), F.array(*map(F.lit, sorted(weighted & set(of)))).alias("grams"))
                          for family, of in known if weighted & set(of)])
    confirmed = found.withColumn("templates", templates).where(F.exists(
        "templates", lambda t: (t["family"] == F.col("family")) &
        (F.size(F.array_intersect(t["grams"], F.col("grams"))) >= TEMPLATE_SHARE * F.size(t["grams"]))))
    by_document = confirmed.groupBy(F.col("id.doc_id").alias("found_in")).agg(
        F.array_sort(F.collect_set("family")).alias("licences"), F.countDistinct("id").alias("n_notices"))
    return documents.select("doc_id").join(by_document, F.col("doc_id").eqNullSafe(F.col("found_in")), "left") \
        .select("doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
                F.coalesce("n_notices", F.lit(0)).alias("n_notices"))


def run_scan_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence families named in each document of a folder."""
    return scan_licences(read_table(spark, sf_dir, "documents"))
