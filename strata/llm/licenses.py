"""Licence notices in a corpus: a trained paragraph classifier, confirmed by templates.

A sparse logistic regression over word pairs and triples tells licence families
from each other, from other licences and from ordinary text. It is trained on the notices below, on
their own and inside surrounding text, against all paragraphs of the corpus.
Its features are the word groups of the notices, so a paragraph that
has none of them is ordinary text by construction and is set aside early, and
paragraphs with the same groups are one training row with their number as weight. A
predicted family stands if its probability exceeds what ordinary text reaches
and one of its notices is found in the paragraph; a licence-like paragraph that
fails either test is reported as ``unknown``. Everything runs as DataFrame
operations, and each distinct paragraph is judged once.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import Workspace
from strata.sources.tables import read_table

# Usual short notices by licence family.
NOTICES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "You may not use this file except in compliance with the Apache License."],
    "mit": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "You can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "lgpl": ["Licensed under the GNU Lesser General Public License."],
    "bsd": ["Released under the BSD License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.",
                 "Available under the Creative Commons Attribution-ShareAlike License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.",
                 "Licensed under the Creative Commons Attribution-NonCommercial License."],
    "all-rights-reserved": ["Copyright. All rights reserved."],
}
ORDINARY = "none"
UNKNOWN = "unknown"
# Notices of other licences, and usual wordings of any: they teach what a licence looks like.
OTHER_NOTICES = [
    "This is free and unencumbered software released into the public domain.",
    "This work has been dedicated to the public domain.",
    "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "This software is provided 'as-is', without any express or implied warranty.",
    "Distributed under the Boost Software License, Version 1.0.",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
    "The contents of this file are subject to the terms of the Common Development and Distribution License",
    "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    "Do what the fuck you want to public license",
    "Licensed under the Artistic License 2.0.",
    "Use of this source code is governed by a license that can be found in the LICENSE file.",
]
# What all ordinary paragraphs weigh together in training, against all notices.
ORDINARY_WEIGHT = 6.0
MIN_PROBABILITY = 0.5
# Share of ordinary paragraphs that may exceed the probability a family needs.
FALSE_ALARMS = 0.001
MIN_TEMPLATE_SHARE = 0.8


@dataclass(frozen=True)
class LicenseModel:
    """Classifier weights by word group (one per label), intercepts and the family threshold."""

    labels: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    threshold: float


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                      F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))


def _groups(words: Column) -> Column:
    """Pairs and triples of neighbouring words."""
    pairs = _pairs(words)
    triples = F.zip_with(F.slice(pairs, 1, F.greatest(F.size(pairs) - 1, F.lit(0))),
                         F.slice(words, 3, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(pairs, triples)


def _wrapped_break() -> str:
    """Pattern of a line feed between two words that follow each other in a notice.

    Signs around it, such as those that mark comments, don't matter.
    """
    before: dict[str, set[str]] = {}
    for notice in [*OTHER_NOTICES, *(n for notices in NOTICES.values() for n in notices)]:
        words = re.findall(r"[^\W_]+", notice.lower())
        for first, second in zip(words, words[1:]):
            before.setdefault(second, set()).add(first)
    letter, sign = r"[\p{L}\p{N}]", r"[^\p{L}\p{N}\n]"
    return r"(?iu)\n(?:" + "|".join(
        rf"(?={sign}{{0,80}}{second}(?!{letter}))(?<=(?<!{letter})(?:{'|'.join(sorted(firsts))}){sign}{{0,80}}\n)"
        for second, firsts in sorted(before.items())) + ")"


def _paragraphs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Lines of the texts, with the number of each; lines over which a notice is wrapped are joined."""
    # A zero character marks lines that go on with the one before.
    marked = docs.select(F.col(id_col).alias("id"), F.regexp_replace(
        F.coalesce(text_col, F.lit("")), _wrapped_break(), "\n\0").alias("text"))
    numbers = F.filter(F.transform(F.split("text", r"\n"), lambda line, i: F.when(
        (i == 0) | ~line.startswith("\0"), i)), lambda i: i.isNotNull())
    return (marked.select("id", F.inline(F.arrays_zip(numbers.alias("paragraph"), F.split("text", r"\n(?!\x00)").alias("content"))))
            .toDF("id", "paragraph", "content").withColumn("content", F.regexp_replace("content", r"\n\x00", "\n")))


def _notices(spark: SparkSession) -> DataFrame:
    rows = [(family, notice) for family, notices in [*NOTICES.items(), (UNKNOWN, OTHER_NOTICES)] for notice in notices]
    return spark.createDataFrame(rows, "family string, notice string")


def _template_share(words: Column, notice_words: Column) -> Column:
    return F.size(F.array_intersect(notice_words, words)) / F.size(F.array_distinct(notice_words))


def _any_of(words: list[str]) -> str:
    """Pattern of any of ``words``, branching letter by letter."""
    rests: dict[str, list[str]] = {}
    for word in sorted(set(words)):
        if word:
            rests.setdefault(word[0], []).append(word[1:])
    return f"(?:{'|'.join(c + _any_of(r) for c, r in rests.items())})" + "?" * ("" in words) if rests else ""


def _known_words(text: Column, known: list[str]) -> Column:
    """The words of a text that are among ``known``, in order, with ``-`` where others lie between."""
    word, spaced = _any_of(known), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    marked = F.regexp_replace(spaced, rf"(?<![^ ])(?!{word}(?![^ ]))[^ ]+", "-")
    return F.split(F.regexp_replace(marked, r" ?-[- ]*", " - "), " ")


def _with_features(rows: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``rows`` with ``features``: which word groups of the vocabulary occur in ``words``."""
    for n, name in ((2, "pairs"), (3, "triples")):
        rows = NGram(n=n, inputCol="words", outputCol=name).transform(rows)
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "groups", "features", binary=True)
    return vectorizer.transform(rows.withColumn("groups", F.concat("pairs", "triples"))).drop("pairs", "triples", "groups")


def _ordinary_paragraphs(docs: DataFrame, text_col: str, vocabulary: list[str]) -> DataFrame:
    """``features`` of all different paragraphs that resemble no notice, and how many ``paragraphs`` have them."""
    notices = _notices(docs.sparkSession).select(F.array_distinct(_words(F.col("notice"))).alias("notice_words"))
    known = sorted({word for group in vocabulary for word in group.split(" ")})
    texts = docs.select(F.lit(0).alias("id"), F.col(text_col).alias("text"))
    paragraphs = _paragraphs(texts, "id", "text").select(
        F.xxhash64("content").alias("text_hash"), _known_words(F.col("content"), known).alias("words")).distinct()
    found = paragraphs.withColumn("known_words", F.array_distinct("words"))
    resembles = ((2 * F.size("known_words") > F.size("notice_words"))
                 & (_template_share(F.col("known_words"), F.col("notice_words")) > 0.5))
    ordinary = found.join(F.broadcast(notices), resembles, "left_anti")
    return _with_features(ordinary, vocabulary).groupBy("features").agg(F.count(F.lit(1)).alias("paragraphs"))


def fit_license_model(docs: DataFrame, text_col: str = "text") -> LicenseModel:
    """Train on the notices and on every paragraph of the texts that resembles none of them.

    A paragraph counts once, however often it is repeated. An empty corpus
    leaves the notices alone, against one empty paragraph.
    """
    spark = docs.sparkSession
    space = Workspace.create(spark, "licenses")
    notices = _notices(spark).select("family", _words(F.col("notice")).alias("words"))
    vocabulary = sorted({g for r in notices.select(_groups(F.col("words")).alias("groups")).collect() for g in r.groups})
    nothing = _with_features(spark.createDataFrame([([],)], "words array<string>"), vocabulary)
    (_ordinary_paragraphs(docs, text_col, vocabulary)
     .unionByName(nothing.select("features", F.lit(1).cast("long").alias("paragraphs"))).write.parquet(space.path("ordinary")))
    ordinary = spark.read.parquet(space.path("ordinary"))
    usual, number = ordinary.agg(Summarizer.mean(F.col("features"), F.col("paragraphs").cast("double")),
                                 F.sum("paragraphs")).first()
    # Each notice alone, and amid as much of other word groups as paragraphs have on average.
    labels, rows = [ORDINARY, *NOTICES, UNKNOWN], []
    known = _with_features(notices, vocabulary).select("family", "features").collect()
    for family, alone in known:
        amid = Vectors.dense([max(pair) for pair in zip(alone.toArray().tolist(), usual.toArray().tolist())])
        rows += [(float(labels.index(family)), features, 0.5 / len(known)) for features in (alone, amid)]
    training = ordinary.select(F.lit(0.0).alias("label"), "features", (F.col("paragraphs") * (ORDINARY_WEIGHT / number)).alias("weight"))
    fitted = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=60, weightCol="weight").fit(
        training.union(spark.createDataFrame(rows, training.schema)))
    weights = fitted.coefficientMatrix.toArray()
    # The probability that all but a few ordinary paragraphs stay below, rounded so that few values are counted.
    chances = vector_to_array(F.col("probability"))
    ordinary_top = fitted.transform(ordinary).agg(F.percentile(
        F.round(F.array_max(F.slice(chances, 2, len(labels))), 4), 1 - FALSE_ALARMS, F.col("paragraphs"))).first()[0]
    return LicenseModel(labels, fitted.interceptVector.toArray().tolist(),
                        {g: weights[:, i].tolist() for i, g in enumerate(vocabulary)}, max(MIN_PROBABILITY, ordinary_top))


def _classify(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """``content``, the likeliest ``family``, its ``probability`` and that of ordinary text (``plain``).

    ``paragraphs`` has distinct contents; those without any known word group are left out.
    """
    spark = paragraphs.sparkSession
    # As many rows as the notices have word groups.
    weights = F.broadcast(spark.createDataFrame(list(model.weights.items()), "word_group string, weights array<double>"))
    hits = (paragraphs.select("content", F.explode(F.array_distinct(_groups(_words(F.col("content"))))).alias("word_group"))
            .join(weights, "word_group"))
    total = F.array(*(F.sum(F.col("weights")[i]) + b for i, b in enumerate(model.intercepts)))
    scores = hits.groupBy("content").agg(total.alias("scores"))
    odds = scores.withColumn("odds", F.transform("scores", lambda s: F.exp(s - F.array_max("scores"))))
    chances = odds.withColumn("chances", F.transform("odds", lambda o: o / F.aggregate(
        "odds", F.lit(0.0), lambda a, b: a + b)))
    best = F.array_max(F.slice("chances", 2, len(model.labels)))
    return chances.select("content", best.alias("probability"), F.col("chances")[0].alias("plain"),
                          F.element_at(F.array(*map(F.lit, model.labels[1:])), F.array_position(
                              F.slice("chances", 2, len(model.labels)), best).cast("int")).alias("family"))


def _telling_pairs(model: LicenseModel) -> list[str]:
    """Word pairs of which every licence-like paragraph has at least one.

    Left out are pairs usual in ordinary text that, even all together and with the
    triples around them, can't make a licence likelier than ordinary text.
    """
    gains: dict[str, float] = {}
    for group, weights in model.weights.items():
        words = group.split(" ")
        for pair in {" ".join(words[:2]), " ".join(words[-2:])}:
            gains[pair] = gains.get(pair, 0.0) + max(0.0, max(weights[1:]) - weights[0])
    room = model.intercepts[0] - max(model.intercepts[1:]) - math.log(len(model.labels) - 1)
    telling = []
    for pair in sorted(gains, key=lambda p: -model.weights[p][0]):
        if gains[pair] <= room:
            room -= gains[pair]
        else:
            telling.append(pair)
    return telling


def _has_pair(text: Column, pairs: list[str]) -> Column:
    """Whether two neighbouring words of the text are one of ``pairs``."""
    following: dict[str, list[str]] = {}
    for first, second in (pair.split(" ") for pair in sorted(pairs)):
        following.setdefault(first, []).append(second)
    choices = "|".join(f"{first} (?:{'|'.join(seconds)})" for first, seconds in following.items())
    spaced = F.regexp_replace(F.concat(F.lit(" "), F.lower(text), F.lit(" ")), r"[^\p{L}\p{N}]+", " ")
    return spaced.rlike(f" (?:{choices}) ")


def find_licenses(docs: DataFrame, model: LicenseModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per licence-like paragraph: ``id_col``, ``paragraph``, ``family``, ``probability``,
    ``template_share`` and ``notice`` (the paragraph's text).

    Paragraphs end at line feeds, except where a notice is wrapped, and have the
    number of their first line, from 0. Null and empty texts have none; repeated rows are reported as often as they come.
    """
    spark = docs.sparkSession
    space = Workspace.create(spark, "licenses")
    (_paragraphs(docs, id_col, text_col).where(_has_pair(F.col("content"), _telling_pairs(model)))
     .write.parquet(space.path("candidates")))
    candidates = spark.read.parquet(space.path("candidates"))
    likely = _classify(candidates.select("content").distinct(), model).where("plain < 0.5")
    notices = F.broadcast(_notices(spark).groupBy("family").agg(
        F.collect_list(_words(F.col("notice"))).alias("templates")))
    share = F.array_max(F.transform("templates", lambda t: _template_share(F.col("words"), t)))
    judged = (likely.join(notices, "family").withColumn("words", _words(F.col("content")))
              .withColumn("template_share", share))
    confirmed = (F.col("probability") >= model.threshold) & (F.col("template_share") >= MIN_TEMPLATE_SHARE)
    judged.select("content", F.when(confirmed, F.col("family")).otherwise(UNKNOWN).alias("family"),
                  "probability", "template_share").write.parquet(space.path("judged"))
    return candidates.join(spark.read.parquet(space.path("judged")), "content").select(
        F.col("id").alias(id_col), "paragraph", "family", "probability", "template_share",
        F.col("content").alias("notice"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of all documents."""
    docs = read_table(spark, folder, "documents")
    return find_licenses(docs, fit_license_model(docs))
