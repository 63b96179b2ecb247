"""Licence notices in texts: a trained paragraph classifier, confirmed by comparison with templates.

A multinomial logistic regression over hashed word 1- to 3-grams tells licence
families apart. Families whose notices differ in a word or two (the GNU licences, the
Creative Commons licences) are one class, and the words in ``CLOSE`` name the member.
It is trained on the notices below, in whole and in parts, and
on paragraphs that are no notice. How sure it must be is calibrated on
paragraphs held out of training; below that a paragraph is unknown. A predicted
family counts only if the paragraph shares enough word pairs with one of that
family's notices. Lines that were wrapped are joined first, and statements that
something is not licensed so are passed over. Long paragraphs are classified and compared by windows of
words, so that a notice is also found in the middle of prose.

Everything runs as DataFrame operations and Spark's own machine learning. Only
paragraphs and windows that can't pass the comparison are kept from the classifier:
they hold none of the words in ``CUES`` or ``NAMES``, without which too few pairs of a short
notice are left, and too few word pairs of any notice at all.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 1 << 14
# Prose outvotes a notice within it, so longer paragraphs are classified by windows of these many words around
# their cues: wide ones for long notices, narrow ones for short notices. Cues within the same few words share them.
WIDE, NARROW = 40, 24
STEP = 8
# The least share of word pairs in common with a notice, and the pairs from which a notice counts as long.
LIKE = 0.6
LONG = 10
UNKNOWN = "unknown"

# Customary notices and opening sentences of common public licences, by SPDX family.
NOTICES: dict[str, list[str]] = {
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "Released under the GNU GPL version 2 or later.",
    ],
    "AGPL": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "EPL": [
        "Licensed under the Eclipse Public License, version 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-ND": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-NC-SA": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-ND": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "CC0": [
        "Licensed under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work under the Creative Commons CC0 1.0 Universal license.",
    ],
}

# Classes of families with like notices: patterns of the words that tell each from the ones after it.
CLOSE: dict[str, dict[str, str]] = {
    "GNU": {
        "AGPL": r"\baffero\b|\bagpl",
        "LGPL": r"\b(lesser|library) general\b|\blgpl",
        "GPL": r"\bgeneral public licen[cs]e\b|\bgpl",
    },
    "Creative Commons": {
        "CC0": r"\bcc0\b",
        "CC-BY-NC-SA": r"\bby[ -]nc[ -]sa\b|\bnoncommercial[ -]sharealike\b",
        "CC-BY-NC-ND": r"\bby[ -]nc[ -]nd\b|\bnoncommercial[ -]noderivatives\b",
        "CC-BY-NC": r"\bby[ -]nc\b|\battribution[ -]noncommercial\b",
        "CC-BY-SA": r"\bby[ -]sa\b|\battribution[ -]sharealike\b",
        "CC-BY-ND": r"\bby[ -]nd\b|\battribution[ -]noderivatives\b",
        "CC-BY": r"\bcc[ -]by\b|\battribution\b",
    },
}
CLASS_OF = {family: name for name, members in CLOSE.items() for family in members}

# A line of usual width that does not end a sentence goes on in the next one.
WRAPPED = r"\n(?<=[^\n]{40}[^\n.!?:;]\n)(?=\S)"
# What something is not licensed under, up to the end of the statement.
DENIED = (r"(?i)\b(not|never|no longer)( \w+)? (licen[cs]ed|released|distributed|published|available)( \w+)? under\b"
          r".*?(?=\bbut\b|[.;](\s|$)|$)")

# Sentences that use the same words without granting a licence.
OTHER_USES = [
    "He lost his driving licence after the accident and took the bus to work.",
    "The restaurant waited two years for its liquor license.",
    "The washing machine is still under warranty, so the shop will repair it.",
    "The court heard the copyright dispute between the two film studios.",
    "Permission to enter the building is granted by the guard at the gate.",
    "A license fee is due for every car that is sold abroad.",
    "The public may use the library free of charge on Sundays.",
    "All rights reserved. No part of this book may be reproduced without permission of the publisher.",
    "The general spoke to the public about the new version of the plan.",
    "The software was sold under a commercial license agreement with the bank.",
    "Teachers apply for a license to teach in public schools.",
    "Redistribution of income was the subject of the debate.",
]

# At least one of these is in every notice above.
CUES = ["licen", "permission", "redistribut", "creative commons", "gnu ", "copyright"]


# Words in the names of licences. Short notices without them and without a cue have too little left to be told by.
NAMES = ["released", "apache", "apache-2.0", "gpl", "bsd", "isc", "cc", "cc0", "mozilla", "eclipse"]


def word_list(text: Column) -> Column:
    """Lower-case words of letters, digits, dots, plus and minus signs, without dots at their ends."""
    return F.filter(F.transform(F.split(F.lower(text), r"[^a-z0-9.+-]+"), lambda w: F.btrim(w, F.lit(".-"))),
                    lambda w: w != "")


def _pairs(words: Column) -> Column:
    """Neighbouring words joined by a space; every step takes arrays as a whole, so long texts cost linear time."""
    return _joined(words, words, 2)


def _joined(heads: Column, words: Column, start: int) -> Column:
    n = F.greatest(F.size(words) - start + 1, F.lit(0))
    return F.zip_with(F.slice(heads, F.lit(1), n), F.slice(words, F.lit(start), n), lambda x, y: F.concat_ws(" ", x, y))


def _terms(words: Column) -> Column:
    return F.concat(words, _pairs(words), _joined(_pairs(words), words, 3))


def _examples(spark: SparkSession, documents: DataFrame | None, sample: int) -> DataFrame:
    """``(words, family)``: notices with runs of at least five of their words, and paragraphs that are no notice."""
    notices = spark.createDataFrame([(t, CLASS_OF.get(f, f)) for f, texts in NOTICES.items() for t in texts],
                                    "text string, family string")
    whole = notices.select(word_list(F.col("text")).alias("words"), "family")
    size = F.size("words")
    runs = whole.select("family", "words", F.explode(F.sequence(F.lit(1), size, F.lit(2))).alias("i")).select(
        "family", "words", "i", F.explode(F.array(F.lit(8), F.lit(16), F.lit(40))).alias("n"))
    runs = runs.where(size - F.col("i") >= 7).select(F.expr("slice(words, i, n)").alias("words"), "family")
    others = spark.createDataFrame([(t,) for t in OTHER_USES * 5], "text string")
    if documents is not None:
        first = lambda rows, column: rows.orderBy(F.xxhash64(column), "text").limit(sample).select("text")
        plain = first(documents.where(F.col("text").isNotNull()).select("doc_id", "text"), "doc_id")
        plain = first(plain.select(F.explode(F.split("text", "\n")).alias("text")).where(~has_cue(F.col("text"))), "text")
        others = others.unionByName(plain)
    others = others.select(word_list(F.col("text")).alias("words"), F.lit(UNKNOWN).alias("family")).where(size > 0)
    return whole.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(5)))).drop("k").unionByName(
        runs, allowMissingColumns=False).unionByName(others)


def has_cue(text: Column) -> Column:
    low, found = F.lower(text), F.lit(False)
    for cue in CUES:
        found |= F.contains(low, F.lit(cue))
    return found


def _member(name: Column, words: Column) -> Column:
    """The family of a paragraph of class ``name``; unknown if no word tells which of several it is."""
    text = F.array_join(words, " ")
    members = F.create_map(*[x for group, patterns in CLOSE.items() for x in (F.lit(group), F.coalesce(
        *[F.when(text.rlike(pattern), F.lit(member)) for member, pattern in patterns.items()], F.lit(UNKNOWN)))])
    return F.coalesce(F.element_at(members, name), name)


def notice_pairs(spark: SparkSession) -> dict[str, list[list[str]]]:
    """The word pairs of each family's notices."""
    notices = spark.createDataFrame([(f, t) for f, texts in NOTICES.items() for t in texts], "family string, text string")
    found = {family: [] for family in NOTICES}
    for family, pairs in notices.select("family", F.array_distinct(_pairs(word_list(F.col("text"))))).collect():
        found[family].append(pairs)
    return found


class LicenseModel:
    """The fitted classifier, its classes (families, or groups of close ones), the probability below
    which a paragraph is unknown, and the notices' word pairs."""

    def __init__(self, model: PipelineModel, families: list[str], surely: float, templates: dict[str, list[list[str]]]):
        self.model, self.families, self.surely, self.templates = model, families, surely, templates

    def classify(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with ``words``) plus ``family`` and ``probability``."""
        scored = self.model.transform(rows.withColumn("terms", _terms(F.col("words"))))
        chances = vector_to_array("chances")
        best = F.array_max(chances)
        name = F.element_at(F.array(*[F.lit(f) for f in self.families]), F.array_position(chances, best).cast("int"))
        return scored.withColumn("probability", best).withColumn(
            "family", F.when(best >= self.surely, _member(name, F.col("words"))).otherwise(F.lit(UNKNOWN))).drop("terms", "features", "raw",
                                                                                       "chances", "label_guess")


def train(spark: SparkSession, documents: DataFrame | None = None, sample: int = 500, wrong: float = 0.01) -> LicenseModel:
    """Fit the classifier; at most ``sample`` rows of ``documents`` give further paragraphs that are no notice.

    The unknown class is calibrated so that a share of at most ``wrong`` of
    held-out paragraphs that are no notice gets a family.
    """
    families = [UNKNOWN, *dict.fromkeys(CLASS_OF.get(f, f) for f in NOTICES)]
    label = F.array_position(F.array(*[F.lit(f) for f in families]), F.col("family")) - 1
    examples = _examples(spark, documents, sample).withColumn("label", label.cast("double")).withColumn(
        "terms", _terms(F.col("words")))
    held = F.pmod(F.xxhash64("words"), F.lit(5)) == 0
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features")
    features = hashing.transform(examples).cache()
    regression = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=30, featuresCol="features",
                                    labelCol="label", probabilityCol="chances", rawPredictionCol="raw",
                                    predictionCol="label_guess")
    fitted = regression.fit(features.where(~held | (F.col("label") > 0)))
    family_chance = F.array_max(F.slice(vector_to_array("chances"), 2, len(families)))
    worst = fitted.transform(features.where(held & (F.col("label") == 0))).agg(
        F.percentile_approx(family_chance, 1 - wrong)).first()[0]
    features.unpersist()
    return LicenseModel(PipelineModel([hashing, fitted]), families, max(0.5, worst or 0.0), notice_pairs(spark))


def _likeness(words: Column, family: Column, templates: dict[str, list[list[str]]]) -> Column:
    """The largest share of common word pairs with one of the family's notices, out of the shorter text's pairs."""
    pairs = F.array_distinct(_pairs(words))
    known = F.create_map(*[x for name, notices in templates.items() for x in (
        F.lit(name), F.array(*[F.array(*map(F.lit, notice)) for notice in notices]))])
    share = lambda template: F.size(F.array_intersect(pairs, template)) / F.greatest(
        F.least(F.size(pairs), F.size(template)), F.lit(1))
    return F.array_max(F.transform(F.element_at(known, family), share))


def _enough(known: Column, like: float) -> Column:
    """Whether ``known`` pairs of notices suffice for a long notice or a part of one; fewer tell no licence by themselves."""
    return known >= LONG * like - 1e-9


def _windows(words: Column, known: Column, like: float) -> Column:
    """The runs of ``words`` to classify: all of them if they fit a window, and the windows that may hold a notice.

    ``known`` lists the places of word pairs that are in a notice.
    """
    size = F.size(words)
    near = lambda i: F.slice(words, i, F.lit(STEP + 1))
    told = lambda i: has_cue(F.concat(F.array_join(near(i), " "), F.lit(" "))) | F.arrays_overlap(near(i), F.array(*map(F.lit, NAMES)))

    def around(width: int) -> Column:
        first = lambda i: F.greatest(F.least(i - (width - STEP) // 2, size - width + 1), F.lit(1))
        within = lambda i: F.size(F.filter(known, lambda k: (k >= first(i)) & (k < first(i) + width - 1)))
        starts = F.filter(F.sequence(F.lit(1), F.greatest(size, F.lit(1)), F.lit(STEP)),
                          lambda i: told(i) | _enough(within(i), like))
        return F.transform(starts, lambda i: F.slice(words, first(i), F.lit(width)))

    return F.when(size <= NARROW, F.array(words)).when(
        size <= WIDE, F.concat(F.array(words), around(NARROW))).otherwise(F.concat(around(WIDE), around(NARROW)))


def license_notices(docs: DataFrame, model: LicenseModel, like: float = LIKE) -> DataFrame:
    """``(doc_id, paragraph, family, probability, likeness)``: confirmed notices in ``docs(doc_id, text)``.

    Paragraphs are lines, counted from 0 after wrapped ones are joined; one with notices of several families has
    a row for each. ``likeness`` is the share of word pairs in common with the
    closest notice of the family, ``like`` its least value.
    """
    lines = docs.where("text IS NOT NULL").select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.posexplode(F.split(F.regexp_replace("text", WRAPPED, " "), "\n")).alias("paragraph", "line"))
    # Each step explodes its one value, so that later steps read it instead of working it out again.
    once = lambda value, name: F.explode(F.array(value)).alias(name)
    denied = F.when(F.contains(F.lower("line"), F.lit("under")), F.regexp_replace("line", DENIED, " ")).otherwise(F.col("line"))
    stated = lines.select("doc_id", "paragraph", once(denied, "line"))
    words = stated.select("doc_id", "paragraph", "line", once(word_list(F.col("line")), "words"))
    pairs = sorted({pair for notices in model.templates.values() for notice in notices for pair in notice})
    placed = F.array_compact(F.transform(_pairs(F.col("words")), lambda pair, i: F.when(pair.isin(pairs), i + 1)))
    known = words.select("*", once(placed, "known"))
    told = has_cue(F.concat("line", F.lit(" "))) | F.arrays_overlap("words", F.array(*map(F.lit, NAMES)))
    likely = known.where(told | _enough(F.size("known"), like)).withColumn("row", F.monotonically_increasing_id())
    windows = likely.select("doc_id", "paragraph", "row", F.explode(_windows(F.col("words"), F.col("known"), like)).alias("words"))
    named = model.classify(windows).where(F.col("family") != UNKNOWN)
    alike = named.withColumn("likeness", _likeness(F.col("words"), F.col("family"), model.templates)).where(F.col("likeness") >= like)
    return alike.groupBy("row", "doc_id", "paragraph", "family").agg(
        F.max("probability").alias("probability"), F.max("likeness").alias("likeness")).drop("row")


def license_scan(spark: SparkSession, docs: DataFrame, model: LicenseModel | None = None) -> DataFrame:
    """``(doc_id, licenses, notices)`` for every row of ``docs(doc_id, text)``.

    ``licenses`` lists the families of the text's notices in order, without
    repeats; ``notices`` counts the paragraphs, once per family. A text without a notice, an empty
    and a NULL text have an empty list and 0. Repeated rows keep a row each, with
    the notices of all rows of their doc_id.
    """
    found = license_notices(docs, model or train(spark, docs)).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("family")).alias("licenses"), F.count(F.lit(1)).alias("notices"))
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id")).join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("notices", F.lit(0)).cast("bigint").alias("notices"))
