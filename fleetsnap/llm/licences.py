"""Licence notices in texts, found by their words and a trained classifier.

A text is read as one run of words, so a notice may be wrapped over lines, stand
in comments or amid a long line. Around each word pair that marks a notice, the
passage must share enough word pairs with a known notice of the family, and a
classifier must take it for that family. The classifier is a logistic regression
over the words, word pairs and triples of known notices, fitted on these notices,
parts of them, and every ordinary passage of the texts but those on which the
score that a family must reach is calibrated.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsnap.llm.columns import let
from fleetsnap.llm.storage import stored
from fleetsnap.sources.tables import read_table

#: Public notices and opening words of licences, by family.
NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS",
        "SPDX-License-Identifier: Apache-2.0"],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT"],
    "GPL": [
        "GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Distributed under the terms of the GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-3.0-or-later"],
    "BSD": [
        "Licensed under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
        "SPDX-License-Identifier: BSD-3-Clause"],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License, version 2.0",
        "SPDX-License-Identifier: MPL-2.0"],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Licensed under CC BY-NC-SA 4.0"],
    "CC-BY": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Licensed under CC BY-SA 4.0"],
    "LGPL": [
        "GNU Lesser General Public License, version 3",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "Distributed under the terms of the GNU Lesser General Public License, version 2.1",
        "SPDX-License-Identifier: LGPL-2.1-or-later"],
    "AGPL": [
        "GNU Affero General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "Distributed under the terms of the GNU Affero General Public License, version 3",
        "SPDX-License-Identifier: AGPL-3.0-or-later"],
    "ISC": [
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        "SPDX-License-Identifier: ISC"],
    "EPL": [
        "Licensed under the Eclipse Public License, version 2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0 which accompanies this distribution",
        "SPDX-License-Identifier: EPL-2.0"],
    "CC0": [
        "Licensed under CC0 1.0 Universal",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
        "This work is dedicated to the public domain under the Creative Commons CC0 1.0 Universal Public Domain Dedication",
        "SPDX-License-Identifier: CC0-1.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain",
        "Released under the Unlicense",
        "SPDX-License-Identifier: Unlicense"],
}
#: Ordinary sentences that use the words of notices.
ORDINARY = [
    "She lost her driving licence and had to apply for a new one", "The restaurant was granted a license to sell wine",
    "The general public was invited to the free concert", "The software was released in version 3 last year",
    "Apache is the name of a people and of a helicopter", "He studied at MIT and works for a software foundation",
    "Use of this road is permitted in both directions", "The terms of the agreement were published in the file",
    "Copyright law is debated in many countries", "A copy of this letter was sent to any person who asked",
    "The source of the river lies under the hill", "This work is subject to change without notice",
    "The gnu is a large antelope", "Creative people share common goals", "You may not use this door"]
#: Word pairs that name a family. A notice that holds one of them counts only where the text names the family too.
NAMES = {
    "Apache": ["apache license", "apache 2"],
    "MIT": ["mit license", "identifier mit"],
    "GPL": ["gnu general", "identifier gpl"],
    "BSD": ["bsd license", "bsd style", "bsd 2", "bsd 3"],
    "MPL": ["mozilla public", "identifier mpl"],
    "CC-BY-NC": ["by nc", "attribution noncommercial"],
    "CC-BY": ["by 4", "by sa", "attribution 4", "attribution sharealike"],
    "LGPL": ["gnu lesser", "identifier lgpl"],
    "AGPL": ["gnu affero", "identifier agpl"],
    "ISC": ["isc license", "identifier isc"],
    "EPL": ["eclipse public", "identifier epl"],
    "CC0": ["cc0 1"],
    "Unlicense": ["the unlicense", "identifier unlicense"],
}
FAMILIES = ["none", *NOTICES]
#: What all ordinary passages together weigh at most in fitting; each notice counts 12.
ORDINARY_WEIGHT = 2000
#: Steps between 0 and 1 in which scores are counted to calibrate.
SCORE_STEPS = 10_000
SHARED = 0.6
#: Words of a block; a notice and what stands between its words must fit into one.
BLOCK = 64
#: Words that may stand between those of a notice.
BETWEEN = 8
WORD, GAP = r"[\p{L}\p{N}]", r"[^\p{L}\p{N}]"


def words(text: Column) -> Column:
    """Lower-case words and numbers of a text."""
    return F.transform(F.regexp_extract_all(text, F.lit(f"{WORD}+"), 0), F.lower)


def grams(tokens: Column, size: int) -> Column:
    """Runs of ``size`` words, joined by a space."""
    runs = tokens
    for start in range(2, size + 1):
        count = F.greatest(F.size(tokens) - start + 1, F.lit(0))
        runs = F.zip_with(F.slice(runs, 1, count), F.slice(tokens, start, count), lambda a, b: F.concat_ws(" ", a, b))
    return runs


def known_terms(size: int) -> list[str]:
    """The runs of ``size`` words in the known notices and ordinary sentences."""
    found = set()
    for text in [*ORDINARY, *(text for texts in NOTICES.values() for text in texts)]:
        tokens = re.findall(r"[^\W_]+", text.lower())
        found.update(" ".join(tokens[i:i + size]) for i in range(len(tokens) - size + 1))
    return sorted(found)


def with_features(passages: DataFrame, tokens: Column) -> DataFrame:
    """Add ``features``: how often the passage of these words holds each word, word pair and triple of the known texts."""
    singles, pairs, triples = (known_terms(size) for size in (1, 2, 3))
    joined = lambda a, b: F.concat(a, F.lit(" "), b)  # NULL next to a word that isn't known
    def longer(runs: Column, known: Column, size: int, terms: list[str]) -> Column:
        count = F.greatest(F.size(known) - size + 1, F.lit(0))
        return F.transform(F.zip_with(F.slice(runs, 1, count), F.slice(known, size, count), joined), lambda t: F.when(t.isin(terms), t))
    terms = let(F.transform(tokens, lambda t: F.when(t.isin(singles), t)), lambda known: let(
        longer(known, known, 2, pairs), lambda twos: F.array_compact(F.concat(known, twos, longer(twos, known, 3, triples)))))
    counted = CountVectorizerModel.from_vocabulary([*singles, *pairs, *triples], inputCol="terms", outputCol="features")
    return counted.transform(passages.withColumn("terms", terms)).drop("terms")


def blocks_of(text: Column) -> Column:
    """The text in blocks of ``BLOCK`` words, each word with what stands before it."""
    return F.regexp_extract_all(text, F.lit(f"(?:{GAP}*+{WORD}++){{1,{BLOCK}}}+"), 0)


def breaks(text: Column) -> Column:
    """The number of line breaks; breaks without text between them count once."""
    return F.size(F.split(text, r"[\r\n]+")) - 1


def marked_notices() -> list[tuple[str, str, list[str], list[str]]]:
    """(mark, family, word pairs of a notice, its earlier marks) for each pair that marks a notice.

    The names of the family mark a notice that holds one. Others are marked by the
    pairs of their longest words, so many that no text without any of them can
    share enough pairs.
    """
    found = []
    for family, text in ((family, text) for family, texts in NOTICES.items() for text in texts):
        tokens = re.findall(r"[^\W_]+", text.lower())
        pairs = list(dict.fromkeys(map(" ".join, zip(tokens, tokens[1:]))))
        if not {*pairs}.isdisjoint(NAMES[family]):
            found += [(name, family, pairs, []) for name in NAMES[family]]
            continue
        longest = sorted(pairs, key=len, reverse=True)[:int((1 - SHARED) * len(pairs)) + 1]
        marks = [pair for pair in pairs if pair in longest]
        found += [(mark, family, pairs, marks[:i]) for i, mark in enumerate(marks)]
    return found


def marked(marks: list[str]) -> str:
    """A pattern for texts that hold one of the word pairs."""
    seconds: dict[str, list[str]] = {}
    for first, second in map(str.split, sorted({*marks})):
        seconds.setdefault(first, []).append(second)
    either = "|".join(f"{first}{GAP}+(?:{'|'.join(after)})" for first, after in seconds.items())
    return f"(?i)(?<!{WORD})(?:{either})(?!{WORD})"


def likely_notices(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """doc_id, number, family, shared and paragraph for each mark amid enough words of a notice."""
    known = marked_notices()
    pattern = marked([mark for mark, *_ in known])
    # Each block with its neighbours, and the line breaks before them.
    def around(blocks: Column) -> Column:
        at = lambda i: F.coalesce(F.get(blocks, i), F.lit(""))
        held = F.filter(F.sequence(F.lit(0), F.size(blocks) - 1), lambda i: F.concat(at(i), at(i + 1)).rlike(pattern))
        return let(F.transform(blocks, breaks), lambda counts: F.transform(held, lambda i: F.struct(
            at(i - 1).alias("before"), at(i).alias("own"), at(i + 1).alias("after"), F.aggregate(
                F.slice(counts, F.lit(1), F.greatest(i - 1, F.lit(0))), F.lit(0), lambda a, b: a + b).alias("lines"))))
    near = (docs.where(F.col(text_col).rlike(pattern))
            .select(F.col(id_col).alias("doc_id"), F.explode(let(blocks_of(F.col(text_col)), around)).alias("b"))
            .select("doc_id", "b.lines", F.concat("b.before", "b.own", "b.after").alias("text"),
                    F.size(words(F.col("b.before"))).alias("skipped"), F.size(words(F.col("b.own"))).alias("size")))
    near = near.withColumn("pairs", let(words(F.col("text")), lambda tokens: grams(tokens, 2)))
    marks = F.array(*map(F.lit, sorted({mark for mark, *_ in known})))
    near = near.withColumn("at", F.explode(F.filter(F.sequence(F.col("skipped") + 1, F.col("skipped") + F.col("size")), lambda i: F.array_contains(
        marks, F.coalesce(F.get("pairs", i - 1), F.lit(""))))))
    notices = docs.sparkSession.createDataFrame(known, "mark string, family string, known array<string>, earlier array<string>")
    notices = notices.groupBy("mark", "family").agg(F.collect_list(F.struct("known", "earlier")).alias("notices"))  # constants
    def passage(reach: Column) -> Column:
        """First position and word pairs up to ``reach`` words from the mark."""
        first = F.greatest(F.col("at") - reach, F.lit(1))
        return F.struct(first.alias("first"), F.slice("pairs", first, F.col("at") + reach - first + 1).alias("pairs"))
    def compared(notice: Column) -> Column:
        size = F.size(notice["known"])
        start = F.greatest(F.col("at") - size, F.lit(1))
        repeated = F.arrays_overlap(F.slice("pairs", start, F.col("at") - start), notice["earlier"])
        return let(passage(size + BETWEEN), lambda p: F.struct(
            F.when(repeated, 0.0).otherwise(F.size(F.array_intersect(notice["known"], p["pairs"])) / size).alias("shared"),
            size.alias("size"), notice["known"].alias("known"), p.alias("passage")))
    found = (near.join(F.broadcast(notices), F.get("pairs", F.col("at") - 1) == F.col("mark"))
             .withColumn("best", F.array_max(F.transform("notices", compared))).where(F.col("best.shared") >= SHARED))
    held = F.filter(F.transform("best.passage.pairs", lambda pair, i: F.when(F.array_contains("best.known", pair), i)), lambda i: i.isNotNull())
    pieces = F.regexp_extract_all("text", F.lit(f"{GAP}*+{WORD}++"), 0)
    joined = lambda first, count: F.array_join(F.slice(pieces, first, count), "")
    return found.withColumn("held", held).select(
        "doc_id", (F.col("lines") + breaks(joined(F.lit(1), F.col("at")))).alias("number"), "family", F.col("best.shared").alias("shared"),
        F.regexp_replace(joined(F.col("best.passage.first") + F.array_min("held"), F.array_max("held") - F.array_min("held") + 2),
                         f"^{GAP}+", "").alias("paragraph"))


def family_score(family: Column) -> Column:
    """How likely a passage belongs to the family of this number rather than to ordinary text, whatever other families it names."""
    raw = vector_to_array("rawPrediction")
    return 1 / (1 + F.exp(F.get(raw, F.lit(0)) - F.get(raw, family)))


def fit_licences(ordinary: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """The classifier and the score from which a family counts, given the ``words`` of ordinary passages.

    Notices are also learnt in parts and amid ordinary words, as texts quote them.
    Half of the ordinary passages only calibrate: the score lies above what
    99.9 % of them reach, and never below one half.
    """
    spark = ordinary.sparkSession
    known = [(FAMILIES.index(family), text) for family, texts in NOTICES.items() for text in texts]
    notices = spark.createDataFrame(known, "label int, paragraph string").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(11))))
    around = F.element_at(F.array(*map(F.lit, ORDINARY)), F.pmod(F.xxhash64("paragraph", "copy"), F.lit(len(ORDINARY))).cast("int") + 1)
    notices = notices.select("label", F.when(F.col("copy") < 4, F.col("paragraph")).when(
        F.col("copy") < 8, F.concat_ws(" ", around, "paragraph")).otherwise(F.concat_ws(" ", "paragraph", around)).alias("paragraph"))
    plain = spark.createDataFrame([(0, t) for t in ORDINARY], "label int, paragraph string")
    half = (F.pmod(F.xxhash64("words"), F.lit(2)) == 0).alias("fitted")
    ordinary = stored(with_features(ordinary.select("words", half), F.col("words")).select("fitted", "features"), "ordinary-passages")
    sizes = ordinary.agg(F.count_if("fitted").alias("fitted"), F.count_if(~F.col("fitted")).alias("others")).first()
    weight = min(1.0, ORDINARY_WEIGHT / max(sizes["fitted"], 1))
    known = with_features(notices.unionByName(plain), words(F.col("paragraph"))).select("label", F.lit(1.0).alias("weight"), "features")
    samples = stored(known.coalesce(1), "known-notices").unionByName(
        ordinary.where("fitted").select(F.lit(0).alias("label"), F.lit(weight).alias("weight"), "features"))
    model = LogisticRegression(regParam=1e-4, maxIter=25, family="multinomial", weightCol="weight").fit(samples)
    best = F.array_max(F.transform(F.sequence(F.lit(1), F.lit(len(FAMILIES) - 1)), family_score))
    reached = (model.transform(ordinary.where("NOT fitted")).where("prediction > 0")
               .groupBy(F.ceil(best * SCORE_STEPS).alias("step")).count())
    # Scores of ordinary passages taken for a notice; one in a thousand may stay above.
    least, above = 0.0, 0
    for step, count in sorted(reached.collect(), reverse=True):
        above += count
        if above > sizes["others"] // 1000:
            least = step / SCORE_STEPS
            break
    return model, min(max(0.5, least), 0.9)


def ordinary_passages(docs: DataFrame, text_col: str) -> DataFrame:
    """The lower-case ``words`` of each passage without any word for a licence or mark of a notice."""
    tokens = F.regexp_extract_all(F.lower(text_col), F.lit(f"{WORD}++"), 0)
    passages = docs.select(F.explode(let(tokens, lambda t: F.transform(
        F.filter(F.sequence(F.lit(1), F.greatest(F.size(t), F.lit(1)), F.lit(BLOCK)), lambda i: i <= F.size(t)),
        lambda i: F.slice(t, i, BLOCK)))).alias("words"))
    text = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    marks = sorted({mark for mark, *_ in marked_notices()})
    told = ["licens", "licenc", "copyright", "spdx", "creative commons", " cc by", *(f" {mark} " for mark in marks)]
    return passages.where(~let(text, lambda joined: reduce(or_, map(joined.contains, told))))


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per notice found: doc_id, number (of the line, from 0), family, score, shared, paragraph.

    A passage may name several families; each is scored and compared by itself.
    ``number`` is the line in which the family is named or the notice first
    recognised, and ``paragraph`` the text from the first to the last words that
    belong to the notice. ``shared`` is the share of a known notice's word pairs
    found there, at least 0.6 for the best notice of the family. NULL and empty
    texts have no notices; repeated rows each report theirs. Other columns are
    ignored. Ordinary passages for fitting are taken from the texts themselves: all
    those without any word for a licence or mark of a notice.
    """
    model, least = fit_licences(ordinary_passages(docs, text_col))
    return (model.transform(with_features(likely_notices(docs, id_col, text_col), words(F.col("paragraph"))))
            .withColumn("score", family_score(F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family")).cast("int") - 1))
            .where(F.col("score") >= least)
            .select("doc_id", "number", "family", "score", "shared", "paragraph"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licence_notices(read_table(spark, folder, "documents"))
