"""The other operators on small tables; names, numbers, pages and labels are made up for the tests."""

import datetime as dt
import re
import time

import numpy as np
from pyspark.sql import functions as F

from fleetsnap.llm import licences
from fleetsnap.llm.boosted_trees import fit
from fleetsnap.llm.licences import NOTICES, fit_licences, licence_notices
from fleetsnap.llm.mixing import mix
from fleetsnap.llm.projected_neighbours import nearest_vectors
from fleetsnap.llm.pseudonyms import permuted, pseudonymise
from fleetsnap.llm.quality import quality_scores, without_poor_texts
from fleetsnap.llm.revisits import canonical_url, resolve_revisits


def luhn(number):
    digits = [int(d) for d in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_pseudonyms(spark):
    texts = ["card 4111 1111 1111 1111, born 1984-02-29", "4111111111111111 a.b9@mail.example 10.0.0.7",
             "not valid: 4111111111111112 2023-02-30 1.2.3.4.5", None, "", "ssn 123-45-6789, call (202) 555-0143"]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id int, text string, replaced int")
    rows = {r.doc_id: r for r in pseudonymise(docs, "secret").collect()}
    spaced, born = re.fullmatch(r"card (\d{4} \d{4} \d{4} \d{4}), born (\d{4}-\d\d-\d\d)", rows[0].text).groups()
    joined, name, address = re.fullmatch(r"(\d{16}) ([a-z]\.[a-z]\d)@mail\.example ([\d.]+)", rows[1].text).groups()
    assert spaced.replace(" ", "") == joined != "4111111111111111" and luhn(joined)
    assert dt.date.fromisoformat(born) != dt.date(1984, 2, 29) and name != "a.b9" and address != "10.0.0.7"
    assert [rows[i].text for i in (2, 3, 4)] == [texts[2], None, ""] and [rows[i].replaced for i in range(6)] == [2, 3, 0, 0, 0, 2]
    assert re.fullmatch(r"ssn \d{3}-\d\d-\d{4}, call \([2-9]\d\d\) [2-9]\d\d-\d{4}", rows[5].text)
    numbers = spark.range(150).select(permuted(F.col("id"), 10, 15, "k", "t").alias("n"))
    assert sorted(r.n for r in numbers.collect()) == list(range(150))


def test_pseudonyms_of_other_countries(spark):
    # All numbers and dates are made up for the test.
    texts = ["+49 30 12345678", "+33 1 23 45 67 89", "+34 912 345 678", "+44 (0)20 7946 0958", "+353 1 234 5678", "+493012345678",
             "14/07/1980", "31/12/2024", "+1 (017) 555-7713", "+1 (132) 555-1352", "+1 (202) 555-0143"]
    kept = ["+33 1 23 45", "31/02/1980", "+999 12", "14/13/1980"]
    docs = spark.createDataFrame(list(enumerate(f"at {t}, or" for t in texts + kept)), "doc_id int, text string")
    new = [r.text[3:-4] for r in pseudonymise(docs, "secret").orderBy("doc_id").collect()]
    assert new[len(texts):] == kept and all(a != b for a, b in zip(texts, new))
    assert [re.sub(r"\d", "9", t) for t in new] == [re.sub(r"\d", "9", t) for t in texts + kept]
    assert [new[i][:n] for i, n in enumerate((5, 5, 5, 8, 6))] == [texts[i][:n] for i, n in enumerate((5, 5, 5, 8, 6))]
    assert new[0].replace(" ", "") == new[5] and new[8][4] in "01" and new[9][4] in "01" and new[10][4] not in "01"
    ended = spark.createDataFrame([("+49 (30) 123456. 7 of them (2019)",)], "text string")
    assert re.fullmatch(r"\+49 \(3\d\) \d{6}\. 7 of them \(2019\)", pseudonymise(ended, "secret").first().text)
    days = [dt.date(1957, 1, 1) + dt.timedelta(n) for n in range(10227)]
    late = {d.strftime("%d/%m/%Y") for d in days if d.day > 12}
    moved = pseudonymise(spark.createDataFrame([(t,) for t in late], "text string"), "secret")
    assert {r.text for r in moved.collect()} == late


def test_a_date_has_one_pseudonym_in_all_formats(spark):
    rows = [("1980-12-31 31/12/1980 12/31/1980 31.12.1980",), ("2001-05-07 05/07/2001 07.05.2001",)]
    for row in pseudonymise(spark.createDataFrame(rows, "text string"), "secret").collect():
        first, *others = row.text.split()
        day = dt.date.fromisoformat(first)
        assert first not in rows[0][0] + rows[1][0]
        assert {*others} <= {day.strftime(f) for f in ("%d/%m/%Y", "%m/%d/%Y", "%d.%m.%Y")}
    days = {(dt.date(1957, 1, 1) + dt.timedelta(n)).isoformat() for n in range(10227)}
    moved = pseudonymise(spark.createDataFrame([(d,) for d in days], "text string"), "secret")
    assert {r.text for r in moved.collect()} == days


def test_pseudonyms_in_long_texts_without_breaks(spark):
    # Without a bound on what stands before an @, each of these would take hours.
    texts = ["x" * 1_000_000, "x." * 500_000, "1" * 1_000_000, "1.a@" * 250_000, "a@" + "b." * 500_000, "x" * 1_000_000 + " jo.doe@mail.example"]
    start = time.monotonic()
    rows = pseudonymise(spark.createDataFrame([(t,) for t in texts], "text string"), "secret").collect()
    assert [r.replaced for r in rows] == [0, 0, 0, 0, 0, 1] and [r.text for r in rows[:5]] == texts[:5]
    assert rows[5].text.endswith("@mail.example") and time.monotonic() - start < 60


def test_neighbours_find_what_brute_force_finds(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 12)) * rng.uniform(0.5, 2, (600, 1))
    vectors[100:160] = vectors[100]  # many equal vectors
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 12), (1040, [float("nan")] * 12), (1060, [None] * 12), (1080, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, 10).toPandas()
    hits = 0
    for q in range(0, 600, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:10]
        own = found[found.query_id == q].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and np.allclose(own.score, scores[own.vec_id])
        hits += len({*best} & {*own.vec_id})
    assert hits >= 0.9 * 300 and found.query_id.max() < 600
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_trees_learn_a_rule():
    rows = np.random.default_rng(1).uniform(size=(3000, 4))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.3)).astype(float)
    model = fit(rows[:2000], labels[:2000])
    assert ((model.scores(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.95


def test_quality(spark):
    good, poor = "The plain words of text %d go on. They end here.", "BUY!! NOW!! %d $$$ CHEAP!! NOW!! BUY!!"
    texts = [(good if i % 2 else poor) % i for i in range(400)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("stats", F.lit(1))
    labels = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("quality"))
    rows = quality_scores(docs, labels).collect()
    assert len(rows) == 402 and all(r.predicted == r.doc_id % 2 for r in rows if r.held_out and r.doc_id < 400)
    assert without_poor_texts(docs, labels).where("doc_id < 400").count() == 200
    assert {r.score for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_scores(docs.limit(0), labels).count() == 0


def test_mix_keeps_all_rows_and_limits_repetition(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 4000, "big").when(
        F.col("id") < 4900, "small").alias("source"), F.lit("two words").alias("text"), F.lit(0).alias("tokens"))
    used = {r.source: r for r in mix(docs, repeats=2.0).groupBy("source").agg(
        F.count("*").alias("rows"), F.countDistinct("doc_id").alias("docs"), F.max("__pass").alias("last")).collect()}
    assert {s: r.docs for s, r in used.items()} == {"big": 4000, "small": 900, None: 100}
    assert used["big"].rows == 4000 and used[None].last == 1 and 190 <= used[None].rows <= 200
    half = mix(docs, repeats=None, budget=5000).groupBy("source").count().collect()
    assert all(r["count"] <= 5000 for r in half) and mix(docs.limit(0)).count() == 0


def test_mix_with_clashing_names_and_sources_without_tokens(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 200, "a").otherwise("b").alias("source"),
                                   F.lit(7).alias("blocks"), F.lit(8).alias("uses"), F.lit("w").alias("text"))
    rows = mix(docs, tokens=F.when(F.col("source") == "a", 3).otherwise(0))
    assert rows.columns == [*docs.columns, "__pass", "__position"]
    assert rows.select("doc_id").distinct().count() == 300 and rows.where("blocks = 7 AND uses = 8").count() == rows.count()


def test_licences(spark):
    texts = ["Some words.\nLicensed under the Apache License, Version 2.0.\nMore.", "Released under the MIT License.",
             "His driving license, version 2 of it, was released under a stone.", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("family", F.lit(1))
    assert {(r.doc_id, r.number, r.family) for r in licence_notices(docs).collect()} == {(0, 1, "Apache"), (1, 0, "MIT")}


def test_every_ordinary_passage_is_learnt_from(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(licences, "fit_licences", lambda ordinary: seen.append(ordinary.count()) or fit_licences(ordinary.limit(100)))
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.format_string("the river %d rose in spring", "id").alias("text"))
    assert licence_notices(docs).count() == 0
    assert seen == [3000]


def test_licence_notices_wrapped_over_lines(spark):
    bsd = ("Copyright (c) 2020, The Authors\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions\nare met:\n")
    go = ("// Copyright 2009 The Authors. All rights reserved.\r\n// Use of this source code is governed by a BSD-style\r\n"
          "// license that can be found in the LICENSE file.\r\n\r\npackage main\r\n")
    docs = spark.createDataFrame([(0, bsd), (1, go), (2, "word " * 150 + "\n" + go)], "doc_id int, text string")
    found = {(r.doc_id, r.number, r.family): r.paragraph for r in licence_notices(docs).collect()}
    assert {*found} == {(0, 2, "BSD"), (1, 1, "BSD"), (2, 2, "BSD")}
    assert found[1, 1, "BSD"] == "Use of this source code is governed by a BSD-style\r\n// license that can be found in the LICENSE file"


def test_several_licences_in_one_line(spark):
    plain = " the river runs past the old mill and on to the sea" * 9
    texts = ["Licensed under the Apache License, Version 2.0 or the MIT License.",
             f"Released under the MIT License.{plain} Licensed under CC BY-NC 4.0.{plain} Released under the MIT License."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert sorted((r.doc_id, r.family) for r in licence_notices(docs).collect()) == [
        (0, "Apache"), (0, "MIT"), (1, "CC-BY-NC"), (1, "MIT"), (1, "MIT")]


def test_licence_families_are_told_apart(spark):
    known = [(text, family) for family, texts in NOTICES.items() for text in texts]
    known += [("SPDX-License-Identifier: ISC", "ISC"), ("SPDX-License-Identifier: EPL-2.0", "EPL"), ("SPDX-License-Identifier: Zlib", None),
              ("Licensed under the Example Public License, version 2.0", None), ("SPDX-License-Identifier: CC0-1.0", "CC0"),
              ("This library is free software; you can redistribute it and/or\n * modify it under the terms of the GNU Lesser General Public\n"
               " * License as published by the Free Software Foundation; either\n * version 2.1 of the License", "LGPL")]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(known)], "doc_id int, text string")
    assert sorted((r.doc_id, r.family) for r in licence_notices(docs).collect()) == [
        (i, family) for i, (_, family) in enumerate(known) if family]


def test_revisits(spark):
    at = lambda day: dt.datetime(2025, 1, day)
    rows = [(1, "http://www.a.example/x/", at(1), "response", 200, {"ETag": "e1", "Server": "s", "Date": "d1"}, "p1"),
            (2, "https://A.example:443/x#top", at(2), "revisit", 304, {"etag": 'W/e1', "Date": "d2", "Server": "t"}, None),
            (3, "http://a.example/x", at(3), "response", 200, {"ETag": "e3"}, "p3"),
            (4, "http://a.example/x", at(3), "revisit", 304, {"ETag": "e3"}, None),
            (5, "http://a.example/x", at(4), "revisit", 304, None, None),
            (6, "http://b.example/", at(4), "revisit", 304, {}, None), (7, None, at(4), "revisit", 304, {}, None),
            (8, "http://a.example/x", at(4), "response", 404, {}, "p8")]
    rows += [(100 + i, "http://busy.example", dt.datetime(2025, 2, 1) + dt.timedelta(minutes=i),
              "revisit" if i % 700 else "response", 304 if i % 700 else 200, {}, f"b{i}") for i in range(2100)]
    table = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, kind string, status int, "
                                        "headers map<string,string>, payload_digest string")
    found = {r.record_id: r for r in resolve_revisits(table).collect()}
    assert {i: (r.refers_to, r.outcome) for i, r in found.items() if i < 100} == {
        2: (1, "resolved"), 4: (None, "validator_mismatch"), 5: (3, "resolved"), 6: (None, "no_earlier_response"),
        7: (None, "no_earlier_response")}
    assert found[2].headers == {"etag": "W/e1", "date": "d2", "server": "s"} and found[2].payload_digest == "p1"
    assert all(r.refers_to == 100 + (i - 100) // 700 * 700 for i, r in found.items() if i >= 100)
    assert resolve_revisits(table.limit(0)).count() == 0
    assert spark.range(1).select(canonical_url(F.lit("HTTP://WWW.Ex.org:80/A/?q=1#f"))).first()[0] == "ex.org/A/?q=1"
    keys = spark.createDataFrame([(f"http://a.example/x{end}",) for end in ("", "/", "//", "?next=/b", "?next=/b/")], "url string")
    assert [r[0] for r in keys.select(canonical_url(F.col("url"))).collect()] == [
        "a.example/x"] * 3 + ["a.example/x?next=/b", "a.example/x?next=/b/"]
