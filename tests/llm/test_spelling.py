"""Spelling variants against brute force; all words are made up for the test."""

import random
from collections import Counter

from fleetsnap.llm.spelling import spelling_variants, text_words


def near(a, b):
    """Whether one inserted, deleted or replaced character turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def expected(counts):
    form, rows = {}, set()
    around = {w: [v for v in counts if near(w, v)] for w in counts}
    for w, n in counts.items():
        best = min(around[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(around[w]), counts[form[w]] if form[w] else None))
    return rows


def test_variants_equal_brute_force(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("aabé", k=rng.randint(5, 8))) for _ in range(250)} | {"aaaaa", "aaaaaa", "aaaaaaa", "x" * 3000}
    counts = {w: rng.choice([3, 3, 4, 7, 8, 16, 40]) for w in sorted(words)}
    rows = [(w, "c", i) for w, n in counts.items() for i in range(n)]
    rows += [("rares", "c", 0)] * 2 + [("four", "c", 0)] * 9 + [(None, None, None)] * 5 + [("a$bcd", "c", 0)] * 4
    occurrences = spark.createDataFrame(rows, "word string, range string, n int")  # names that clash with inner ones
    assert {tuple(r) for r in spelling_variants(occurrences).collect()} == expected(counts)
    assert spelling_variants(occurrences.limit(0)).count() == 0


def test_chains_lead_to_their_last_form(spark):
    counts = {"abcdefghij"[:5 + i]: 3 * 2 ** i for i in range(6)}
    occurrences = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)], "word string")
    rows = spelling_variants(occurrences).collect()
    assert {tuple(r) for r in rows} == expected(counts) and {r.root for r in rows} == {"abcdefghij"}


def test_words_of_texts(spark):
    texts = ["Ärger, ärger ÄRGER's 12", None, "", "a" * 300_000 + " B-b"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")],
                                 "doc_id int, text string, word string")
    found = Counter((r.id, r.word) for r in text_words(docs).collect())
    assert found == Counter([(0, "Ärger"), (0, "ärger"), (0, "Ärger"), (0, "s"), (3, "a" * 300_000), (3, "b"), (3, "b"),
                             (None, "no"), (None, "id")])
