"""Exact and near duplicates against brute force on small tables built here."""

import itertools
import random

from fleetsnap.llm.components import components
from fleetsnap.llm.exact_dedup import exact_duplicates, without_exact_duplicates
from fleetsnap.llm.near_dedup import near_duplicates, without_near_duplicates

SCHEMA = "doc_id long, text string, keep_id string, u int"  # the last two clash with names used inside


def test_exact_copies(spark):
    texts = [None, "", "a b", "a \t\nb", "a  b", " a b", "x" * 100_000, "x" * 100_000, "A b"]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)] + [(None, "a b", "", 2)], SCHEMA)
    for support in (0.001, 0.3):  # all groups shuffled, or the larger ones settled by broadcast
        rows = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs, support=support).collect()}
        assert rows == {0: (0, 2, True), 1: (0, 2, False), 2: (2, 4, True), 3: (2, 4, False), 4: (2, 4, False),
                        5: (5, 1, True), 6: (6, 2, True), 7: (6, 2, False), 8: (8, 1, True), None: (2, 4, False)}
    left = without_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {0, 2, 5, 6, 8, None}
    assert exact_duplicates(docs.limit(0)).count() == 0


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def smallest(links, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_near_copies(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    texts = [None, "", "  \n", "one two", "ONE two", "one two three"]
    for _ in range(6):  # star-shaped groups: copies are close to their origin, not to each other
        origin = [word() for _ in range(60)]
        texts.append(" ".join(origin))
        for _ in range(12):
            copy = list(origin)
            for at in rng.sample(range(60), rng.choice([1, 1, 2, 3])):
                copy[at] = word()
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)] + [(None, texts[9], "", 0)], SCHEMA)
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    label = smallest(links, sets)
    rows = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: (rows[i].n_shingles, rows[i].component_id, rows[i].kept) for i in sets} == {
        i: (len(sets[i]), label[i], label[i] == i) for i in sets}
    assert rows[None].component_id is None and rows[None].kept
    assert without_near_duplicates(docs).count() == len(set(label.values())) + 1
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, n) for n in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "u long, v long")).collect()))
    nodes = {n for e in edges for n in e}
    assert {n: found.get(n, n) for n in nodes} == smallest(edges, nodes)
