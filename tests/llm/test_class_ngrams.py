"""Scores by word classes; all texts are made up for the test."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from fleetsnap.llm import class_ngrams
from fleetsnap.llm.class_ngrams import CLASSES, moved, text_scores, transitions

SCHEMA = "doc_id long, text string, learn int, word string, n int"  # the last three clash with inner names


def tokens(text):
    return (text or "").encode().lower().split() + [None]


def table(spark, texts):
    return spark.createDataFrame([(i, t, 0, "", 1) for i, t in enumerate(texts)], SCHEMA)


def test_single_word_scores_equal_brute_force(spark, monkeypatch):
    texts = ["the cat the DOG", None, "", " \t\n", "The unseen \x0bword", "a" * 50_000, "b " * 50_000, "the cat the DOG"] * 2
    counts = Counter(w for i, t in enumerate(texts) if i % 4 != 0 for w in tokens(t))
    every = sum(counts.values()) + len(counts) + 1
    for block in (class_ngrams.BLOCK_TOKENS, 3):  # all texts in one block, or each in its own
        monkeypatch.setattr(class_ngrams, "BLOCK_TOKENS", block)
        rows = {r.id: r for r in text_scores(table(spark, texts), F.col("doc_id") % 4 != 0).collect()}
        for i, text in enumerate(texts):
            r, words = rows[i], tokens(text)
            assert (r.learn, r.n_tokens, r.train_tokens) == (i % 4 != 0, len(words), sum(counts.values()))
            assert r.n_known == sum(w in counts for w in words) and math.isfinite(r.score) and r.score < 0
            assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / every) for w in words), rel_tol=1e-9)


def test_classes_tell_two_languages_apart(spark):
    rng = random.Random(1)
    words = [[f"{name}{i}" for i in range(150)] for name in "xy"]
    texts = [" ".join(rng.choices(words[i % 2], k=60)) for i in range(600)]
    held = text_scores(table(spark, texts), F.col("doc_id") % 10 > 1).where("NOT learn").collect()
    gain = sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)
    assert gain > 0.8 * math.log10(2)  # half of the words are ruled out at each place


def test_probabilities_add_up_to_one():
    counts = np.random.default_rng(1).integers(0, 9, (CLASSES + 1, CLASSES + 1)).astype(float)
    for given in (counts, counts * 0 + np.eye(CLASSES + 1)):
        assert np.allclose((10 ** transitions(given)).sum(axis=1), 1)


def test_words_move_to_similar_neighbours():
    rng = np.random.default_rng(3)
    kinds = np.arange(400) % 2
    counts = np.zeros((400, 2 * class_ngrams.GROUPS))
    for word, kind in enumerate(kinds):
        np.add.at(counts[word], rng.integers(0, 5, 40) + 8 * kind, 1)
        np.add.at(counts[word], rng.integers(0, 5, 40) + 8 * kind + class_ngrams.GROUPS, 1)
    now = np.where(rng.random(400) < 0.2, 1 - kinds, kinds)
    members = np.zeros((CLASSES, counts.shape[1]))
    np.add.at(members, now, counts)
    assert (moved(counts, now, members) == kinds).all()


def test_empty_and_nothing_to_learn_from(spark):
    assert text_scores(table(spark, ["a"]).limit(0), F.lit(True)).count() == 0
    row = text_scores(table(spark, ["a b"]), F.lit(None).cast("boolean")).first()
    assert (row.learn, row.n_known, row.train_tokens, row.base_score) == (False, 0, 0, 0.0) and math.isfinite(row.score)
