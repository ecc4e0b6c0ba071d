"""Token counts and packing against the tokenizers library."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetsnap.llm.memory import Remembered, use_only
from fleetsnap.llm.packing import Encoder, pack_documents, packing_patterns
from fleetsnap.llm.token_counts import Counter, count_tokens

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = st.text(st.sampled_from("aBé 日 \u0085\x1c\n\r\t'sdre12½!?<|endoftext|>😀"), max_size=30)
ODD = [None, "", " ", "one", "it's  two\n\n words <|endoftext|> ", "long " * 9000, "x" * 20000, "one"]


@pytest.fixture(scope="module")
def libraries():
    read = lambda path: open(path, encoding="utf-8").read()
    return Tokenizer.from_file(BYTES), Counter(read(BYTES)), Tokenizer.from_file(WORDS), Encoder(read(WORDS))


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_same_tokens_as_the_library(libraries, text):
    by_bytes, counter, by_words, encoder = libraries
    assert counter.count(text) == len(by_bytes.encode(text, add_special_tokens=False).ids)
    assert np.frombuffer(next(encoder.encode([text])), "<u4").tolist() == by_words.encode(text, add_special_tokens=False).ids


def documents(spark):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(ODD)] + [(None, "no id", None, None)],
                                 "doc_id long, text string, length string, n_tokens int")


def test_counts(spark):
    library = Tokenizer.from_file(BYTES)
    rows = {r.doc_id: r for r in count_tokens(documents(spark), BYTES).collect()}
    for i, text in enumerate(ODD):
        expected = len(library.encode(text or "", add_special_tokens=False).ids)
        assert tuple(rows[i]) == (i, len((text or "").encode()), expected, expected > 1024)
    assert count_tokens(documents(spark).limit(0), BYTES).count() == 0


def test_packing_gives_each_id_one_place(spark):
    library = Tokenizer.from_file(WORDS)
    docs = documents(spark).union(documents(spark).where("doc_id = 3"))  # a repeated row takes a place of its own
    rows = pack_documents(docs, WORDS).collect()
    for i, text in enumerate(ODD):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        pieces = pieces[:1] if i == 3 else pieces
        assert sum(r.length for r in pieces) == len(ids) == pieces[0].doc_tokens
        for r in pieces:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    end = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 4096 and len(rows) == len({(r.sequence_id, r.offset) for r in rows})
    assert pack_documents(docs.limit(0), WORDS).count() == 0


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 50), max_size=20))
def test_patterns_hold_the_whole_histogram(histogram):
    placed = {}
    for count, lengths in packing_patterns(histogram, 64):
        assert count > 0 and sum(lengths) <= 64
        for length in lengths:
            placed[length] = placed.get(length, 0) + count
    assert placed == histogram


def test_remembered_words_stay_within_their_bytes():
    first, second = Remembered(5000), Remembered(5000)
    for i in range(100):
        first.make_room()
        first.keep(f"word{i}", i)
        assert first.taken < 5400 and first[f"word{i}"] == i
    second.keep("kept", 1)
    use_only(second)
    assert not first and first.taken == 0 and second == {"kept": 1}
