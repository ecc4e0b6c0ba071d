"""Language-model scores of texts by word classes.

The probability of a word is that of its class after the class of the word before,
times the word's share of its class. Everything is learnt from all given texts:

1. Texts are numbered block by block: a block has its own list of words, so the
   numbers are small, and later steps look words up once per block, not per place.
   Lists are cut into buckets by the words' hashes, which are merged over all blocks.
2. Each word's neighbours are counted by groups of words.
3. Exchange clustering: a word moves to the class whose other members have the most
   similar neighbours. A round reads each word once and gathers one small matrix.
4. The texts are read by class twice: for the transitions, then for the scores.

Words never seen in training share one more entry of the vocabulary. Words seen
once tell how likely it is after each class, and what follows it. Lists of numbers
travel as bytes: words in 4, classes and groups in 1, counts in 8 (4 within a block).
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsnap.llm.matrices import PARTS, part_rows, summed, total
from fleetsnap.llm.storage import stored
from fleetsnap.sources.tables import read_table

CLASSES = 64
#: Groups by which neighbours are counted on each side of a word.
GROUPS = 64
ROUNDS = 3
#: A block ends with the document that brings it to so many tokens.
BLOCK_TOKENS = 2_000_000
#: Bytes of text for each bucket of words.
BUCKET_BYTES = 16_000_000
#: Weight of the whole corpus against a class's own counts, in tokens.
PRIOR = 20.0
END = b""  # stands for the end of a text, which no word can be
TOGETHER = 8192  # words whose classes are compared at once
VOCABULARY = "bucket long, kinds binary, groups binary, times binary, blocks array<long>, places array<binary>"


def numbering() -> defaultdict[bytes, int]:
    """Gives each new word the next number."""
    return defaultdict(count().__next__)


def numbers_of(words: list[bytes], known: defaultdict[bytes, int]) -> np.ndarray:
    return np.fromiter(map(known.__getitem__, words), np.uint32, len(words))


def from_bytes(values: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """All numbers of a binary column in a row."""
    return np.concatenate([np.empty(0, kind), *(np.frombuffer(value.as_buffer(), kind) for value in values)])


def packed(numbers: np.ndarray) -> bytes:
    """Numbers of 4 bytes by place of their bytes: the high ones, mostly equal, then compress to little."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(values: pa.ChunkedArray) -> np.ndarray:
    """All packed numbers of a column in a row."""
    return np.concatenate([np.frombuffer(value.as_buffer(), np.uint8).reshape(4, -1).T for value in values]).copy().view("<u4").ravel()


class Block:
    """Documents numbered by a common list of words."""

    def __init__(self):
        self.known, self.rows, self.tokens = numbering(), [], 0

    def add(self, row_id, learn: bool, text: str) -> None:
        words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and white space only
        words.append(END)
        self.rows.append((row_id, learn, numbers_of(words, self.known)))
        self.tokens += len(words)

    def batches(self, block: int, buckets: int, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        """A row per document, then one for each bucket of the block's words with their neighbours."""
        words = list(self.known)
        hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
        bucket = hashes // GROUPS % buckets
        order = np.argsort(bucket, kind="stable")
        place = np.empty(len(words), np.uint32)
        place[order] = np.arange(len(words), dtype=np.uint32)
        ids, learn, found = zip(*self.rows)
        found = [place[numbers] for numbers in found]
        names = ["block", "id", "learn", "tokens", "bucket", "words", "kinds", "groups", "times"]
        none = lambda size, *types: [pa.nulls(size, t) for t in types]
        yield pa.RecordBatch.from_arrays([
            pa.array([block] * len(ids), pa.int64()), pa.array(ids, kind), pa.array(learn, pa.bool_()),
            pa.array([packed(f) for f in found], pa.binary()), *none(len(ids), pa.int64(), *[pa.binary()] * 4)], names)

        end = place[self.known[END]:][:1]
        learnt = np.concatenate([end, *(f for f, learns in zip(found, learn) if learns)]).astype(np.int64)
        group = (hashes % GROUPS)[order]
        keys, times = np.unique(np.concatenate([learnt[1:] * 2 * GROUPS + group[learnt[:-1]],
                                                learnt[:-1] * 2 * GROUPS + GROUPS + group[learnt[1:]]]), return_counts=True)
        ends = np.searchsorted(keys, np.arange(len(words) + 1) * 2 * GROUPS)
        groups, kinds = (keys % (2 * GROUPS)).astype(np.uint8), np.diff(ends).astype(np.uint8)
        times = times.astype(np.uint32)
        present, starts = np.unique(bucket[order], return_index=True)
        rows = []
        for start, stop in zip(starts, [*starts[1:], len(words)]):
            inside = slice(ends[start], ends[stop])
            rows.append((b" ".join([words[i] for i in order[start:stop]]), kinds[start:stop].tobytes(),
                         groups[inside].tobytes(), times[inside].tobytes()))
        yield pa.RecordBatch.from_arrays([
            pa.array([block] * len(rows), pa.int64()), *none(len(rows), kind, pa.bool_(), pa.binary()), pa.array(present),
            *(pa.array(column, pa.binary()) for column in zip(*rows))], names)


def numbered_texts(docs: DataFrame, learn: Column, id_col: str, text_col: str) -> DataFrame:
    """Documents (block, id, learn, tokens) and words (block, bucket, words and their neighbours) of all blocks."""
    size = docs.agg(F.sum(F.octet_length(F.col(text_col)))).first()[0] or 0
    buckets = int(size) // BUCKET_BYTES + 1

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, block = TaskContext.get().partitionId() << 32, Block()
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                block.add(*row)
                if block.tokens >= BLOCK_TOKENS:
                    yield from block.batches(made, buckets, batch.column(0).type)
                    made, block = made + 1, Block()
        if block.rows:
            yield from block.batches(made, buckets, batch.column(0).type)

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return stored(texts.mapInArrow(
        numbered, f"block long, id {texts.schema['id'].dataType.simpleString()}, learn boolean, tokens binary, "
                  "bucket long, words binary, kinds binary, groups binary, times binary"), "numbered-texts")


def merged(table: pa.Table) -> pa.Table:
    """One bucket's words over all blocks: a single row with their neighbours, and where each block's words are in it."""
    known = numbering()
    places = [numbers_of(words.as_py().split(b" "), known) for words in table["words"]]
    word = np.repeat(np.concatenate(places).astype(np.int64), from_bytes(table["kinds"], np.uint8))
    keys = word * 2 * GROUPS + from_bytes(table["groups"], np.uint8)
    order = np.argsort(keys, kind="stable")
    keys, starts = np.unique(keys[order], return_index=True)
    times = np.add.reduceat(from_bytes(table["times"], np.uint32)[order].astype(np.int64), starts) if len(keys) else keys
    kinds = np.bincount(keys // (2 * GROUPS), minlength=len(known)).astype(np.uint8)
    return pa.table({
        "bucket": table["bucket"].slice(0, 1), "kinds": [kinds.tobytes()],
        "groups": [(keys % (2 * GROUPS)).astype(np.uint8).tobytes()], "times": [times.tobytes()],
        "blocks": pa.array([table["block"].to_pylist()], pa.list_(pa.int64())),
        "places": pa.array([[p.tobytes() for p in places]], pa.list_(pa.binary()))})


def neighbour_counts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """For some words at a time a matrix: a row for each word, a column for each group before and after it."""
    for row in range(batch.num_rows):
        kinds, groups, times = (from_bytes(batch.column(name).slice(row, 1), t)
                                for name, t in (("kinds", np.uint8), ("groups", np.uint8), ("times", np.int64)))
        ends = np.cumsum(np.append(0, kinds.astype(np.int64)))
        for start in range(0, len(kinds), TOGETHER):
            some = kinds[start:start + TOGETHER]
            inside = slice(ends[start], ends[start + len(some)])
            counts = np.zeros((len(some), 2 * GROUPS))
            counts[np.repeat(np.arange(len(some)), some), groups[inside]] = times[inside]
            yield counts


def first_classes(counts: np.ndarray) -> np.ndarray:
    """To begin with, words go by the group that most often stands before them."""
    return counts[:, :GROUPS].argmax(axis=1) % CLASSES


def moved(counts: np.ndarray, classes: np.ndarray, members: np.ndarray) -> np.ndarray:
    """The class of each word whose other members have the likeliest neighbours for it.

    ``members`` holds the summed neighbour counts of each class, the words themselves included.
    """
    usual = (members.sum(axis=0) + 1e-9) / max(members[:, :GROUPS].sum(), 1.0)
    likely = np.log((members + PRIOR * usual) / (members[:, :GROUPS].sum(axis=1, keepdims=True) + PRIOR))
    fit = counts @ likely.T
    others = np.maximum(members[classes] - counts, 0) + PRIOR * usual
    size = np.maximum(members[classes, :GROUPS].sum(axis=1) - counts[:, :GROUPS].sum(axis=1), 0) + PRIOR
    fit[np.arange(len(counts)), classes] = (counts * np.log(others / size[:, None])).sum(axis=1)
    return fit.argmax(axis=1)


def word_classes(vocabulary: DataFrame, rounds: int) -> DataFrame:
    """Each bucket's words with their counts (n) and classes by exchange.

    Each round moves all words at once, given the classes of the last. Words that aren't
    learnt from have one more class.
    """
    history: list[np.ndarray] = []  # one small matrix for each round

    def classes(counts: np.ndarray) -> np.ndarray:
        now = first_classes(counts)
        for members in history:
            now = moved(counts, now, members)
        return now

    def gathered(batch: pa.RecordBatch) -> np.ndarray:
        members = np.zeros((CLASSES, 2 * GROUPS))
        for counts in neighbour_counts(batch):
            now = classes(counts)
            order = np.argsort(now, kind="stable")
            present, starts = np.unique(now[order], return_index=True)
            members[present] += np.add.reduceat(counts[order], starts)
        return members

    for _ in range(rounds):
        members = summed(vocabulary.select("kinds", "groups", "times"), gathered)
        if not len(members):
            break
        history.append(members)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one, n, kind = batch.slice(row, 1), [], []
                for counts in neighbour_counts(one):
                    n.append(counts[:, :GROUPS].sum(axis=1).astype(np.int64))
                    kind.append(np.where(n[-1] > 0, classes(counts), CLASSES).astype(np.uint8))
                yield pa.RecordBatch.from_arrays(
                    [*(one.column(name) for name in ("bucket", "blocks", "places")),
                     pa.array([np.concatenate(n).tobytes()]), pa.array([np.concatenate(kind).tobytes()])],
                    ["bucket", "blocks", "places", "n", "class"])

    return stored(vocabulary.mapInArrow(placed, "bucket long, blocks array<long>, places array<binary>, "
                                                "n binary, class binary"), "word-classes")


def class_sizes(words: DataFrame) -> np.ndarray:
    """Tokens and words of each class, in two columns."""

    def sizes(batch: pa.RecordBatch) -> np.ndarray:
        kind = from_bytes(batch.column(1), np.uint8)
        return np.column_stack([np.bincount(kind, each, CLASSES + 1) for each in (from_bytes(batch.column(0), np.int64), None)])

    found = summed(words.select("n", "class"), sizes)
    return found[:CLASSES] if len(found) else np.zeros((CLASSES, 2))


def by_block(words: DataFrame) -> DataFrame:
    """(block, bucket, n, class): counts and classes of each block's words."""

    def taken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, blocks, places, n, kind in zip(*(column.to_pylist() for column in batch.columns)):
                n, kind = np.frombuffer(n, np.int64), np.frombuffer(kind, np.uint8)
                found = [np.frombuffer(place, np.uint32) for place in places]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(blocks, pa.int64()), pa.array([bucket] * len(blocks), pa.int64()),
                     pa.array([n[f].tobytes() for f in found]), pa.array([kind[f].tobytes() for f in found])],
                    ["block", "bucket", "n", "class"])

    return stored(words.select("bucket", "blocks", "places", "n", "class").mapInArrow(
        taken, "block long, bucket long, n binary, class binary"), "block-classes")


def transitions(counts: np.ndarray) -> np.ndarray:
    """log10 probabilities of each class, and of an unknown word (last column), after each class and after an unknown word."""
    known, new = counts[:, :CLASSES], counts[:, CLASSES]
    after = known.sum(axis=1)
    every = known[:CLASSES].sum(axis=0)
    usual = every / max(every.sum(), 1.0)
    unknown = (new + PRIOR * (new[:CLASSES].sum() + 1) / (every.sum() + 2)) / (after + PRIOR)
    next_class = (known + PRIOR * usual) / (after + PRIOR)[:, None]
    with np.errstate(divide="ignore"):  # a class without words is never asked for
        return np.log10(np.column_stack([next_class * (1 - unknown)[:, None], unknown]))


def text_scores(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                rounds: int = ROUNDS) -> DataFrame:
    """One row per input row: id, learn, n_tokens, n_known, train_tokens, base_score, score.

    ``learn`` tells which rows to learn from. Scores are log10 probabilities of the whole
    text with its end: ``score`` by word classes, ``base_score`` by single words with one
    added to each count. Words are what ASCII white space separates, with A-Z in lower
    case; a NULL or empty text only has its end. Repeated rows count each time. Without
    rows to learn from every word is unknown. Other columns are ignored.
    """
    numbered = numbered_texts(docs, learn, id_col, text_col)
    vocabulary = stored(numbered.where("words IS NOT NULL").select("block", "bucket", "words", "kinds", "groups", "times")
                        .groupBy("bucket").applyInArrow(merged, VOCABULARY), "vocabulary")
    words = word_classes(vocabulary, rounds)
    sizes = class_sizes(words)
    tokens, different = map(int, sizes.sum(axis=0))
    texts = numbered.where("tokens IS NOT NULL").select("block", "id", "learn", "tokens")
    local = by_block(words).groupBy("block")

    def looked_up(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Count and class of each of a block's words."""
        table = table.sort_by("bucket")
        return from_bytes(table["n"], np.int64), from_bytes(table["class"], np.uint8).astype(np.int64)

    def followed(block: pa.Table, known: pa.Table) -> pa.Table:
        width = CLASSES + 1
        ways = np.empty(0, np.int64)
        if block.num_rows:
            n, kind = looked_up(known)
            found = unpacked(block["tokens"])
            found = np.append(found[-1:], found)  # each text begins after the end of another one
            kinds, once = kind[found], n[found] == 1
            ways = np.concatenate([
                kinds[:-1] * width + kinds[1:], kinds[:-1][once[1:]] * width + CLASSES, CLASSES * width + kinds[1:][once[:-1]],
                np.full(int((once[:-1] & once[1:]).sum()), width * width - 1)])
        return pa.Table.from_batches([part_rows(np.bincount(ways, minlength=width * width).reshape(width, width))])

    step = transitions(total(texts.where("learn").groupBy("block").cogroup(local).applyInArrow(followed, PARTS))
                       if tokens else np.zeros((CLASSES + 1, CLASSES + 1)))
    log_sizes = np.log10(np.maximum(np.append(sizes[:, 0], 1), 1))
    every = float(tokens + different + 1)

    def scored(block: pa.Table, known: pa.Table) -> pa.Table:
        n, kind = looked_up(known)
        emitted = np.log10(np.maximum(n, 1)) - log_sizes[kind]
        plain = np.log10((n + 1) / every)
        found = unpacked(block["tokens"])
        lengths = np.array([len(tokens.as_buffer()) // found.itemsize for tokens in block["tokens"]])
        starts = np.cumsum(lengths) - lengths
        kinds = kind[found]
        before = np.roll(kinds, 1)  # each text begins after the end of another one
        sums = lambda values: pa.array(np.add.reduceat(values, starts))
        return pa.table({"id": block["id"], "learn": block["learn"], "n_tokens": pa.array(lengths),
                         "n_known": sums((n[found] > 0).astype(np.int64)), "base_score": sums(plain[found]),
                         "score": sums(step[before, kinds] + emitted[found])})

    kind_of_id = texts.schema["id"].dataType.simpleString()
    scores = texts.groupBy("block").cogroup(local).applyInArrow(
        scored, f"id {kind_of_id}, learn boolean, n_tokens long, n_known long, base_score double, score double")
    return scores.select("id", "learn", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document by a model of about six in seven; ``held_out`` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return text_scores(read_table(spark, folder, "documents"), ~held_out).select(
        F.col("id").alias("doc_id"), (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")
