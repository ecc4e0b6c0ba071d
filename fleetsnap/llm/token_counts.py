"""Token counts by byte-pair merging, without producing token ids.

A text is cut into pre-tokens; each distinct pre-token is merged once per worker
with a heap of adjacent pairs over a linked list of symbols. Its token count is
the number of starting symbols minus the number of merges.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsnap.llm.memory import Remembered, use_only
from fleetsnap.sources.tables import read_table

PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACE_RUN = regex.compile(r" \s")


def byte_symbols() -> list[str]:
    """The printable character that a byte-level vocabulary writes for each byte value."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols remain once no adjacent pair has a rank.

    The pair of lowest rank merges first, the leftmost of equals. Time grows as
    n log n, so texts without any break stay affordable.
    """
    symbols = list(symbols)
    n = len(symbols)
    after, before = [*range(1, n), -1], [*range(-1, n - 1)]
    heap = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if j < 0 or symbols[i] != left or symbols[j] != right:
            continue  # one of the two has merged with another symbol meanwhile
        symbols[i], symbols[j] = left + right, None
        merges += 1
        after[i] = after[j]
        if after[j] >= 0:
            before[after[j]] = i
        after[j] = -1
        for a in (before[i], i):
            if a >= 0 and after[a] >= 0 and (pair := (symbols[a], symbols[after[a]])) in ranks:
                heapq.heappush(heap, (ranks[pair], a, *pair))
    return n - merges


class Lengths(Remembered):
    """Token counts by pre-token, worked out when first asked for."""

    def __init__(self, ranks: dict[tuple[str, str], int]):
        super().__init__()
        self.ranks, self.symbols = ranks, byte_symbols()

    def __missing__(self, pre_token: str) -> int:
        symbols = [self.symbols[b] for b in pre_token.encode("utf-8", "surrogatepass")]
        return self.keep(pre_token, merged_length(symbols, self.ranks))


class Words(Remembered):
    """Token counts of a space and the text up to the next one."""

    def __init__(self, lengths: Lengths):
        super().__init__()
        self.lengths = lengths

    def __missing__(self, word: str) -> int:
        return self.keep(word, sum(map(self.lengths.__getitem__, PRE_TOKEN.findall(" " + word))))


class Counter:
    """Counts tokens with the merges and special tokens of a byte-level vocabulary."""

    def __init__(self, vocabulary: str):
        stored = json.loads(vocabulary)
        merges = (m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"])
        self.lengths = Lengths({(a, b): rank for rank, (a, b) in enumerate(merges)})
        self.words = Words(self.lengths)
        special = sorted((t["content"] for t in stored.get("added_tokens", [])), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def count(self, text: str) -> int:
        parts, found = [text], 0
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            found = len(parts) - 1
        return found + sum(map(self.count_plain, parts))

    def count_plain(self, text: str) -> int:
        if SPACE_RUN.search(text):
            return sum(map(self.lengths.__getitem__, PRE_TOKEN.findall(text)))
        # No pre-token spans a single space, so each word can be looked up whole.
        first, *words = text.split(" ")
        return sum(map(self.lengths.__getitem__, PRE_TOKEN.findall(first))) + sum(map(self.words.__getitem__, words))

    def forget(self) -> None:
        """Keep the memory of a worker bounded."""
        for memory in (self.lengths, self.words):
            memory.make_room()


@functools.lru_cache(maxsize=1)
def counter(vocabulary: str) -> Counter:
    return Counter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit`` tokens).

    ``vocabulary_path`` is a byte-level BPE vocabulary in the JSON form of the
    tokenizers library, readable where the job is started. Special tokens
    written in a text count as one token each. A NULL or empty text has none.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(vocabulary.value)
        use_only(tokens.lengths, tokens.words)
        for batch in batches:
            counts = []
            for text in batch.column(2):
                counts.append(tokens.count(text.as_py()))
                tokens.forget()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    return (texts.mapInArrow(counted, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document under the byte-level vocabulary in $TOKENIZER_DIR."""
    return count_tokens(read_table(spark, folder, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
