"""Packing tokenised documents into training sequences of one length.

Documents longer than a sequence are cut; what remains is packed by the
histogram of lengths alone: lengths are placed longest first, each into the
packing patterns that are still shortest, and only the counts of patterns are
kept. The histogram has at most one entry per possible length, so this part is
small at any scale. The patterns then name, for every length, which rank goes to
which sequence and offset, and pieces find their place by their rank.
"""

from __future__ import annotations

import functools
import heapq
import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetsnap.llm.memory import Remembered, use_only
from fleetsnap.llm.storage import stored
from fleetsnap.sources.tables import read_table

SEQUENCE = 4096
END_ID = 2
#: Pieces of one length are ranked in groups of about this many rows.
RANKED_TOGETHER = 400
ID_BYTES = 4
#: Encoding a word costs much more than keeping it.
REMEMBERED_BYTES = 130_000_000
MARKS = {b".", b",", b"!", b"?", b";", b":"}


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes, remembered by word.

    For vocabularies whose tokens never span ASCII white space and drop it.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.words = Remembered(REMEMBERED_BYTES)

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        for text in texts:
            data = text.encode("utf-8")
            # The vocabulary is lower case; only its special tokens are looked for as written.
            words = (data if b"<|" in data else data.lower()).split()
            self.words.make_room()
            if new := [w for w in {*words} if w not in self.words]:
                self.learn(new)
            yield b"".join(map(self.words.__getitem__, words))

    def learn(self, new: list[bytes]) -> None:
        """Encode words; a mark after a letter or digit is always a token of its own."""
        marked = [w for w in new if w[-1:] in MARKS and w[-2:-1].isalnum()]
        ask = list({*new}.difference(marked).union(*((w[:-1], w[-1:]) for w in marked)) - {b""})
        ask = [w for w in ask if w not in self.words]
        found = self.tokenizer.encode_batch_fast([w.decode("utf-8") for w in ask], add_special_tokens=False)
        self.words.keep_all(ask, [array("I", e.ids).tobytes() for e in found])
        self.words.keep_all(marked, [self.words[w[:-1]] + self.words[w[-1:]] for w in marked])


@functools.lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    return Encoder(vocabulary)


def token_pieces(docs: DataFrame, vocabulary_path: str, sequence: int = SEQUENCE, end_id: int = END_ID,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise each document, end it with ``end_id`` and cut it into pieces of at most ``sequence`` ids.

    One row per piece: doc_id, start (ids of the document before it), length,
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers) and
    doc_tokens. A NULL or empty text has the end id only.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(ID_BYTES, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary.value)
        use_only(words.words)
        for batch in batches:
            rows, values = [], []
            texts = (text.as_py() for text in batch.column(1))
            for row, ids in enumerate(words.encode(texts)):
                ids += end
                total = len(ids) // ID_BYTES
                for start in range(0, total, sequence):
                    piece = ids[start * ID_BYTES:(start + sequence) * ID_BYTES]
                    rows.append(row)
                    values.append((start, len(piece) // ID_BYTES, zlib.crc32(piece), total))
            columns = [pa.array(column, pa.int64()) for column in zip(*values)] or [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *columns],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def packing_patterns(histogram: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[int, tuple[int, ...]]]:
    """(count, lengths) of each packing pattern, for a histogram of piece lengths.

    Each length, longest first, goes into the shortest patterns that exist, as
    long as it fits there; what is left over starts patterns of its own.
    """
    patterns: list[tuple[int, int, int, tuple | None]] = []  # filled, tie-break, count, (lengths so far)
    made = 0
    for length in sorted(histogram, reverse=True):
        left, grown = histogram[length], []
        while left:
            if patterns and patterns[0][0] + length <= sequence:
                filled, _, count, lengths = heapq.heappop(patterns)
                used = min(left, count)
                if used < count:
                    made += 1
                    heapq.heappush(patterns, (filled, made, count - used, lengths))
            else:
                filled, lengths = 0, None
                used = left if length > sequence // 2 else -(-left // (sequence // length))
            made += 1
            heapq.heappush(patterns, (filled + length, made, used, (lengths, length)))
            left -= used
    done = []
    for _, _, count, lengths in patterns:
        flat = []
        while lengths:
            lengths, length = lengths
            flat.append(length)
        done.append((count, tuple(reversed(flat))))
    return done


def places(patterns: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end rank, first sequence, offset) for each slot of each pattern."""
    taken: dict[int, int] = defaultdict(int)
    rows, first = [], 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, taken[length], taken[length] + count, first, offset))
            taken[length] += count
            offset += length
        first += count
    return rows


def pack(pieces: DataFrame, sequence: int = SEQUENCE, ranked_together: int = RANKED_TOGETHER) -> DataFrame:
    """Add sequence_id and offset to stored pieces, filling each sequence without gaps from 0.

    Each row takes its own place, also when rows repeat. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # <= sequence rows
    slots = spark.createDataFrame(places(packing_patterns(histogram, sequence)),
                                  "length long, first_rank long, end_rank long, first_sequence long, offset long")
    groups = spark.createDataFrame([(k, -(-n // ranked_together)) for k, n in histogram.items()],
                                   "length long, groups long")
    # A length may hold most rows, so rows are ranked in small groups, each after the rows of the groups before it.
    grouped = pieces.join(F.broadcast(groups), "length").withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "start"), "groups")).drop("groups")
    before = (grouped.groupBy("length", "group").count()
              .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("group")) - F.col("count"))
              .drop("count"))
    order = Window.partitionBy("length", "group").orderBy("doc_id", "start", "ids_crc32")
    ranked = (grouped.withColumn("in_group", F.row_number().over(order) - 1).join(before, ["length", "group"])
              .withColumn("rank", F.col("before") + F.col("in_group")))
    here = ranked.join(F.broadcast(slots), (ranked["length"] == slots["length"])
                       & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
    return here.select(*[pieces[c] for c in pieces.columns],
                       (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, vocabulary_path: str, sequence: int = SEQUENCE, end_id: int = END_ID,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise, cut and pack documents: the rows of ``token_pieces`` with sequence_id and offset.

    Documents without an id and repeated rows are packed like all others.
    """
    pieces = stored(token_pieces(docs, vocabulary_path, sequence, end_id, id_col, text_col), "token-pieces")
    return pack(pieces, sequence)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 ids of the word vocabulary in $TOKENIZER_DIR."""
    return pack_documents(read_table(spark, folder, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
