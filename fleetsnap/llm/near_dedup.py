"""Near-duplicate groups of texts by MinHash, with every link confirmed on the full shingle sets.

1. Each text becomes its set of distinct five-word shingles and, from that, many
   minima of universal hash functions. Texts with equal sets form one class.
2. Minima are cut into bands; classes that agree on a whole band share a bucket.
   With 48 bands of 6, a pair at similarity 0.75 shares none with a chance below
   one in 10,000.
3. In each bucket all classes are compared with its most central one only: the
   class whose other buckets are largest, which in a crowd of copies is the text
   they were made from. So a bucket costs as much as it has members.
4. Confirmed links are joined into components. Where a bucket still holds several,
   the members outside its largest component are compared with the members of
   other components, so no link between different components is left out. Sketches
   of many more minima keep most pairs just below the similarity out of this.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsnap.llm.components import components
from fleetsnap.llm.memory import Remembered, use_only
from fleetsnap.llm.storage import stored
from fleetsnap.sources.tables import read_table

WORDS = 5
PERCENT = 75
BANDS, ROWS = 48, 6
#: Minima of which a class keeps four bits each.
SKETCHED = 256
#: Of these a pair at 75 % similarity has 196 in common on average, and fewer than this a few times in a million.
SKETCH_AGREES = 165
#: Minima of which one bit each is kept where a bucket holds several components.
SHARP = 2048
#: Of these bits a pair at 75 % similarity differs in 256 on average, and in more than this a few times in a million.
SHARP_DIFFERS = 326
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(Remembered):
    """64-bit hashes of words, worked out when first asked for."""

    def __missing__(self, word: bytes) -> int:
        return self.keep(word, int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little"))


@functools.lru_cache(maxsize=1)
def word_hashes() -> WordHashes:
    return WordHashes()


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text.

    Words are what ASCII white space separates, with A-Z in lower case. A text
    of fewer than five words has its whole sequence as one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return np.empty(0, np.uint64)
    known = word_hashes()
    known.make_room()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    rolled = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        rolled = rolled * MIX + hashes[i:len(hashes) - width + 1 + i]
    return np.unique(mixed(rolled))


@functools.lru_cache
def hash_functions(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and addends of the first universal functions x -> a x + b modulo 2^32."""
    random = np.random.default_rng(2024)
    factors, addends = random.integers(0, 1 << 32, (count, 2, 1), np.uint32).swapaxes(0, 1).copy()
    return factors | np.uint32(1), addends


def minima(shingles: np.ndarray, count: int = BANDS * ROWS) -> np.ndarray:
    """The smallest value of each of ``count`` hash functions over a set that isn't empty."""
    factors, addends = hash_functions(count)
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    step = 300_000 // count
    for start in range(0, len(folded), step):
        np.minimum(least, (factors * folded[start:start + step] + addends).min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key for each band, different between bands."""
    bands = least.reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in range(ROWS):
        keys = mixed(keys * MIX + bands[:, row])
    return keys.view(np.int64)


def sketch(least: np.ndarray) -> np.ndarray:
    """Four bits of each of the first minima, packed; equal minima agree, others one time in 16."""
    bits = (least[:SKETCHED] >> np.uint32(8)).astype(np.uint8) & 15
    return (bits[::2] << 4 | bits[1::2]).view(np.int64)


def sharp_sketch(shingles: np.ndarray) -> tuple:
    """One bit of each of very many minima, which tell pairs just below the asked similarity from others, and bands."""
    if not len(shingles):
        return None, None
    least = minima(shingles, SHARP)
    bits = (least >> np.uint32(8)).astype(np.uint8) & 1
    return np.packbits(bits).view(np.int64), band_keys(least[:BANDS * ROWS])


def by_text(docs: DataFrame, schema: str, values: Callable[[np.ndarray], tuple]) -> DataFrame:
    """``doc_id`` and, from each text's shingle set, the values of the other columns."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use_only(word_hashes())
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                rows = [values(shingle_set(text.as_py())) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(column, kind) for column, kind in zip(zip(*rows), kinds))], names)

    texts = docs.select(F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    fields = [field.split(" ") for field in schema.split(", ")]
    types = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    names, kinds = ["doc_id", *(name for name, _ in fields)], [types[kind] for _, kind in fields]
    return texts.mapInArrow(mapped, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {schema}")


def signature(shingles: np.ndarray) -> tuple:
    if not len(shingles):
        return 0, None, None, None
    least = minima(shingles)
    return len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), sketch(least), band_keys(least)


def alike(a: str, b: str) -> Column:
    """Whether the sizes and sketches of two classes allow a link."""
    small, large = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")

    def differing(i: int) -> Column:
        bits = F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        return F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))  # one bit for each four that aren't all equal

    differ = sum(map(differing, range(1, SKETCHED // 16)), differing(0))
    return (small * 100 >= large * PERCENT) & (differ <= SKETCHED - SKETCH_AGREES)


def alike_sharply(a: Column, b: Column) -> Column:
    """Whether two sharp sketches allow a link."""
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(SHARP // 64)), F.lit(0)) <= SHARP_DIFFERS


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (u, v) whose full shingle sets have the asked similarity."""
    pairs = stored(pairs, "candidate-pairs")
    asked = stored(pairs.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct(), "candidates")
    sets = stored(by_text(docs.join(asked, "doc_id", "left_semi"), "shingles array<long>", lambda s: (s.view(np.int64),)),
                  "shingle-sets")
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"{name}_set"))
    common = F.size(F.array_intersect("u_set", "v_set")).cast("long")
    return (pairs.join(side("u"), "u").join(side("v"), "v")
            .where(common * 100 >= (F.size("u_set") + F.size("v_set") - common) * PERCENT).select("u", "v"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id (smallest linked id) and kept.

    Texts are linked when they share at least 75 % of their joint distinct
    five-word shingles; links chain. NULL, empty and blank texts have no
    shingles and stand alone. Rows without an id are linked with nothing,
    have no component and are kept. Rows that repeat an id count as one document
    with several texts. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    texts = stored(by_text(docs, "n long, set_key binary, sketch array<long>, bands array<long>", signature),
                   "text-signatures")
    classes = stored(texts.where("n > 0 AND doc_id IS NOT NULL").groupBy("set_key")
                     .agg(F.min(F.struct("doc_id", "n", "sketch", "bands")).alias("first"))
                     .select("set_key", "first.*"), "text-classes")
    banded = classes.select("doc_id", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    crowded = stored(banded.join(shared, "bucket"), "shared-buckets")
    central = crowded.groupBy("doc_id").agg(F.sum("members").alias("central"))
    members = stored(crowded.join(central.join(classes.drop("set_key", "bands"), "doc_id"), "doc_id")
                     .select("bucket", F.struct("central", "doc_id", "n", "sketch").alias("a")), "bucket-members")

    hubs = members.groupBy("bucket").agg(F.max("a").alias("b"))
    to_hub = (members.join(hubs, "bucket").where((F.col("a.doc_id") != F.col("b.doc_id")) & alike("a", "b"))
              .select(F.col("a.doc_id").alias("u"), F.col("b.doc_id").alias("v")).distinct())
    joined = components(confirmed(to_hub, docs))

    placed = stored(members.join(joined, F.col("a.doc_id") == F.col("node"), "left")
                    .select("bucket", "a", F.coalesce("component", "a.doc_id").alias("a_part")), "bucket-parts")
    parts = placed.groupBy("bucket", "a_part").count()
    split = (parts.groupBy("bucket").agg(F.count("*").alias("parts"), F.max(F.struct("count", "a_part")).alias("main"))
             .where("parts > 1").select("bucket", F.col("main.a_part").alias("main")))
    unsettled = stored(placed.join(split, "bucket"), "split-buckets")
    asked = docs.join(unsettled.select(F.col("a.doc_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sharp = (stored(by_text(asked, "sharp array<long>, bands array<long>", sharp_sketch), "sharp-sketches")
             .select("doc_id", F.struct("sharp", "bands").alias("a_more")))
    still = unsettled.join(sharp, F.col("a.doc_id") == F.col("doc_id")).drop("doc_id")
    others = still.select("bucket", *(F.col(f"a{c}").alias(f"b{c}") for c in ("", "_part", "_more")))
    # A pair that shares several buckets is taken in the first of them.
    first_shared = F.array_intersect("a_more.bands", "b_more.bands")[0] == F.col("bucket")
    left_out = (still.where("a_part <> main").join(others, "bucket")
                .where((F.col("a_part") != F.col("b_part"))
                       & ((F.col("b_part") == F.col("main")) | (F.col("a.doc_id") < F.col("b.doc_id")))
                       & alike("a", "b") & alike_sharply(F.col("a_more.sharp"), F.col("b_more.sharp")) & first_shared)
                .select(F.col("a.doc_id").alias("u"), F.col("b.doc_id").alias("v")).distinct())
    # The components found so far are stars, so their own edges join the new links.
    edges = joined.select(F.col("node").alias("u"), F.col("component").alias("v")).union(confirmed(left_out, docs))
    final = components(edges)

    labels = classes.join(final, F.col("doc_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component_id"))
    return (texts.join(labels, "set_key", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", F.col("n").alias("n_shingles"), "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows, all columns, with one document left of each near-duplicate group."""
    dropped = stored(near_duplicates(docs, id_col, text_col).where(~F.col("kept"))
                     .select(F.col("doc_id").alias("__dropped_id")), "near-copies")
    return docs.join(dropped, docs[id_col] == dropped["__dropped_id"], "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the near-duplicate group it belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))
