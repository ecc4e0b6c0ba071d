"""Text quality by gradient-boosted trees over document statistics.

Statistics are computed once for every whole text and stored; the trees are
fitted on those of labelled documents and score all rows in batches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsnap.llm.boosted_trees import Trees, fit
from fleetsnap.llm.storage import stored
from fleetsnap.sources.tables import read_table

#: Largest expected number of labelled documents to fit on; of more, an even share is taken by the hash of the id.
FITTED_ROWS = 60_000
GOOD = 0.7
#: Groups of byte values whose shares of a text are statistics.
BYTE_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n", b"\t\r\v\f",
               b".,;:'\"-()", b"!?", b"#$%&*+=^~@", b"|<>[]{}/\\_`", bytes(range(128, 256))]
GROUP_OF = np.full(256, len(BYTE_GROUPS))
for _i, _group in enumerate(BYTE_GROUPS):
    GROUP_OF[list(_group)] = _i


def statistics(text: str) -> list[float]:
    """Statistics of one text: sizes, shares of kinds of characters, repetition and word shape."""
    data = text.encode("utf-8", "surrogatepass")
    size = max(len(data), 1)
    of_byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = np.bincount(GROUP_OF, of_byte, len(BYTE_GROUPS) + 1) / size
    present = of_byte[of_byte > 0] / size
    words, lines = data.split(), data.split(b"\n")
    count = max(len(words), 1)
    often = Counter(words)
    upper = sum(map(bytes.isupper, often))
    return [np.log1p(len(data)), np.log1p(len(words)), *shares, float(-(present * np.log(present)).sum()),
            len(data) / count, len(often) / count, max(often.values(), default=0) / count, upper / max(len(often), 1),
            sum(map(bytes.isalpha, often)) / max(len(often), 1), len(set(lines)) / len(lines), size / len(lines)]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the array ``stats`` for each row; a NULL text counts as empty."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([statistics(text.as_py()) for text in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), rows], ["doc_id", "stats"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(measured, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, stats array<double>")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting, for honest measurements: one in four by its id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_quality(stats: DataFrame, labels: DataFrame, label_col: str = "quality", rows: int = FITTED_ROWS) -> Trees:
    """Fit trees on the stored statistics of labelled documents that aren't held out.

    About ``rows`` documents at most are brought together for it.
    """
    labelled = labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull() & ~held_out(F.col("doc_id")))
    share = min(1.0, rows / max(labelled.count(), 1))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = (stats.join(chosen.select("doc_id", F.col(label_col).alias("label")), "doc_id")
              .orderBy("doc_id").select("stats", "label").toArrow())
    matrix = np.array(sample["stats"].to_pylist(), float) if sample.num_rows else np.empty((0, 1))
    return fit(matrix, sample["label"].to_numpy().astype(float))


def score(stats: DataFrame, model: Trees, good: float = GOOD) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and predicted (1 from ``good`` on) for stored statistics."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(values))], ["doc_id", "score"])

    kind = stats.schema["doc_id"].dataType.simpleString()
    return (stats.mapInArrow(scored, f"doc_id {kind}, score double")
            .withColumn("predicted", (F.col("score") >= good).cast("int")))


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, held_out, score and predicted.

    Only the text counts: rows with equal text have equal scores. Empty and NULL
    texts are scored like any other. Labels of unknown documents are ignored;
    without any label each score is one half.
    """
    stats = stored(document_statistics(docs, id_col, text_col), "text-statistics")
    scores = score(stats, fit_quality(stats, labels))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def without_poor_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows, all columns, without documents whose text is predicted to be poor.

    Rows without an id stay.
    """
    poor = stored(quality_scores(docs, labels, id_col, text_col).where("predicted = 0 AND doc_id IS NOT NULL")
                  .select(F.col("doc_id").alias("__poor_id")), "poor-texts")
    return docs.join(poor, docs[id_col] == poor["__poor_id"], "left_anti")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    return quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
