"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of the stored tables) and returns what
the next one works on; its result is written as Parquet and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetsnap.llm.exact_dedup import without_exact_duplicates
from fleetsnap.llm.mixing import mixed_rows
from fleetsnap.llm.near_dedup import without_near_duplicates
from fleetsnap.llm.packing import pack_documents
from fleetsnap.llm.quality import without_poor_texts
from fleetsnap.llm.storage import stored
from fleetsnap.sources.tables import read_table


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return without_poor_texts(docs, read_table(spark, folder, "labels"))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return without_exact_duplicates(docs)


def different_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Raise the weight of small sources by using their documents up to twice; none is left out."""
    return mixed_rows(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 ids of the word vocabulary in $TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_texts),
    ("exact duplicates", distinct_texts),
    ("near duplicates", different_texts),
    ("source mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
