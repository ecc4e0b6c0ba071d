"""Mixing sources by temperature: weights from token shares, realised in whole blocks.

A source's weight is its token share to the power of one exponent between 0 (all
sources equal) and 1 (as they are). The exponent is bisected until the mix meets
a limit on repetition or a target entropy. The budget is the least at which every
source is used in full at least once, or a number of tokens.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from fleetsnap.llm.storage import stored
from fleetsnap.sources.tables import read_table

REPEATS = 2.0
#: A source is dealt into blocks of about so many rows, within these limits; blocks of larger sources are larger.
BLOCK_ROWS = 500
LEAST_BLOCKS, MOST_BLOCKS = 64, 4096
SEED = 17
#: Exponents tried in one pass over the sources; 31 between two bounds are five bisections at once.
TRIED = 31


def word_count(text: Column) -> Column:
    """Words of a text, the default measure of its tokens; an empty text counts as one."""
    return F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")), F.lit(1)).cast("long")


def exponent(sources: DataFrame, repeats: float | None, entropy: float | None) -> float:
    """The smallest exponent at which no source is repeated more than ``repeats`` times per full use
    of the largest one, and the entropy of the weights (nats) is at most ``entropy``."""
    least, most = sources.agg(F.min("tokens"), F.max("tokens")).first()
    if not most:
        return 1.0
    share = F.col("tokens") / F.lit(float(most))
    low, high = -1e-9, 1.0
    for _ in range(4):
        tried = [low + (high - low) * i / (TRIED + 1) for i in range(1, TRIED + 1)]
        sums = sources.agg(*[F.sum(F.pow(share, F.lit(t))) for t in tried],
                           *[F.sum(F.pow(share, F.lit(t)) * F.log(share) * t) for t in tried]).first()
        for i, t in enumerate(tried):
            spread = math.log(sums[i]) - sums[TRIED + i] / sums[i]
            if ((repeats is None or (most / least) ** (1 - t) <= repeats)
                    and (entropy is None or spread <= entropy)):
                high = t
                break
            low = t
    return min(max(high, 0.0), 1.0)


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", tokens: Column | None = None,
        repeats: float | None = REPEATS, entropy: float | None = None, budget: int | None = None,
        seed: int = SEED) -> DataFrame:
    """The input rows, all columns, each as often as the mix uses it, with __pass and __position.

    Every source is dealt into 64 to 4096 blocks, of a few hundred rows where it can be. It gives as many full
    passes as its budget holds, then whole blocks of one more pass in a keyed
    random order until the rest of the budget is used. ``__position`` (0 to 1)
    spreads each source evenly: rows sorted by it have about the target weights
    at any point, with a new order of blocks in each pass.

    Without a ``budget`` no row is left out. A NULL source is a source of its own.
    Rows without an id, and repeated rows, are rows like any other. ``tokens``
    defaults to the number of words in the column ``text``; a row without tokens counts as one.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    counted = docs.select(source.alias("__source"), F.xxhash64(F.lit(seed), F.col(id_col)).alias("__deal"),
                          F.greatest(word_count(F.col("text")) if tokens is None else tokens, F.lit(1)).alias("tokens"))
    counted = stored(counted, "source-tokens")
    sources = stored(counted.groupBy("__source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows")),
                     "sources")
    power = exponent(sources, repeats, entropy)
    weights = sources.select("__source", "tokens", F.pow(F.col("tokens").cast("double"), F.lit(power)).alias("weight"),
                             F.least(F.greatest(F.ceil(F.col("rows") / BLOCK_ROWS), F.lit(LEAST_BLOCKS)), F.lit(MOST_BLOCKS))
                             .alias("__blocks"))
    least, total = weights.agg(F.max(F.col("tokens") / F.col("weight")), F.sum("weight")).first()
    scale = (budget / total if budget is not None else least) if total else 0.0
    # A hair above a whole number of passes is rounding, not budget.
    plan = weights.withColumn("__uses", F.round(F.col("weight") * F.lit(float(scale)) / F.col("tokens"), 9))
    plan = stored(plan.withColumn("full", F.floor("__uses")), "source-plan")

    block = F.pmod(F.col("__deal"), F.col("__blocks")).alias("__block")
    blocks = (counted.join(plan.select("__source", "__blocks"), "__source").groupBy("__source", block)
              .agg(F.sum("tokens").alias("block_tokens")))
    order = Window.partitionBy("__source").orderBy(F.xxhash64(F.lit(seed), "__source", "full", "__block"), "__block")
    used = (blocks.join(plan, "__source")
            .withColumn("until", F.sum("block_tokens").over(order))
            .withColumn("extra", (F.col("until") <= (F.col("__uses") - F.col("full")) * F.col("tokens")).cast("int"))
            .select("__source", "__block", "__uses", (F.col("full") + F.col("extra")).cast("int").alias("__times")))
    used = stored(used.where("__times > 0"), "source-blocks")

    dealt = (docs.withColumn("__source", source).withColumn("__deal", F.xxhash64(F.lit(seed), F.col(id_col)))
             .join(plan.select("__source", "__blocks"), "__source").withColumn("__block", block)
             .join(used, ["__source", "__block"])
             .withColumn("__pass", F.explode(F.sequence(F.lit(0), F.col("__times") - 1))))
    hashed = F.pmod(F.xxhash64(F.lit(seed), "__source", "__pass", "__block"), F.lit(1 << 40)) / float(1 << 40)
    within = F.pmod(F.col("__deal"), F.lit(1 << 20)) / float(1 << 20)
    place = (F.col("__pass") + (hashed * F.col("__blocks") + within) / (F.col("__blocks") + 1)) / F.ceil("__uses")
    return dealt.select(*[docs[c] for c in docs.columns], "__pass", place.alias("__position"))


def mixed_rows(docs: DataFrame, **options) -> DataFrame:
    """The rows that ``mix`` chooses, with the columns of the input only."""
    return mix(docs, **options).drop("__pass", "__position")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the mix uses, in which pass and where: small sources at most twice, none left out."""
    return mix(read_table(spark, folder, "documents")).select(
        "doc_id", "source", F.col("__pass").alias("pass"), F.col("__position").alias("position"))
