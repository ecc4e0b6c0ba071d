"""Grouping the spelling variants of words found in texts.

Two words are near when one inserted, deleted or replaced character turns one into
the other. Each word gets a mark at its end and is turned in all ways ("word$",
"ord$w", "rd$wo", ...), so that every character comes last once. Sorted, words that
differ only there stand together: they share the range of all that precedes the
last character, and a word without that character is the range's own beginning. A
range holds at most one word for each letter, and is scanned once.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsnap.llm.storage import stored

#: Characters of a word, with A-Z in lower case.
LETTERS = "a-zÀ-ÿ"
END = "$"
LEAST_LENGTH = 5
LEAST_COUNT = 3
#: A variant's usual form occurs at least so many times as often.
TIMES = 2


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, word) for each run of letters of each text, A-Z in lower case; none for a NULL or empty text."""
    lower = F.translate(F.col(text_col), string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(F.col(id_col).alias("id"), F.explode(F.regexp_extract_all(lower, F.lit(f"[{LETTERS}]+"), 0)).alias("word"))


def turned(words: DataFrame) -> DataFrame:
    """(range, last, word, n): each turn of each word, whole (``last`` empty) and parted from its last character."""
    turns = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    begin = F.concat(F.substr("word", F.col("at") + 1), F.lit(END))
    whole = F.struct(F.concat(begin, F.substr("word", F.lit(1), F.col("at"))).alias("range"), F.lit("").alias("last"))
    parted = F.struct(F.concat(begin, F.substr("word", F.lit(1), F.col("at") - 1)).alias("range"),
                      F.substr("word", F.col("at"), F.lit(1)).alias("last"))
    both = F.when(F.col("at") == 0, F.array(whole)).otherwise(F.array(whole, parted))
    return turns.select("word", "n", F.inline(both))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best) of words with near ones; ``best`` is the most frequent, the first by code points of several."""
    inside = Window.partitionBy("range")
    scan = inside.orderBy("last")
    ranked: Column = F.struct((-F.col("n")).alias("less"), F.col("word"))
    parted = F.col("last") != ""
    # Of equal neighbouring characters any can go with the same result, so only the last of them counts.
    droppable = parted & (F.col("last") != F.substr("range", F.lit(1), F.lit(1)))
    members = turned(words).select(
        "word", parted.alias("parted"), droppable.alias("droppable"),
        F.count_if(parted).over(inside).alias("n_parted"), F.count_if(droppable).over(inside).alias("n_droppable"),
        F.count_if(~parted).over(inside).alias("n_whole"),
        F.least(F.min(ranked).over(scan.rowsBetween(Window.unboundedPreceding, -1)),
                F.min(ranked).over(scan.rowsBetween(1, Window.unboundedFollowing))).alias("best"))
    near = (F.when(~F.col("parted"), F.col("n_droppable"))
            .otherwise(F.col("n_parted") - 1 + F.when(F.col("droppable"), F.col("n_whole")).otherwise(0)))
    return (members.where(F.col("best").isNotNull()).groupBy("word")
            .agg(F.sum(near).alias("n_near"), F.min("best").alias("best")))


def followed(forms: DataFrame) -> DataFrame:
    """(word, root) for rows (word, form): the last word reached. Each step doubles the distance covered."""
    links = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-forms")
    while not links.where("moved").isEmpty():
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-forms")
    return links.drop("moved")


def spelling_variants(occurrences: DataFrame, word_col: str = "word", least_length: int = LEAST_LENGTH,
                      least_count: int = LEAST_COUNT, times: float = TIMES) -> DataFrame:
    """One row per word: word, form, root, n, n_near, form_n.

    ``occurrences`` has a row for each time a word occurs. Words shorter than
    ``least_length`` or rarer than ``least_count`` are left out, as are NULL and words
    with the mark "$". ``form`` is the most frequent near word if it occurs ``times`` as
    often, else NULL; ``root`` is where the forms lead to, the word itself without one.
    Other columns are ignored; an empty table gives an empty result.
    """
    word = F.col(word_col)
    counted = (occurrences.where((F.length(word) >= least_length) & ~F.contains(word, F.lit(END)))
               .groupBy(word.alias("word")).agg(F.count("*").alias("n")))
    words = stored(counted.where(F.col("n") >= least_count), "words")
    form_n = -F.col("best.less")
    usual = form_n >= F.col("n") * times
    found = stored(words.join(near_words(words), "word", "left").select(
        "word", F.when(usual, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, form_n).alias("form_n")), "near-words")
    roots = followed(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                                                    "n_near", "form_n")
