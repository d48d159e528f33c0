"""Rare words that are one typing slip away from a much more frequent word."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import word_tokens
from tessera.session import checkpoint_root


def letter_words(files: DataFrame, min_letters: int = 5) -> DataFrame:
    """(word, n) of the lower-cased word tokens of ``content`` that are letters only and
    not shorter than ``min_letters``."""
    words = files.select(F.explode(word_tokens(F.lower("content"))).alias("word"))
    return words.where(F.col("word").rlike(rf"\A\p{{L}}{{{min_letters},}}\z")).groupBy("word").agg(F.count("*").alias("n"))


def misspellings(words: DataFrame, times: int = 10) -> DataFrame:
    """Words with a neighbour at least ``times`` as frequent: word, occurrences,
    suggestion (the most frequent neighbour, ties to the first) and
    suggestion_occurrences. ``words`` holds each word once with its count ``n``.

    Neighbours differ by one inserted, deleted or replaced character or by two swapped
    ones. They meet through keys that only neighbours share: frequent words offer
    themselves under theirs, and each key keeps the best offer alone, so the pairs
    within a key are never listed."""
    checkpoint_root(words.sparkSession)
    words = words.checkpoint()
    at = F.explode(F.sequence(F.lit(1), F.length("word"))).alias("i")
    i, word = F.col("i"), F.col("word")
    head, here, after = F.substring(word, F.lit(1), i - 1), F.substring(word, i, F.lit(1)), F.substring(word, i + 1, F.length(word))
    swapped = F.concat(head, F.substring(after, F.lit(1), F.lit(1)), here, F.substring(after, F.lit(2), F.length(word)))
    shorter, replaced = F.concat(head, after), F.concat(head, F.lit("*"), after)

    def keyed(rows: DataFrame, whole: str, *parts) -> DataFrame:
        """Each word under itself, marked ``whole``, and under the keys of each place."""
        itself = rows.select("word", "n", F.concat(F.lit(whole), word).alias("key"))
        return rows.select("word", "n", at).select("word", "n", F.explode(F.array(*parts)).alias("key")).unionByName(itself)

    # "=" marks the word looked for, "+" a word that lacks one character of another.
    offers = keyed(words.where(F.col("n") >= times), "+", replaced, F.concat(F.lit("="), shorter), F.concat(F.lit("="), swapped))
    asks = keyed(words, "=", replaced, F.concat(F.lit("+"), shorter))
    best = F.min(F.struct((-F.col("n")).alias("less"), F.col("word").alias("suggestion")))
    met = asks.join(offers.groupBy("key").agg(best.alias("best")), "key").where(-F.col("best.less") >= F.col("n") * times)
    return met.groupBy("word", "n").agg(F.min("best").alias("best")).select(
        "word", F.col("n").alias("occurrences"), "best.suggestion", (-F.col("best.less")).alias("suggestion_occurrences"))
