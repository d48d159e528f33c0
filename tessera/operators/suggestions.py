"""Catchphrases for cases that have none, taken from other cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import word_tokens
from tessera.operators.common import broadcast_if_small
from tessera.session import checkpoint_root


def known_phrases(store: DataFrame) -> DataFrame:
    """(phrase, cases): every catchphrase as lower-case word tokens joined by a space,
    with the number of cases that carry it."""
    phrases = store.select("filename", F.explode("catchphrase").alias("c")).select("filename", F.array_join(word_tokens(F.lower("c")), " ").alias("phrase"))
    return phrases.where(F.col("phrase") != "").distinct().groupBy("phrase").agg(F.count("*").alias("cases"))


def _starts(words: Column) -> Column:
    """The single words of a text, then its pairs of neighbours, each in order."""
    n = F.size(words)
    pairs = F.zip_with(F.slice(words, F.lit(1), F.greatest(n - 1, F.lit(0))), F.slice(words, F.lit(2), n), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(words, pairs)


def candidate_runs(texts: DataFrame, known: DataFrame) -> DataFrame:
    """(filename, phrase): the runs of ``words`` in each text that begin like a phrase of
    ``known`` and are as long. Phrases that share beginning and length give one run, so
    the runs do not grow with the number of phrases."""
    words = F.split("phrase", " ")
    lengths = known.select(F.array_join(F.slice(words, 1, 2), " ").alias("start"), F.size(words).alias("length")).groupBy("start").agg(F.collect_set("length").alias("lengths"))
    # posexplode_outer: a plain explode adds a size filter that builds the array again.
    begun = texts.select("filename", "words", F.posexplode_outer(_starts(F.col("words"))).alias("place", "start")).join(broadcast_if_small(lengths), "start")
    begun = begun.select("filename", "words", (F.pmod("place", F.size("words")) + 1).alias("at"), F.explode("lengths").alias("length"))
    inside = begun.where(F.col("at") + F.col("length") <= F.size("words") + 1)
    return inside.select("filename", F.array_join(F.slice("words", F.col("at"), F.col("length")), " ").alias("phrase"))


def suggest_catchphrases(store: DataFrame) -> DataFrame:
    """(filename, phrase, occurrences, cases) for each known phrase in the sentences of
    a case without catchphrases.

    A phrase of any length is looked up by its first two words, or its only one, which
    tell how long a phrase may be there; the run of that length is then looked up whole."""
    checkpoint_root(store.sparkSession)
    known = known_phrases(store).checkpoint()
    silent = store.where(F.size("catchphrase") == 0).select("filename", F.explode("sentence").alias("s"))
    runs = candidate_runs(silent.select("filename", word_tokens(F.lower("s")).alias("words")), known)
    counted = runs.groupBy("filename", "phrase").agg(F.count("*").alias("occurrences"))
    return counted.join(broadcast_if_small(known), "phrase").select("filename", "phrase", "occurrences", "cases")
