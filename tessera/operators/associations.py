"""Bigrams that stand out: word pairs that belong together, and the phrases that set
a file apart from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numbers import nine_digits
from tessera.functions.text import tokenize_whitespace, word_ngrams
from tessera.session import checkpoint_root

# Log-likelihood ratio that chance exceeds once in a thousand times.
UNLIKELY = 10.83


def collocations(counts: DataFrame, min_occurrences: int = 5, min_score: float = UNLIKELY) -> DataFrame:
    """Bigrams more frequent than their words would give by chance: ngram,
    occurrences, expected, and the log-likelihood ratio as score.

    ``counts`` holds every bigram once (ngram, occurrences). The counts are written
    once, and the totals of first and second words come from them, not from the text.
    Bigrams below the threshold are dropped before the totals are joined."""
    checkpoint_root(counts.sparkSession)
    pairs = counts.select(
        "ngram", F.col("occurrences").alias("o"), F.substring_index("ngram", " ", 1).alias("first"), F.substring_index("ngram", " ", -1).alias("second")
    ).checkpoint()
    rows = pairs.groupBy("first").agg(F.sum("o").alias("r"))
    columns = pairs.groupBy("second").agg(F.sum("o").alias("c"))
    total = F.broadcast(pairs.agg(F.sum("o").alias("n")))
    frequent = pairs.where(F.col("o") >= min_occurrences).join(rows, "first").join(columns, "second").join(total)
    o, r, c, n = (F.col(x).cast("double") for x in "orcn")

    def part(count, row, column):
        return F.when(count > 0, count * F.log(count * n / (row * column))).otherwise(0.0)

    score = 2 * (part(o, r, c) + part(r - o, r, n - c) + part(c - o, n - r, c) + part(n - r - c + o, n - r, n - c))
    exact = {x: F.col(x).cast("decimal(19,0)") for x in "orcn"}
    return frequent.where(exact["o"] * exact["n"] > exact["r"] * exact["c"]).select(
        "ngram", F.col("o").alias("occurrences"), (r * c / n).alias("expected"), score.alias("score")
    ).where(F.col("score") >= min_score)


def keyphrases(lines: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` bigrams that set each file apart: path, rank, ngram, occurrences,
    files (that hold it) and score, occurrences x ln(all files / files).

    ``lines`` has path and line. Bigrams that every file holds never count. Each task
    keeps only its best ``top`` bigrams of a file before they are ranked."""
    checkpoint_root(lines.sparkSession)
    words = lines.select("path", tokenize_whitespace("line").alias("words"))
    counts = words.select("path", F.explode(word_ngrams(F.col("words"), 2)).alias("ngram")).groupBy("path", "ngram").agg(F.count("*").alias("occurrences")).checkpoint()
    holders = counts.groupBy("ngram").agg(F.count("*").alias("files"))
    total = F.broadcast(counts.agg(F.count_distinct("path").alias("total")))
    scored = counts.join(holders, "ngram").join(total).where(F.col("files") < F.col("total")).withColumn(
        "score", F.col("occurrences") * F.log(F.col("total") / F.col("files"))
    )
    best = Window.partitionBy("path").orderBy(nine_digits(F.col("score")).desc(), F.col("ngram"))
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("path", "rank", "ngram", "occurrences", "files", "score")
