"""N-gram jobs over ``corpus_files`` (one text file per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import associations, misspellings, ngrams, similar_files
from tessera.sources.tables import read_table, spread, spread_text, table_path


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return spread(ngrams.corpus_lines(read_table(spark, root, "corpus_files").select("path", "content")))


def _lines_in_small_parts(spark: SparkSession, root: str) -> DataFrame:
    """The same lines for jobs that hold a row per n-gram and source in memory."""
    return ngrams.corpus_lines(spread_text(read_table(spark, root, "corpus_files").select("path", "content"), "content"))


def corpus_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line with its path, base name and 1-based line number."""
    return _lines(spark, root)


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Whitespace tokens of every line, no empty tokens."""
    return ngrams.tokenize_lines(_lines(spark, root))


def tokenize_lines_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Tokens in the legacy form, empty tokens included."""
    return ngrams.tokenize_lines(_lines(spark, root), legacy=True)


def word_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """Every bigram occurrence with path, source, line and position."""
    return ngrams.ngram_occurrences(_lines(spark, root), 2)


def ngram_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every distinct bigram."""
    return ngrams.ngram_counts(_lines(spark, root), 2)


def ngram_sources(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct sources of every distinct bigram."""
    return ngrams.ngram_sources(_lines(spark, root), 2)


def ngram_index(spark: SparkSession, root: str, n: int = 2, min_support: int = 1) -> DataFrame:
    """The flagship index: per n-gram its count and sorted sources."""
    return ngrams.ngram_index(_lines(spark, root), n, min_support)


def ngram_index_trigram_min5(spark: SparkSession, root: str) -> DataFrame:
    """Trigrams occurring at least five times."""
    return ngrams.ngram_index(_lines(spark, root), 3, 5)


def ngram_index_long(spark: SparkSession, root: str) -> DataFrame:
    """Bigram occurrences per (bigram, source)."""
    return ngrams.ngram_index_long(_lines_in_small_parts(spark, root), 2)


def ngram_index_multi_n(spark: SparkSession, root: str) -> DataFrame:
    """Unigrams, bigrams and trigrams occurring at least ten times."""
    return ngrams.ngram_index_multi(_lines(spark, root), (1, 2, 3), 10)


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct word with its count and sources."""
    return ngrams.ngram_index(_lines(spark, root), 1, 1).withColumnRenamed("ngram", "word")


def ngram_top_k(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent bigrams."""
    return ngrams.top_k_ngrams(ngrams.ngram_counts(_lines(spark, root), 2), k)


def ngram_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Bigrams found in at least two sources."""
    return ngrams.ngram_document_frequency(_lines_in_small_parts(spark, root), 2, 2)


def ngram_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """The bigram index rendered as sorted report lines."""
    return ngrams.ngram_report_lines(ngrams.ngram_index(_lines(spark, root), 2, 1))


def corpus_source_stats(spark: SparkSession, root: str) -> DataFrame:
    """Files, lines, blank lines, tokens and distinct tokens per source."""
    return ngrams.corpus_source_stats(spread(read_table(spark, root, "corpus_files").select("path", "content")))


def frequent_phrases(spark: SparkSession, root: str, min_support: int = 20) -> DataFrame:
    """Phrases of any length occurring at least ``min_support`` times."""
    return ngrams.frequent_phrases(_lines(spark, root), min_support)


def ngram_heavy_hitters_approx(spark: SparkSession, root: str) -> DataFrame:
    """Bigrams holding at least 0.1% of all bigram occurrences (estimated)."""
    return ngrams.ngram_heavy_hitters(_lines(spark, root), 2, 0.001, 0.0001)


def distinct_ngrams_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct unigrams, bigrams and trigrams."""
    return ngrams.distinct_ngrams_approx(_lines(spark, root), (1, 2, 3))



def corpus_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Word pairs far more frequent than chance would make them."""
    return associations.collocations(ngrams.ngram_counts(_lines(spark, root), 2))


def corpus_keyphrases(spark: SparkSession, root: str) -> DataFrame:
    """The ten bigrams that set each file apart from the others."""
    return associations.keyphrases(_lines(spark, root))


def ngram_source_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of near-duplicate files among the corpus files and the documents, by the
    bigrams they share."""
    files = read_table(spark, root, "corpus_files").select(F.concat(F.lit("corpus_files/"), "path").alias("source"), "content")
    texts = spark.read.parquet(table_path(root, "documents"))
    texts = texts.select(F.concat(F.lit("documents/"), F.col("doc_id").cast("string")).alias("source"), F.col("text").alias("content"))
    return similar_files.similar_pairs(spread(files.unionByName(texts)))


def corpus_misspellings(spark: SparkSession, root: str) -> DataFrame:
    """Rare words one typing slip away from a word ten times as frequent."""
    files = spread(read_table(spark, root, "corpus_files").select("content"))
    return misspellings.misspellings(misspellings.letter_words(files))
