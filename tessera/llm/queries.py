"""The corpus operators over a folder of Parquet tables. Each job takes
(spark, root) and works on a whole table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bin_packing, bit_sliced, hnsw, html_text, language_id, sequence_packing, simhash, source_mix, substring_dedup, token_store, toxicity
from tessera.llm.tokens import tokenizer_file

LANGUAGE_FOLDS, LANGUAGE_TEST = 5, 0
TOXICITY_FOLDS, TOXICITY_TEST = 4, 2


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def _in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the part that models never learn from."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds)) == fold, F.lit(False))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 35 words that recur."""
    out = substring_dedup.remove_repeats(_table(spark, root, "documents"))
    return out.select("row.doc_id", "n_words", "n_removed", "kept_sha256")


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    docs = _table(spark, root, "documents")
    held_out = _in_fold("doc_id", LANGUAGE_FOLDS, LANGUAGE_TEST)
    models = language_id.train(docs.filter(~held_out))
    found = language_id.identify(docs, models, min_score=0.0)
    return found.select(F.col("key").alias("doc_id"), _in_fold("key", LANGUAGE_FOLDS, LANGUAGE_TEST).alias("held_out"), "lang_pred", "score")


def store_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all documents, written to keyed files and read back."""
    out = token_store.tokens_round_trip(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return out.withColumnRenamed("key", "doc_id")


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """A model fitted on three quarters of the labelled documents."""
    labels = _table(spark, root, "labels").filter(~_in_fold("doc_id", TOXICITY_FOLDS, TOXICITY_TEST))
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return toxicity.train(docs.join(labels.select("doc_id", "toxic"), "doc_id"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of each document."""
    scored = toxicity_model(spark, root).score(_table(spark, root, "documents"))
    held_out = _in_fold("row.doc_id", TOXICITY_FOLDS, TOXICITY_TEST)
    return scored.select("row.doc_id", held_out.alias("held_out"), "score", "predicted")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How often a mix with weighted sources takes each document."""
    mixed = source_mix.mix(_table(spark, root, "documents"))
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken", "source")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors that the graphs find for every twentieth vector."""
    vectors = _table(spark, root, "embeddings")
    return hnsw.search_nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen shards of nearly equal size that keep equal texts together."""
    out = bin_packing.shard_documents(_table(spark, root, "documents"))
    return out.select(
        F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token sequences of 2048 ids."""
    out = sequence_packing.pack(_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return out.drop("ids").withColumnRenamed("key", "doc_id")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of each document and its group of near duplicates."""
    out = simhash.near_duplicates(_table(spark, root, "documents"))
    return out.select(F.col("key").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The 5 vectors with the largest quantised products for every fiftieth vector."""
    vectors = _table(spark, root, "embeddings")
    return bit_sliced.search_top(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extract(_table(spark, root, "pages")).select("row.page_id", "row.url", "text", "n_chars")
