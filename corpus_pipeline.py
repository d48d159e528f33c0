"""Prepares a corpus of documents for language-model training.

Toxic documents go, one document of each group of near duplicates stays,
repeated passages are cut out, sources are mixed to target weights, and what is
left is packed into token sequences. Each stage reads what the one before it
wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import sequence_packing, simhash, source_mix, substring_dedup
from tessera.llm.queries import toxicity_model
from tessera.llm.tokens import tokenizer_file
from tessera.session import scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scored = toxicity_model(spark, sf_dir).score(docs, carry=docs.columns)
    return scored.filter("predicted = 0").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without their repeated passages. Texts that lose nothing stay
    as they are; in others, single spaces separate the words left. Documents that
    lose every word go."""
    cut = substring_dedup.remove_repeats(docs, carry=docs.columns).filter("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.text"))
    new = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return cut.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    mixed = source_mix.mix(docs, carry=docs.columns)
    copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return mixed.filter("copies > 0").select("row", copies.alias("copy")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 2048 ids, one row per piece of a document."""
    packed = sequence_packing.pack(docs, tokenizer_file("word_bpe_49k.json"))
    return packed.withColumnRenamed("key", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Each stage's result is a Parquet
    table in a new folder under the checkpoint folder."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    folder = scratch_folder(spark, "corpus-pipeline")
    for i, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{i}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
