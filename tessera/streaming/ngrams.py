"""Bigram index kept current as corpus files arrive.

After each micro-batch the updated index is published: the one before it, merged
with the n-grams of the batch. A batch that is replayed after a failure starts from
the index before it again, so no file counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.ngrams import corpus_lines, ngram_index
from tessera.sources.tables import CORPUS_FILES
from tessera.streaming.common import file_stream, read_last, run, write_part

INDEX = T.StructType([
    T.StructField("ngram", T.StringType()),
    T.StructField("occurrences", T.LongType()),
    T.StructField("sources", T.ArrayType(T.StringType())),
])


def start(spark: SparkSession, source: str, state_dir: str, checkpoint: str, n: int = 2, glob: str | None = None,
          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Run the stream; each batch publishes the index over everything so far."""
    files = file_stream(spark, source, CORPUS_FILES, glob, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = ngram_index(corpus_lines(batch.select("path", "content")), n)
        both = read_last(spark, state_dir, "index", INDEX, before=batch_id).unionByName(new)
        merged = both.groupBy("ngram").agg(
            F.sum("occurrences").cast("bigint").alias("occurrences"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("sources")))).alias("sources"))
        write_part(merged, state_dir, "index", batch_id)

    return run(files.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), available_now)


def published(spark: SparkSession, state_dir: str, min_support: int = 1) -> DataFrame:
    """The index as the last batch published it."""
    return read_last(spark, state_dir, "index", INDEX).where(F.col("occurrences") >= min_support)
