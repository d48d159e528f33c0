"""Declared schemas of the raw input tables and a reader for a table folder.

Every job reads its input with an explicit schema, so a file with drifted
types fails at the scan instead of producing silently different results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes of text in one task of a job that keeps every n-gram of its task in memory.
TEXT_A_TASK = 32 << 20

CORPUS_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])

ACCESS_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("request_ts", T.TimestampType()),
])

CASE_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("xml", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

TAGGER_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("response", T.StringType()),
    T.StructField("tagged_at", T.TimestampType()),
])

ENTITY_DICTIONARY = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("phrase", T.StringType()),
    T.StructField("label", T.StringType()),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("top_k", T.IntegerType()),
])

SCHEMAS = {
    "corpus_files": CORPUS_FILES,
    "access_log": ACCESS_LOG,
    "case_files": CASE_FILES,
    "tagger_responses": TAGGER_RESPONSES,
    "entity_dictionary": ENTITY_DICTIONARY,
    "search_requests": SEARCH_REQUESTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan yields fewer tasks
    than the session's default parallelism (for example one large Parquet
    row group), so CPU-heavy row work runs on every core. Inputs that
    already split into enough tasks are returned unchanged, with no
    shuffle."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def spread_text(df: DataFrame, column: str) -> DataFrame:
    """Like :func:`spread`, with about ``TEXT_A_TASK`` bytes of ``column`` in a task at
    most. The parts of a scan grow with the table, and what a task keeps in memory for
    each word of its part grows with them."""
    size = df.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return spread(df, max(df.sparkSession.sparkContext.defaultParallelism, -(-size // TEXT_A_TASK)))
