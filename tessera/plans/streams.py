"""Streaming jobs run to completion over a table folder.

Each call runs its stream with an available-now trigger in a new folder
under the session's checkpoint directory, then returns the published
result. Production use calls ``tessera.streaming`` directly with a
long-lived source folder, state folder and checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.entities import clean_dictionary
from tessera.session import scratch_folder
from tessera.sources.tables import read_table, table_path
from tessera.streaming import cases as case_stream
from tessera.streaming import logs as log_stream
from tessera.streaming import ngrams as ngram_stream


def _folders(spark, name):
    base = scratch_folder(spark, name)
    return f"{base}/state", f"{base}/checkpoint"


def ngram_index_stream(spark: SparkSession, root: str) -> DataFrame:
    """The bigram index maintained by the corpus stream."""
    state, ckpt = _folders(spark, "ngram-stream")
    ngram_stream.start(spark, table_path(root, "corpus_files"), state, ckpt)
    return ngram_stream.published(spark, state)


def payload_stats_stream(spark: SparkSession, root: str) -> DataFrame:
    """Payload statistics maintained by the access-log stream."""
    state, ckpt = _folders(spark, "payload-stream")
    log_stream.start_stats(spark, table_path(root, "access_log"), state, ckpt)
    return log_stream.published_stats(spark, state)


def payload_stats_windowed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly per-URL totals from the access-log stream, rows over six
    hours late set aside."""
    state, ckpt = _folders(spark, "payload-hourly-stream")
    log_stream.start_hourly(spark, table_path(root, "access_log"), state, ckpt, 6)
    return log_stream.published_hourly(spark, state)


def case_store_stream(spark: SparkSession, root: str) -> DataFrame:
    """The case store maintained by the case-file stream."""
    state, ckpt = _folders(spark, "case-stream")
    phrases = clean_dictionary(read_table(spark, root, "entity_dictionary"))
    case_stream.start(spark, table_path(root, "case_files"), state, ckpt, phrases)
    return case_stream.published(spark, state)
