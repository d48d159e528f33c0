"""Payload statistics kept current as access-log lines arrive.

Re-delivered copies are dropped with streaming de-duplication on log_id, so
a copy arriving in a later batch is still removed. The seen ids are kept for
the life of the query; use the RocksDB state store for large logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.logs import hour_start, lateness_hours
from tessera.operators.logs import malformed, parse_access_log, payload_stats_from_counts, size_counts, with_bytes
from tessera.sources.tables import ACCESS_LOG
from tessera.streaming.common import file_stream, read_parts, run, write_part

SIZE_COUNTS = T.StructType([
    T.StructField("base_url", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("c", T.LongType()),
])

HOURLY = T.StructType([
    T.StructField("base_url", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("requests", T.LongType()),
    T.StructField("total_bytes", T.DecimalType(38, 0)),
])


def _deduplicated(spark, source, glob, max_files_per_trigger):
    return file_stream(spark, source, ACCESS_LOG, glob, max_files_per_trigger).dropDuplicates(["log_id"])


def start_stats(spark: SparkSession, source: str, state_dir: str, checkpoint: str, glob: str | None = None,
                max_files_per_trigger: int | None = None, available_now: bool = True):
    """Per batch, write (base_url, bytes, count) of its new valid lines, and
    the malformed lines to the ``malformed`` side output."""
    log = _deduplicated(spark, source, glob, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The stream has removed copies; each line is parsed once for both outputs.
        parsed = with_bytes(parse_access_log(batch)).persist()
        write_part(malformed(parsed), state_dir, "malformed", batch_id)
        write_part(size_counts(parsed), state_dir, "sizes", batch_id)
        parsed.unpersist()

    return run(log.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), available_now)


def compact_stats(spark: SparkSession, state_dir: str):
    """Fold the size-count partials so far into one base."""
    from tessera.streaming.common import compact

    return compact(spark, state_dir, "sizes", SIZE_COUNTS,
                   lambda df: df.groupBy("base_url", "bytes").agg(F.sum("c").cast("bigint").alias("c")))


def published_stats(spark: SparkSession, state_dir: str) -> DataFrame:
    """Exact statistics over everything processed so far."""
    parts = read_parts(spark, state_dir, "sizes", SIZE_COUNTS)
    return payload_stats_from_counts(parts.groupBy("base_url", "bytes").agg(F.sum("c").alias("c")))


def start_hourly(spark: SparkSession, source: str, state_dir: str, checkpoint: str, max_late_hours: int = 6,
                 glob: str | None = None, max_files_per_trigger: int | None = None,
                 available_now: bool = True):
    """Per batch, write hourly (url, hour) totals of lines at most
    ``max_late_hours`` late, and the later lines to the ``late`` side output.
    Lateness is a property of each row (request hour against the hour its
    log file names), so the split does not depend on arrival order."""
    log = _deduplicated(spark, source, glob, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("lateness_hours", lateness_hours("request_ts", "source_file")).persist()
        too_late = F.coalesce(F.col("lateness_hours") > max_late_hours, F.lit(False))
        write_part(batch.where(too_late), state_dir, "late", batch_id)
        kept = with_bytes(parse_access_log(batch.where(~too_late & F.col("request_ts").isNotNull()))).where(F.col("bytes").isNotNull())
        hourly = kept.groupBy("base_url", hour_start("request_ts").alias("window_start")).agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum(F.col("bytes").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_bytes"),
        )
        write_part(hourly, state_dir, "hourly", batch_id)
        batch.unpersist()

    return run(log.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), available_now)


def compact_hourly(spark: SparkSession, state_dir: str):
    """Fold the hourly partials so far into one base."""
    from tessera.streaming.common import compact

    return compact(spark, state_dir, "hourly", HOURLY, lambda df: df.groupBy("base_url", "window_start").agg(
        F.sum("requests").cast("bigint").alias("requests"), F.sum("total_bytes").cast("decimal(38,0)").alias("total_bytes")))


def published_hourly(spark: SparkSession, state_dir: str) -> DataFrame:
    parts = read_parts(spark, state_dir, "hourly", HOURLY)
    return parts.groupBy("base_url", "window_start").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("total_bytes").cast("decimal(38,0)").alias("total_bytes"),
    )


def late_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    schema = T.StructType(ACCESS_LOG.fields + [T.StructField("lateness_hours", T.IntegerType())])
    return read_parts(spark, state_dir, "late", schema)
