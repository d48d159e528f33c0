"""Payload-statistics jobs over ``access_log`` (one raw line per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import logs, shifts
from tessera.sources.tables import read_table, spread


def _log(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "access_log"))


def _valid(spark: SparkSession, root: str, keep=()) -> DataFrame:
    return logs.parsed_requests(_log(spark, root), keep)


def payload_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per URL: min, max, truncated mean and truncated variance of bytes."""
    return logs.payload_stats(_valid(spark, root))


def payload_stats_strict(spark: SparkSession, root: str) -> DataFrame:
    """Payload statistics that fail the job on the first malformed line."""
    log = _log(spark, root)
    parsed = logs.with_bytes(logs.parse_access_log(logs.dedup_log(log)))
    bad = F.col("base_url").isNull() | F.col("bytes").isNull()
    checked = parsed.select(
        "log_id", "base_url", "request_ts", "source_file",
        F.when(bad, F.raise_error(F.concat(F.lit("malformed access-log line "), F.col("log_id").cast("string"),
                                          F.lit(": "), F.col("line"))))
        .otherwise(F.col("bytes")).cast("bigint").alias("bytes"),
    )
    return logs.payload_stats(checked)


def parse_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Base URL and size text of every distinct non-empty line."""
    return logs.parse_access_log(logs.dedup_log(_log(spark, root).select("log_id", "line"))).select(
        "log_id", "base_url", "size_text"
    )


def size_to_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Size text, unit and bytes of every distinct non-empty line."""
    parsed = logs.parse_access_log(logs.dedup_log(_log(spark, root).select("log_id", "line")))
    return logs.with_bytes(parsed).select("log_id", "size_text", "unit", "bytes")


def malformed_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines set aside as malformed, with the reason."""
    return logs.malformed_lines(_log(spark, root))


def payload_totals(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests and exact total bytes per URL."""
    return logs.payload_totals(_valid(spark, root))


def payload_sorted_sizes(spark: SparkSession, root: str) -> DataFrame:
    """All valid sizes per URL, ascending."""
    return logs.payload_sorted_sizes(_valid(spark, root))


def payload_stats_report(spark: SparkSession, root: str) -> DataFrame:
    """The statistics as ``url,minB,maxB,meanB,varianceB`` lines."""
    return logs.format_stats_line(payload_stats(spark, root))


def access_log_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The log with re-delivered copies removed."""
    return logs.dedup_log(_log(spark, root))


def payload_stats_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Requests, bytes and size range per URL and UTC request hour."""
    return logs.payload_stats_hourly(_valid(spark, root, ("request_ts",)))


def late_log_records(spark: SparkSession, root: str) -> DataFrame:
    """Records collected two or more hours after their request hour."""
    return logs.late_records(_log(spark, root), 2)


def payload_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p95 and p99 of bytes per URL."""
    return logs.payload_quantiles(_valid(spark, root))


def distinct_endpoints_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct endpoints per URL."""
    return logs.distinct_endpoints(_log(spark, root))


def payload_top_urls(spark: SparkSession, root: str) -> DataFrame:
    """The twenty URLs serving the most bytes."""
    return logs.top_urls(logs.payload_totals(_valid(spark, root)), 20)


def access_log_quality(spark: SparkSession, root: str) -> DataFrame:
    """Copies, empty, malformed, untimed and late records per log file."""
    return logs.access_log_quality(_log(spark, root))


def payload_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Requests far larger or smaller than what their URL normally sends."""
    return logs.payload_outliers(_valid(spark, root, ("request_ts",)))


def collector_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Hours for which an edge server delivered no log."""
    return logs.collector_gaps(read_table(spark, root, "access_log"))


def payload_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The day on which each URL's payload sizes changed most, and how likely that is chance."""
    return shifts.payload_shifts(_valid(spark, root, ("request_ts",)))
