"""Folders of raw files as DataFrames, and the text reports the jobs write.

Readers turn a folder into the same shapes the table jobs use, so every
operator runs unchanged on raw files: text files become
``(path, content)`` like ``corpus_files``, log folders become headerless
lines, and an XML drop becomes ``(path, xml)`` like ``case_files``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ngrams import format_ngram_line
from tessera.operators.logs import format_stats_line


def _decoded(field: str) -> F.Column:
    """A file's name or path, which ``_metadata`` holds percent-encoded."""
    return F.url_decode(F.replace(F.col(f"_metadata.{field}"), F.lit("+"), F.lit("%2B")))


def _decoded_name() -> F.Column:
    """The file's base name."""
    return _decoded("file_name")


def read_text_files(spark: SparkSession, folder: str, glob: str | None = None, recursive: bool = False) -> DataFrame:
    """Whole text files as ``(path, content)``; files of the same name
    in different folders keep different paths."""
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(folder, wholetext=True).select(_decoded("file_path").alias("path"), F.col("value").alias("content"))


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every file in ``folder``, tagged with the file's
    base name: ``(source, line)``. LF, CRLF and CR all end a line."""
    return spark.read.text(folder).select(_decoded_name().alias("source"), F.col("value").alias("line"))


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Headerless access-log lines as ``(log_id, source_file, line,
    request_ts)``. Raw files carry no collector offset or request time, so
    log_id numbers the lines and request_ts is NULL."""
    return spark.read.text(folder).select(
        F.monotonically_increasing_id().alias("log_id"),
        _decoded_name().alias("source_file"),
        F.col("value").alias("line"),
        F.lit(None).cast("timestamp").alias("request_ts"),
    )


def read_xml_folder(spark: SparkSession, folder: str, batch_id: int = 0, loaded_at: datetime | None = None) -> DataFrame:
    """XML case files of one batch folder as ``case_files`` rows. Only
    '.xml' names directly in the folder are read (Spark skips names starting
    with '_' or '.'). An empty file gives a row with an empty text. ``loaded_at``
    (now by default) is the time of the whole batch."""
    time = F.lit(loaded_at or datetime.now(timezone.utc))
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.xml").option("recursiveFileLookup", "false").load(folder)
    rows = found.select(_decoded_name().alias("path"), F.make_valid_utf8(F.col("content").cast("string")).alias("xml"))
    rows = rows.unionByName(spark.createDataFrame([(name, "") for name in _empty_files(spark, folder, ".xml")], "path string, xml string"))
    return rows.select(
        F.xxhash64("path", F.lit(folder), F.lit(batch_id), time).alias("file_id"),
        F.lit(batch_id).cast("bigint").alias("batch_id"), "path", "xml", time.alias("loaded_at"),
    )


def _empty_files(spark: SparkSession, folder: str, end: str) -> list[str]:
    """Names of the empty files directly in ``folder``, which Spark's readers skip."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    listed = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).listStatus(path)
    empty = [f.getPath().getName() for f in listed if f.getLen() == 0 and f.isFile()]
    return [n for n in empty if n.endswith(end) and n[0] not in "_."]


def write_ngram_report(index: DataFrame, path: str, single_file: bool = True) -> None:
    """Report lines sorted by n-gram, as text; fails if ``path`` exists.

    A single file is sorted and written by one task, which suits small
    reports. Otherwise each task sorts and writes a slice, and the files in
    order of their names make up the report."""
    lines = index.select(
        "ngram", format_ngram_line(F.col("ngram"), F.col("occurrences"), F.col("sources")).alias("value")
    )
    ordered = lines.orderBy("ngram")
    (ordered.coalesce(1) if single_file else ordered).select("value").write.mode("error").text(path)


def write_stats_report(stats: DataFrame, path: str) -> None:
    """One headerless text file of ``url,minB,maxB,meanB,varianceB`` lines."""
    format_stats_line(stats).withColumnRenamed("report_line", "value").repartition(1).write.mode("error").text(path)


def write_json_lines(df: DataFrame, path: str, doc_col: str = "doc") -> None:
    """Documents already rendered as JSON text, one per line."""
    df.select(F.col(doc_col).alias("value")).write.mode("error").text(path)
