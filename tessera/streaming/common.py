"""Shared plumbing for the streams."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_stream(spark: SparkSession, path: str, schema: T.StructType, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files appearing under ``path``, or of
    the one file at ``path``."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.exists(at) and files.getFileStatus(at).isFile():
        path, glob = at.getParent().toString(), at.getName()
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def write_part(df: DataFrame, state_dir: str, part: str, batch_id: int) -> None:
    """Write one batch's partial rows into a new attempt folder.

    Nothing is overwritten or deleted: a batch replayed after a failure
    writes a second, later attempt, and readers use only the latest
    complete attempt of each batch (an interrupted write leaves no data
    files outside Spark's hidden temporary folder)."""
    attempt = time.time_ns()
    df.write.mode("error").parquet(f"{state_dir.rstrip('/')}/{part}/batch={batch_id}/attempt={attempt}")


def _missing(exc: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc)


def _latest_base(spark: SparkSession, state_dir: str, part: str):
    """(upto, path) of the newest compacted base of ``part``, or None."""
    path = f"{state_dir.rstrip('/')}/{part}_base"
    try:
        bases = spark.read.parquet(f"{path}/_published").select("upto", "attempt", "path")
    except Exception as exc:
        if _missing(exc):
            return None
        raise
    row = bases.orderBy(F.col("upto").desc(), F.col("attempt").desc()).first()
    return (int(row["upto"]), row["path"]) if row else None


def _batch_parts(spark: SparkSession, state_dir: str, part: str, schema: T.StructType, after: int | None) -> DataFrame:
    path = f"{state_dir.rstrip('/')}/{part}"
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType()), T.StructField("attempt", T.LongType())])
    try:
        rows = spark.read.schema(full).option("basePath", path).parquet(path)
    except Exception as exc:
        if _missing(exc):
            return spark.createDataFrame([], full)
        raise
    if after is not None:
        rows = rows.where(F.col("batch") > after)
    latest = rows.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return rows.join(F.broadcast(latest), ["batch", "attempt"], "left_semi")


def read_parts(spark: SparkSession, state_dir: str, part: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All partial rows so far: the newest compacted base, if any, plus the
    latest attempt of each batch written after it (empty before the first
    batch). With ``before``, only batches earlier than that one count, so a
    batch that is replayed does not see its own first attempt."""
    base = _latest_base(spark, state_dir, part)
    if base and before is not None and base[0] >= before:
        base = None  # the parts folded into it are all still there
    rows = _batch_parts(spark, state_dir, part, schema, base[0] if base else None)
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    rows = rows.select(*[f.name for f in schema.fields])
    if base:
        rows = spark.read.schema(schema).parquet(base[1]).unionByName(rows)
    return rows


def read_last(spark: SparkSession, state_dir: str, part: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The rows of the last batch of ``part``, for parts that each batch writes anew
    as a whole. With ``before``, only earlier batches count."""
    rows = _batch_parts(spark, state_dir, part, schema, None)
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    last = rows.agg(F.max("batch")).first()[0]
    return rows.where(F.col("batch") == F.lit(last)).select(*schema.names)


def compact(spark: SparkSession, state_dir: str, part: str, schema: T.StructType, merge) -> int | None:
    """Fold every partial of ``part`` written so far into one new base with
    ``merge`` (a DataFrame -> DataFrame aggregate that partials combine
    under), so later reads start from it. Write-once: the base goes to a new
    folder and is published by a marker written last; nothing is deleted.
    Returns the last batch id folded in."""
    base = _latest_base(spark, state_dir, part)
    batches = _batch_parts(spark, state_dir, part, schema, base[0] if base else None)
    upto_row = batches.agg(F.max("batch")).first()[0]
    if upto_row is None:
        return base[0] if base else None
    upto = int(upto_row)
    rows = read_parts(spark, state_dir, part, schema)
    attempt = time.time_ns()
    out = f"{state_dir.rstrip('/')}/{part}_base/upto={upto}/attempt={attempt}"
    merge(rows).select(*[f.name for f in schema.fields]).write.mode("error").parquet(out)
    spark.createDataFrame([(upto, attempt, out)], "upto bigint, attempt bigint, path string").write.mode("error").parquet(
        f"{state_dir.rstrip('/')}/{part}_base/_published/marker={upto}-{attempt}")
    return upto


def run(query_builder, available_now: bool = True, timeout: float | None = None):
    """Start a stream and, for an available-now trigger, wait until it has
    processed everything present at start."""
    q = query_builder.trigger(availableNow=True).start() if available_now else query_builder.start()
    if available_now:
        q.awaitTermination(timeout)
        q.stop()
        if q.exception() is not None:
            raise q.exception()
    return q
