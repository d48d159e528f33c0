"""The case store kept current as batches of case files stream in.

Each micro-batch writes the best well-formed load per file name it holds,
already enriched with entity lists, plus a report and the rejected files.
The published store takes, per file name, the version with the highest
(loaded_at, batch_id, file_id) over all batches, which is the same store a
one-shot load gives, however the files were batched or ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.store import LOAD_ORDER, STORE_FIELDS, VERSION_SCHEMA, current_loads, enrich, loads
from tessera.sources.tables import CASE_FILES
from tessera.streaming.common import file_stream, read_parts, run, write_part


def start(spark: SparkSession, source: str, state_dir: str, checkpoint: str, phrases: DataFrame,
          glob: str | None = None, max_files_per_trigger: int | None = None, available_now: bool = True):
    files = file_stream(spark, source, CASE_FILES, glob, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        lds = loads(batch).persist()
        earlier = read_parts(spark, state_dir, "versions", VERSION_SCHEMA, before=batch_id)
        known = earlier.select("filename").distinct().withColumn("known", F.lit(True))
        w = Window.partitionBy("filename").orderBy(*LOAD_ORDER).rowsBetween(Window.unboundedPreceding, -1)
        earlier_ok = F.coalesce(F.sum(F.when(F.col("status") == "ok", 1).otherwise(0)).over(w), F.lit(0))
        report = lds.join(known, "filename", "left").select(
            "file_id", "batch_id", "filename",
            F.when(F.col("status") != "ok", F.lit("rejected"))
            .when(F.col("known").isNull() & (earlier_ok == 0), F.lit("created"))
            .otherwise(F.lit("updated")).alias("status"),
        )
        write_part(report, state_dir, "reports", batch_id)
        write_part(lds.where(F.col("status") != "ok").select("file_id", "batch_id", "filename", "xml"),
                   state_dir, "rejected", batch_id)
        versions = enrich(current_loads(lds), phrases).select(*[f.name for f in VERSION_SCHEMA.fields])
        write_part(versions, state_dir, "versions", batch_id)
        lds.unpersist()

    return run(files.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), available_now)


def compact_versions(spark: SparkSession, state_dir: str):
    """Fold the versions written so far into one base holding each file
    name's latest version."""
    from tessera.streaming.common import compact

    def latest(df):
        return df.groupBy("filename").agg(
            F.max_by(F.struct(*[f.name for f in VERSION_SCHEMA.fields]), F.struct(*LOAD_ORDER)).alias("r")
        ).select("r.*")

    return compact(spark, state_dir, "versions", VERSION_SCHEMA, latest)


def published(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current store after every batch processed so far."""
    versions = read_parts(spark, state_dir, "versions", VERSION_SCHEMA)
    return versions.groupBy("filename").agg(
        F.max_by(F.struct(*STORE_FIELDS), F.struct(*LOAD_ORDER)).alias("r")
    ).select("filename", *[F.col(f"r.{f}").alias(f) for f in STORE_FIELDS])


def reports(spark: SparkSession, state_dir: str) -> DataFrame:
    schema = "file_id bigint, batch_id bigint, filename string, status string"
    return read_parts(spark, state_dir, "reports", T._parse_datatype_string(schema))
