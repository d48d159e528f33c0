"""A stored, searchable collection of cases that batches of XML files keep current."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from tessera.operators import search
from tessera.operators.store import LOAD_ORDER, STORE_FIELDS, VERSION_SCHEMA, current_loads, enrich, ingest_report, loads
from tessera.sources.files import read_xml_folder

POSTINGS = "field string, term string, filename string, file_id bigint, tf bigint, positions array<int>"
LENGTHS = "field string, filename string, file_id bigint, dl bigint"
REPORTS = "file_id bigint, batch_id bigint, filename string, status string"
REJECTED = "file_id bigint, batch_id bigint, filename string, xml string"
ALERTS = "request_id bigint, file_id bigint, filename string, batch_id bigint, loaded_at timestamp"
# What a batch changed: per term, and per field.
TERMS = "field string, term string, df bigint, cf bigint"
UPDATES = "loaded_at timestamp, batch_id bigint, applied_at bigint, field string, cases bigint, terms bigint, tokens bigint, added bigint, removed bigint"
APPLIED = "batch bigint, attempt bigint"
# Characters of XML that are applied in one step, or one batch if it is larger.
STEP_SIZE = 1_000_000_000


class CaseStore:
    """Cases and their search index as Parquet folders that only ever grow.

    A batch writes the case versions it brings, their postings and field lengths, how it
    changes the counts of terms and the size of the index, a report per file, rejected
    files and alerts, each to a folder of its own, and last a marker. Batches that wait
    together are written together. What a batch does not change is never written again. Readers take the
    marked folders and, per file name, the last version in load order, so batches may
    come in any order. A batch that was stopped has no marker: it does not count, and
    is applied again.
    """

    def __init__(self, spark: SparkSession, root: str, phrases: DataFrame, requests: DataFrame | None = None):
        """``phrases`` is the cleaned entity dictionary. ``requests`` are the saved
        searches that :meth:`alerts` answers."""
        self.spark, self.root, self.phrases, self.requests = spark, root.rstrip("/"), phrases, requests

    def _read(self, part: str, schema: str | T.StructType, own: bool = True) -> DataFrame:
        full = T.StructType.fromDDL(schema) if isinstance(schema, str) else T.StructType(list(schema.fields))
        names = list(full.names)
        if own:
            full = full.add("batch", "long").add("attempt", "long")
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{part}")
        if not path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).exists(path):
            return self.spark.createDataFrame([], full).select(*names)
        rows = self.spark.read.schema(full).parquet(path.toString())
        return rows.join(F.broadcast(self.applied()), ["batch", "attempt"], "left_semi").select(*names) if own else rows

    def applied(self) -> DataFrame:
        """One row (batch, attempt) per applied batch."""
        return self._read("applied", APPLIED, own=False).groupBy("batch").agg(F.max("attempt").alias("attempt"))

    def _versions(self) -> DataFrame:
        """The current version of each case with its place in the load order."""
        row = F.struct(*VERSION_SCHEMA.names)
        return self._read("versions", VERSION_SCHEMA).groupBy("filename").agg(F.max_by(row, F.struct(*LOAD_ORDER)).alias("r")).select("r.*")

    def _of_current(self, part: str, schema: str) -> DataFrame:
        last = self._read("versions", VERSION_SCHEMA).groupBy("filename").agg(F.max(F.struct(*LOAD_ORDER)).alias("v"))
        return self._read(part, schema).join(last.select("filename", F.col("v.file_id").alias("file_id")), ["filename", "file_id"], "left_semi")

    def current(self) -> DataFrame:
        """One row per file name."""
        return self._versions().select("filename", *STORE_FIELDS)

    def postings(self) -> DataFrame:
        return self._of_current("postings", POSTINGS).select("field", "term", "filename", "tf", "positions")

    def field_lengths(self) -> DataFrame:
        return self._of_current("lengths", LENGTHS).select("field", "filename", "dl")

    def term_counts(self) -> DataFrame:
        """Cases that hold each term (df) and its occurrences (cf), per field."""
        counts = self._read("terms", TERMS).groupBy("field", "term").agg(F.sum("df").alias("df"), F.sum("cf").alias("cf"))
        return counts.where(F.col("df") > 0)

    def index_updates(self) -> DataFrame:
        """Per applied batch and field: the index after it (cases, terms, postings,
        tokens), and the (term, case) entries it added and removed."""
        so_far = Window.partitionBy("field").orderBy("applied_at", "loaded_at", "batch_id")
        rows = self._read("updates", UPDATES).withColumn("postings", F.col("added") - F.col("removed"))
        return rows.select(
            "loaded_at", "batch_id", "field", *[F.sum(c).over(so_far).alias(c) for c in ("cases", "terms", "postings", "tokens")], "added", "removed")

    def reports(self) -> DataFrame:
        """What became of each file of every applied batch."""
        return self._read("reports", REPORTS)

    def rejected(self) -> DataFrame:
        """Files that were set aside, with their content."""
        return self._read("rejected", REJECTED)

    def alerts(self) -> DataFrame:
        """Which saved searches each load newly matched."""
        return self._read("alerts", ALERTS)

    def search(self, requests: DataFrame) -> DataFrame:
        """Answer search requests from the stored index; no case file is read."""
        return search.answer_requests(self.postings(), self.current(), requests, self.field_lengths())

    def apply_batch(self, batch_id: int, batch_files: DataFrame) -> DataFrame:
        """Apply one batch of case files and return its report."""
        self._apply([int(batch_id)], batch_files.withColumn("batch", F.lit(int(batch_id)).cast("long")))
        return self.reports().where(F.col("batch_id") == batch_id)

    def apply_pending(self, case_files: DataFrame) -> None:
        """Apply, in load order, every batch of ``case_files`` not applied yet. Many small
        batches are applied in one step, and a stop loses the work of one step at most."""
        files = case_files.withColumn("batch", F.col("batch_id"))
        batches = files.groupBy("batch").agg(F.min("loaded_at").alias("t"), F.sum(F.length("xml")).alias("size"))
        step, size = [], 0
        for row in batches.join(self.applied(), "batch", "left_anti").orderBy("t", "batch").collect():
            if step and size + (row["size"] or 0) > STEP_SIZE:
                self._apply(step, files)
                step, size = [], 0
            step.append(row["batch"])
            size += row["size"] or 0
        if step:
            self._apply(step, files)

    def _apply(self, batches: list[int], files: DataFrame) -> None:
        """Apply ``batches`` in this order; ``files`` says of each file its ``batch``."""
        attempt = time.time_ns()
        turns = self.spark.createDataFrame([(b, i + 1) for i, b in enumerate(batches)], "batch long, turn int")

        def write(rows: DataFrame, part: str, schema: str | T.StructType) -> None:
            names = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).names
            # Gathered by batch, so that a batch has few files; a large one is still shared by tasks.
            rows.select(*names, "batch", F.lit(attempt).alias("attempt")).hint("rebalance", "batch").write.mode("append").partitionBy("batch", "attempt").parquet(f"{self.root}/{part}")

        parsed = loads(files.join(F.broadcast(turns), "batch"), "batch", "turn").persist(StorageLevel.MEMORY_AND_DISK)
        # Stored versions come before all turns.
        stored = self._versions().join(parsed.select("filename").distinct(), "filename", "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
        known = stored.select("filename", F.lit("updated").alias("known"))
        report = ingest_report(parsed, "turn", "batch").join(known, "filename", "left")
        status = F.when(F.col("status") == "created", F.coalesce("known", "status")).otherwise(F.col("status"))
        write(report.withColumn("status", status), "reports", REPORTS)
        write(parsed.where("status != 'ok'"), "rejected", REJECTED)
        good = enrich(parsed.where("status = 'ok'").drop("xml"), self.phrases).persist(StorageLevel.MEMORY_AND_DISK)
        fresh = current_loads(good, "turn")
        write(fresh, "versions", VERSION_SCHEMA)
        versions = self._with_successors(fresh.select(*VERSION_SCHEMA.names, "batch", "turn").unionByName(
            stored.select(*VERSION_SCHEMA.names, F.lit(None).cast("long").alias("batch"), F.lit(0).alias("turn")))).persist(StorageLevel.MEMORY_AND_DISK)
        index = search.postings(versions, "version").select("field", "term", "version.*", "tf", "positions").persist(StorageLevel.MEMORY_AND_DISK)
        brought = index.where("turn > 0")
        write(brought, "postings", POSTINGS)
        write(brought.groupBy("field", "filename", "file_id", "batch").agg(F.sum("tf").alias("dl")), "lengths", LENGTHS)
        terms = self._changed_terms(index).join(F.broadcast(turns), "turn").persist(StorageLevel.MEMORY_AND_DISK)
        write(terms.where("df != 0 or cf != 0"), "terms", TERMS)
        write(self._updates(parsed, versions, terms, attempt), "updates", UPDATES)
        if self.requests is not None:
            loaded = good.select(*VERSION_SCHEMA.names, F.lit(False).alias("stored")).unionByName(stored.withColumn("stored", F.lit(True)))
            write(search.new_matches(loaded, self.requests).join(good.select("file_id", "batch").distinct(), "file_id"), "alerts", ALERTS)
        # One marker file per batch, in their order, so that each can be applied again alone.
        turns.select("batch", F.lit(attempt).alias("attempt")).coalesce(1).write.option("maxRecordsPerFile", 1).mode("append").parquet(f"{self.root}/applied")
        for cached in (parsed, stored, good, versions, index, terms):
            cached.unpersist()

    @staticmethod
    def _with_successors(versions: DataFrame) -> DataFrame:
        """Adds ``version``: what its postings need to know of it. ``counts`` says whether it
        became current in its turn, ``until`` is the turn that replaced it, and ``first``
        tells a new case. A version older than the current one changes nothing."""
        of_case = Window.partitionBy("filename").orderBy("turn")
        order = F.struct(*LOAD_ORDER)
        best = F.max(order).over(of_case.rowsBetween(Window.unboundedPreceding, -1))
        placed = versions.withColumn("best", best).withColumn("counts", F.col("best").isNull() | (order > F.col("best")))
        later = F.min(F.when(F.col("counts"), F.col("turn"))).over(of_case.rowsBetween(1, Window.unboundedFollowing))
        placed = placed.withColumn("until", later).withColumn("first", F.col("best").isNull() & (F.col("turn") > 0))
        return placed.withColumn("version", F.struct("filename", "file_id", "batch", "turn", "counts", "until")).drop("best")

    @staticmethod
    def _changed_terms(index: DataFrame) -> DataFrame:
        """(turn, field, term, df, cf, added, removed): how the versions of each turn change
        the entries of the cases they replace."""
        comes = F.struct("turn", F.col("tf").alias("tf"), F.lit(1).alias("entry"))
        goes = F.struct(F.col("until").alias("turn"), (-F.col("tf")).alias("tf"), F.lit(-1).alias("entry"))
        events = index.where("counts").select("field", "term", "filename", F.explode(F.array(comes, goes)).alias("e")).select("field", "term", "filename", "e.*").where("turn > 0")
        entries = events.groupBy("turn", "field", "term", "filename").agg(F.sum("tf").alias("tf"), F.sum("entry").alias("entry"))
        return entries.groupBy("turn", "field", "term").agg(
            F.sum("entry").alias("df"), F.sum("tf").alias("cf"), F.count_if(F.col("entry") > 0).alias("added"), F.count_if(F.col("entry") < 0).alias("removed"))

    def _updates(self, parsed: DataFrame, versions: DataFrame, terms: DataFrame, attempt: int) -> DataFrame:
        """One row per batch and field: by how much the batch changes the size of the index."""
        known = self.term_counts().select("field", "term", F.col("df").alias("known"))
        so_far = F.sum("df").over(Window.partitionBy("field", "term").orderBy("turn"))
        counted = terms.join(known, ["field", "term"], "left").withColumn("now", F.coalesce("known", F.lit(0)) + so_far)
        now, then = F.col("now"), F.col("now") - F.col("df")
        changes = counted.groupBy("turn", "field").agg(
            (F.count_if((now > 0) & (then == 0)) - F.count_if((now == 0) & (then > 0))).alias("terms"),
            F.sum("cf").alias("tokens"), F.sum("added").alias("added"), F.sum("removed").alias("removed"))
        cases = versions.where("first").groupBy("turn").agg(F.count("*").alias("cases"))
        loaded = parsed.groupBy("batch", "turn", "batch_id").agg(F.max("loaded_at").alias("loaded_at")).withColumn("applied_at", F.lit(attempt) + F.col("turn"))
        fields = loaded.withColumn("field", F.explode(F.array(*map(F.lit, search.FIELDS))))
        rows = fields.join(changes, ["turn", "field"], "left").join(cases, "turn", "left")
        return rows.select("batch", *[c if c in fields.columns else F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in T.StructType.fromDDL(UPDATES).names])

    def load_folder(self, folder: str, batch_id: int) -> DataFrame:
        """Bring a folder of XML files into the store as one batch; returns what became
        of each file, empty ones included."""
        return self.apply_batch(batch_id, read_xml_folder(self.spark, folder, batch_id))
