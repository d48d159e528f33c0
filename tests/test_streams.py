"""Streams over input split into several files, delivered in two runs with
a restart between them and one batch replayed as after a crash; the
published results must equal the batch jobs over the whole table."""

import glob
import os
import shutil
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from tessera.functions.logs import lateness_hours
from tessera.operators import entities, logs, ngrams, store
from tessera.sources.tables import read_table
from tessera.streaming import cases as case_stream
from tessera.streaming import logs as log_stream
from tessera.streaming import ngrams as ngram_stream
from tests.compare import spark_rows


def split_table(root, name, key, parts, dest):
    os.makedirs(dest)
    for k in range(parts):
        duckdb.sql(
            f"COPY (SELECT * FROM read_parquet('{root}/{name}.parquet') WHERE hash({key}) % {parts} = {k}) "
            f"TO '{dest}/part-{k}.parquet' (FORMAT PARQUET)"
        )
    return sorted(glob.glob(f"{dest}/part-*.parquet"))


def deliver(files, source):
    os.makedirs(source, exist_ok=True)
    for f in files:
        shutil.copy(f, source)


def drop_last_commit(checkpoint):
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="tessera-stream-test-")


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_ngram_stream_equals_batch(spark, root, work):
    parts = split_table(root, "corpus_files", "path", 4, f"{work}/staged")
    src, state, ckpt = f"{work}/src", f"{work}/state", f"{work}/ckpt"
    deliver(parts[:2], src)
    ngram_stream.start(spark, src, state, ckpt, max_files_per_trigger=1)
    # What is published between two runs is the index over the files so far.
    so_far = ngrams.corpus_lines(spark.read.parquet(*parts[:2]))
    assert spark_rows(ngram_stream.published(spark, state)) == spark_rows(ngrams.ngram_index(so_far, 2, 1))
    drop_last_commit(ckpt)
    deliver(parts[2:], src)
    ngram_stream.start(spark, src, state, ckpt, max_files_per_trigger=1)
    lines = ngrams.corpus_lines(read_table(spark, root, "corpus_files"))
    assert spark_rows(ngram_stream.published(spark, state)) == spark_rows(ngrams.ngram_index(lines, 2, 1))


def test_payload_streams_equal_batch(spark, root, work):
    parts = split_table(root, "access_log", "log_id // 97", 4, f"{work}/staged")
    # copies of a record spread over files: re-deliver one part's rows again later
    src, state, ckpt = f"{work}/src", f"{work}/state", f"{work}/ckpt"
    hstate, hckpt = f"{work}/hstate", f"{work}/hckpt"
    deliver(parts[:2], src)
    log_stream.start_stats(spark, src, state, ckpt, max_files_per_trigger=1)
    log_stream.start_hourly(spark, src, hstate, hckpt, max_files_per_trigger=1)
    log_stream.compact_hourly(spark, hstate)
    drop_last_commit(ckpt)
    log_stream.compact_stats(spark, state)
    deliver(parts[2:], src)
    shutil.copy(parts[0], f"{src}/again-0.parquet")
    log_stream.start_stats(spark, src, state, ckpt, max_files_per_trigger=1)
    log_stream.start_hourly(spark, src, hstate, hckpt, max_files_per_trigger=1)
    log = read_table(spark, root, "access_log")
    assert spark_rows(log_stream.published_stats(spark, state)) == spark_rows(logs.payload_stats(logs.valid_requests(log)))
    kept = log.where(F.coalesce(lateness_hours("request_ts", "source_file") <= 6, F.lit(True)))
    want = logs.payload_stats_hourly(logs.valid_requests(kept)).select(
        "base_url", F.col("hour").alias("window_start"), "requests", "total_bytes")
    assert spark_rows(log_stream.published_hourly(spark, hstate)) == spark_rows(want)
    late = log.dropDuplicates(["log_id"]).where(lateness_hours("request_ts", "source_file") > 6)
    assert sorted(r.log_id for r in log_stream.late_rows(spark, hstate).collect()) == sorted(r.log_id for r in late.collect())


def test_case_stream_equals_batch_in_any_order(spark, root, work):
    con = duckdb.connect()
    batches = [r[0] for r in con.execute(f"SELECT DISTINCT batch_id FROM read_parquet('{root}/case_files.parquet') ORDER BY 1").fetchall()]
    staged = f"{work}/staged"
    os.makedirs(staged)
    for b in batches:
        con.execute(f"COPY (SELECT * FROM read_parquet('{root}/case_files.parquet') WHERE batch_id = {b}) "
                    f"TO '{staged}/batch-{b:05d}.parquet' (FORMAT PARQUET)")
    files = sorted(glob.glob(f"{staged}/*.parquet"), reverse=True)
    phrases = entities.clean_dictionary(read_table(spark, root, "entity_dictionary"))
    src, state, ckpt = f"{work}/src", f"{work}/state", f"{work}/ckpt"
    half = len(files) // 2
    deliver(files[:half], src)
    case_stream.start(spark, src, state, ckpt, phrases, max_files_per_trigger=1)
    case_stream.compact_versions(spark, state)
    deliver(files[half:], src)
    case_stream.start(spark, src, state, ckpt, phrases, max_files_per_trigger=1)
    want = store.build_store(read_table(spark, root, "case_files"), phrases)
    assert spark_rows(case_stream.published(spark, state)) == spark_rows(want)
    reported = {r.file_id for r in case_stream.reports(spark, state).collect()}
    assert reported == {r.file_id for r in store.loads(read_table(spark, root, "case_files")).collect()}


def test_case_reports_survive_a_replayed_batch(spark, sf001, work):
    phrases = entities.clean_dictionary(read_table(spark, sf001, "entity_dictionary"))
    table = read_table(spark, sf001, "case_files")
    src, state, ckpt = f"{work}/replay-src", f"{work}/replay-state", f"{work}/replay-ckpt"
    table.coalesce(1).write.parquet(src)
    case_stream.start(spark, src, state, ckpt, phrases)
    # Without its commit, the stream runs the batch again, as after a crash.
    for name in glob.glob(f"{ckpt}/commits/*") + glob.glob(f"{ckpt}/commits/.*.crc"):
        os.remove(name)
    case_stream.start(spark, src, state, ckpt, phrases)
    assert len(glob.glob(f"{state}/reports/batch=0/attempt=*")) == 2
    assert spark_rows(case_stream.reports(spark, state)) == spark_rows(store.ingest_report(store.loads(table)))


def test_stream_jobs_read_tables_stored_as_folders(spark, sf001, work):
    from tessera.plans import corpus, streams
    from tessera.plans import logs as log_jobs

    for name, key in (("corpus_files", "path"), ("access_log", "log_id")):
        split_table(sf001, name, key, 3, f"{work}/{name}.parquet")
    assert spark_rows(streams.ngram_index_stream(spark, work)) == spark_rows(corpus.ngram_index(spark, sf001))
    assert spark_rows(streams.payload_stats_stream(spark, work)) == spark_rows(log_jobs.payload_stats(spark, sf001))


def test_malformed_lines_are_set_aside(spark, sf001, work):
    log_stream.start_stats(spark, f"{sf001}/access_log.parquet", f"{work}/state", f"{work}/ckpt")
    aside = spark.read.parquet(f"{work}/state/malformed")
    assert aside.count() == logs.malformed_lines(logs.dedup_log(read_table(spark, sf001, "access_log"))).count() > 0
