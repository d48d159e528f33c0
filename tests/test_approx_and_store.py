"""Approximate jobs against exact answers and their stated bounds; the
remaining case jobs against plain Python; the incremental case store."""

import math
import os
import re
import tempfile
from collections import Counter

import pytest

from tessera.operators import entities, search, store
from tessera.operators.case_store import CaseStore
from tessera.plans import cases, corpus, logs
from tessera.sources.tables import read_table
from tests import brute
from tests.compare import duck_rows, norm, reference_sql, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def exact_counts(root, n):
    rows = duck_rows(reference_sql("corpus_lines"), root)
    c = Counter()
    for path, source, line_no, line in rows:
        w = re.findall(r"[^ \t\n\x0b\f\r]+", line)
        for i in range(len(w) - n + 1):
            c[" ".join(w[i:i + n])] += 1
    return c


def test_heavy_hitters_bounds(spark, root):
    exact = exact_counts(root, 2)
    total = sum(exact.values())
    got = {r.ngram: r.est_occurrences for r in corpus.ngram_heavy_hitters_approx(spark, root).collect()}
    assert {g for g, c in exact.items() if c >= 0.001 * total} <= set(got)
    assert all(exact[g] >= 0.0009 * total for g in got)
    assert all(abs(est - exact[g]) <= 0.0001 * total for g, est in got.items())


def test_distinct_ngrams_within_two_percent(spark, root):
    got = {r.n: r.distinct_est for r in corpus.distinct_ngrams_approx(spark, root).collect()}
    for n in (1, 2, 3):
        exact = len(exact_counts(root, n))
        assert abs(got[n] - exact) <= 0.02 * exact


def test_frequent_phrases_exact(spark, root):
    want = []
    for n in range(1, 50):
        c = exact_counts(root, n)
        level = [(n, g, k) for g, k in c.items() if k >= 20]
        if not level:
            break
        want += level
    assert spark_rows(corpus.frequent_phrases(spark, root)) == sorted(want, key=repr)


def _valid_sizes(root):
    rows = duck_rows(reference_sql("payload_sorted_sizes"), root)
    return {url: list(sizes) for url, sizes in rows}


def test_distinct_endpoints_within_two_percent(spark, root):
    exact = {}
    seen = set()
    for log_id, source_file, line, ts in duck_rows("SELECT * FROM access_log", root):
        if log_id in seen or line == "":
            continue
        seen.add(log_id)
        fields = re.sub(r",+\Z", "", line).split(",")
        if len(fields) >= 2 and line.rstrip(","):
            exact.setdefault(fields[0], set()).add(fields[1])
    got = {r.base_url: r.endpoints_est for r in logs.distinct_endpoints_approx(spark, root).collect()}
    assert set(got) == set(exact)
    for url, eps in exact.items():
        assert abs(got[url] - len(eps)) <= max(1, math.ceil(0.02 * len(eps)))


def test_remaining_case_jobs(spark, root):
    ld = [x for x in brute.loads(root) if x["parsed"]]
    assert spark_rows(cases.case_metadata(spark, root)) == sorted(
        ((x["file_id"], x["filename"], x["parsed"]["title"], x["parsed"]["austlii"]) for x in ld), key=repr)
    assert spark_rows(cases.case_body_text(spark, root)) == sorted(
        ((x["file_id"], "".join(x["parsed"]["sentence"])) for x in ld), key=repr)
    assert spark_rows(cases.case_sentences(spark, root)) == sorted(
        ((x["file_id"], i, s) for x in ld for i, s in enumerate(x["parsed"]["sentence"])), key=repr)
    assert spark_rows(cases.case_catchphrases(spark, root)) == sorted(
        ((x["file_id"], i, s) for x in ld for i, s in enumerate(x["parsed"]["catchphrase"])), key=repr)
    ref = brute.store(root)
    def quoted(a):
        return "[" + ",".join(f"'{x}'" for x in a) + "]"

    assert spark_rows(cases.cases_legacy_lists(spark, root)) == sorted(
        ((r["filename"], r["title"], r["austlii"], quoted(r["catchphrase"]), quoted(r["sentence"]), quoted(r["person"]),
          quoted(r["location"]), quoted(r["organization"])) for r in ref.values()), key=repr)
    c = Counter()
    srcs = {}
    for r in ref.values():
        for s in r["sentence"]:
            w = re.findall(r"[^ \t\n\x0b\f\r]+", s)
            for i in range(len(w) - 1):
                g = w[i] + " " + w[i + 1]
                c[g] += 1
                srcs.setdefault(g, set()).add(r["filename"])
    assert spark_rows(cases.case_sentence_ngrams(spark, root)) == sorted(
        ((g, k, tuple(sorted(srcs[g]))) for g, k in c.items() if k >= 3), key=repr)


def test_change_log_and_agreement(spark, root):
    dic = brute.phrases(root)
    maxlen = max(len(p.split(" ")) for p in dic)
    fields = ["title", "austlii", "catchphrase", "sentence", "person", "location", "organization"]
    prev, want = {}, []
    for x in brute.loads(root):
        if not x["parsed"]:
            continue
        p = x["parsed"]
        v = dict(title=p["title"], austlii=p["austlii"], catchphrase=p["catchphrase"], sentence=p["sentence"],
                 **brute.entity_lists(p["sentence"], dic, maxlen))
        if x["filename"] in prev:
            old_id, old = prev[x["filename"]]
            want.append((x["file_id"], x["filename"], old_id, [f for f in fields if v[f] != old[f]]))
        prev[x["filename"]] = (x["file_id"], v)
    assert spark_rows(cases.case_change_log(spark, root)) == sorted((tuple(norm(y) for y in w) for w in want), key=repr)
    ok = {x["file_id"]: x for x in brute.loads(root) if x["parsed"]}
    ref = brute.response_lists(root)
    tot = {t: [0, 0, 0] for t in brute.TYPES}
    for fid, a in ref.items():
        if fid not in ok:
            continue
        b = brute.entity_lists(ok[fid]["parsed"]["sentence"], dic, maxlen)
        for t in brute.TYPES:
            A, B = set(a[t]), set(b[t])
            tot[t][0] += len(A & B)
            tot[t][1] += len(B - A)
            tot[t][2] += len(A - B)
    got = {r.entity_type: (r.tp, r.fp, r.fn) for r in cases.tagger_agreement(spark, root).collect()}
    assert got == {t: tuple(v) for t, v in tot.items()}


def test_learned_tagger_quality(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    q = cases.tagger_model_quality(spark, root).first()
    if q.entity_tokens >= 1000:
        assert q.accuracy >= 0.97 and q.entity_recall >= 0.90
    pred = cases.train_entity_tagger(spark, root)
    assert pred.where("file_id % 10 != 0").count() == 0
    assert pred.count() == q.tokens


def test_case_store_batches_are_idempotent_and_resume(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    files = read_table(spark, root, "case_files")
    phrases = entities.clean_dictionary(read_table(spark, root, "entity_dictionary"))
    folder = tempfile.mkdtemp(prefix="tessera-store-test-")
    cs = CaseStore(spark, f"{folder}/store", phrases)
    batches = sorted(r.batch_id for r in files.select("batch_id").distinct().collect())
    first = batches[: len(batches) // 2]
    cs.apply_pending(files.where(files.batch_id.isin(first)))
    cs.apply_pending(files)
    want = store.build_store(files, phrases)
    assert spark_rows(cs.current()) == spark_rows(want)
    assert spark_rows(cs.postings()) == spark_rows(search.postings(want))
    before = spark_rows(cs.current())
    cs.apply_pending(files)
    assert spark_rows(cs.current()) == before
    assert spark_rows(cs.reports()) == spark_rows(
        store.ingest_report(store.loads(files)))


def test_case_store_recovers_from_unpublished_batch(spark, data_dir):
    import glob

    root = os.path.join(data_dir, "sf0.01")
    files = read_table(spark, root, "case_files")
    phrases = entities.clean_dictionary(read_table(spark, root, "entity_dictionary"))
    folder = tempfile.mkdtemp(prefix="tessera-store-crash-")
    cs = CaseStore(spark, f"{folder}/store", phrases)
    cs.apply_pending(files)
    # Undo the last marker, as if the run had stopped just before it.
    os.remove(max(glob.glob(f"{folder}/store/applied/*.parquet"), key=os.path.getmtime))
    assert cs.applied().count() == files.select("batch_id").distinct().count() - 1
    cs.apply_pending(files)
    assert spark_rows(cs.current()) == spark_rows(store.build_store(files, phrases))
    assert spark_rows(cs.reports()) == spark_rows(store.ingest_report(store.loads(files)))


def test_case_store_keeps_later_loads_when_batches_arrive_out_of_order(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    files = read_table(spark, root, "case_files").drop("batch_id", "loaded_at")
    phrases = entities.clean_dictionary(read_table(spark, root, "entity_dictionary"))
    # Every case comes again a day later, with another title.
    first = files.selectExpr("*", "1L as batch_id", "timestamp'2024-01-01' as loaded_at")
    again = files.selectExpr("* except (file_id, xml)", "file_id + 1000000 as file_id", "replace(xml, '<name>', '<name>Re ') as xml",
                             "2L as batch_id", "timestamp'2024-01-02' as loaded_at")
    both = first.unionByName(again)
    cs = CaseStore(spark, f"{tempfile.mkdtemp(prefix='tessera-store-order-')}/store", phrases)
    cs.apply_batch(2, again)
    cs.apply_batch(1, first)
    want = store.build_store(both, phrases)
    assert want.where("title like 'Re %'").count() > 0
    assert spark_rows(cs.current()) == spark_rows(want)
    assert spark_rows(cs.postings()) == spark_rows(search.postings(want))
