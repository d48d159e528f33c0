"""Snippets, related cases and updates of the stored index against plain Python."""

import math
import os
import tempfile
from collections import Counter
from datetime import datetime

import pytest

from tessera.operators import search, snippets
from tessera.operators.case_store import CaseStore
from tessera.operators.related import related_cases
from tessera.plans import cases
from tests import brute
from tests.compare import norm, spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def expected_snippets(answers, rows, requests):
    out, by_id = [], {r["request_id"]: r for r in requests}
    for request_id, name in answers:
        query = brute.query_terms(by_id[request_id]["query"])
        best = None
        for i, s in enumerate(rows[name]["sentence"]):
            words = [w.lower() for w in brute.WORD.findall(s)]
            matched = len(set(words) & set(query))
            whole = by_id[request_id]["kind"] == "phrase" and any(words[j : j + len(query)] == query for j in range(len(words)))
            if matched and (best is None or (whole, matched) > best[:2]):
                best = (whole, matched, i, s)
        if best:
            marked = brute.WORD.sub(lambda m: f"<em>{m[0]}</em>" if m[0].lower() in query else m[0], best[3])
            out.append((request_id, name, best[2], best[1], marked))
    return sorted(out, key=repr)


def test_snippets(spark, root):
    answers = [(r.request_id, r.filename) for r in cases.answer_search_requests(spark, root).collect()]
    want = expected_snippets(answers, brute.store(root), brute.table(root, "search_requests"))
    assert want and spark_rows(cases.search_snippets(spark, root)) == want


def test_snippets_of_made_up_cases(spark):
    """Made-up sentences: the phrase beats more terms only for phrase requests; marks at both ends; repeated words."""
    said = ["Vale and Crown, the Crown's vale.", "  (the CROWN) of the crown", "", "The vale: the crown", "none"]
    store = spark.createDataFrame([("a", said), ("b", ["nothing"]), ("c", [])], "filename string, sentence array<string>")
    asked = [(1, "phrase", "the crown"), (2, "any", "VALE crown the"), (3, "ranked", "of"), (4, "phrase", "the the"), (5, "any", " ")]
    requests = spark.createDataFrame([(*r, None, 5) for r in asked], "request_id long, kind string, query string, field string, top_k int")
    answers = [(i, n) for i, _, _ in asked for n in "abc"]
    got = spark_rows(snippets.snippets(spark.createDataFrame(answers, "request_id long, filename string"), store, requests))
    rows = {"a": {"sentence": said}, "b": {"sentence": ["nothing"]}, "c": {"sentence": []}}
    assert got == expected_snippets(answers, rows, [{"request_id": i, "kind": k, "query": q} for i, k, q in asked])
    assert got[0][4] == "  (<em>the</em> <em>CROWN</em>) of <em>the</em> <em>crown</em>"


def expected_related(rows, top, fewest):
    """``rows`` maps each case to its sentence terms."""
    n, tf = len(rows), {name: Counter(terms) for name, terms in rows.items()}
    df = Counter(t for c in tf.values() for t in c)
    mean = sum(map(len, rows.values())) / n
    out = []
    for name, counts in tf.items():
        keys = [t for t in counts if counts[t] >= 2 and fewest <= df[t] < n]
        keys = sorted(keys, key=lambda t: (-float(f"{counts[t] * math.log(n / df[t]):.8e}"), t.encode()))[:25]
        scores = {}
        for other, c in tf.items():
            s = sum(math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)) * c[t] * 2.2 / (c[t] + 1.2 * (0.25 + 0.75 * len(rows[other]) / mean)) for t in keys if t in c)
            if other != name and s > 0:
                scores[other] = s
        ranked = sorted(scores, key=lambda o: (-float(f"{scores[o]:.8e}"), o.encode()))[:top]
        out += [(name, i + 1, o, round(scores[o], 6)) for i, o in enumerate(ranked)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("top", [1, 10])
def test_related(spark, data_dir, top):
    """Also with few results a case, where most terms cannot bring in cases on their own."""
    root = os.path.join(data_dir, "sf0.01")
    rows = brute.store(root)
    want = expected_related({n: [t for s in r["sentence"] for t in brute.query_terms(s)] for n, r in rows.items()}, top, 5)
    assert len(want) > 50 * top
    if top == 10:
        got = cases.case_related(spark, root)
    else:
        store = cases.index_cases(spark, root).checkpoint()
        got = related_cases(search.postings(store), store.count(), top)
    got = spark_rows(got)
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in want], abs=2e-6)


def expected_updates(root):
    loads, dic = brute.loads(root), brute.phrases(root)
    longest = max(len(p.split(" ")) for p in dic)
    rows, before, out = {}, {}, []
    for batch in sorted({(x["loaded_at"], x["batch_id"]) for x in loads}):
        for x in loads:
            if (x["loaded_at"], x["batch_id"]) == batch and x["parsed"]:
                p = x["parsed"]
                rows[x["filename"]] = {"filename": x["filename"], **p, **brute.entity_lists(p["sentence"], dic, longest)}
        after = brute.postings(rows)
        for f in brute.FIELDS:
            old, new = {k for k in before if k[0] == f}, {k for k in after if k[0] == f}
            out.append((*batch, f, len(rows), len({k[1] for k in new}), len(new), sum(len(after[k]) for k in new), len(new - old), len(old - new)))
        before = after
    return sorted((tuple(norm(x) for x in r) for r in out), key=repr)


def test_index_updates(spark, data_dir):
    """Also when a store is taken up again after its first batch."""
    root, folder = os.path.join(data_dir, "sf0.01"), tempfile.mkdtemp(prefix="tessera-updates-") + "/store"
    files = cases._case_files(spark, root)
    first = files.agg({"batch_id": "min"}).first()[0]
    kept = CaseStore(spark, folder, cases._phrases(spark, root))
    kept.apply_batch(first, files.where(files.batch_id == first))
    want = expected_updates(root)
    assert len(want) == 16 and any(r[8] for r in want)
    assert spark_rows(cases.search_index_updates(spark, root, folder)) == want
    assert spark_rows(kept.term_counts()) == spark_rows(cases.term_statistics(spark, root))


def test_related_in_blocks(spark, monkeypatch):
    """Made-up cases with many copies and words that nearly all of them share: blocks
    and ties between copies change nothing."""
    monkeypatch.setattr("tessera.operators.related.TERMS_A_BLOCK", 150)
    monkeypatch.setattr("tessera.operators.related.CASES_A_PART", 20)
    texts = [f"of of the the {w} {w} {v}" for w in ("vale", "crown", "land") for v in ("court", "sea")]
    rows = {f"{i:02}.xml": texts[i * i % 7 % 6].split() for i in range(60)} | {"none.xml": ["alone"]}
    store = [(n, t, "sentence", c) for n, terms in rows.items() for t, c in Counter(terms).items()]
    got = spark_rows(related_cases(spark.createDataFrame(store, "filename string, term string, field string, tf long"), len(rows), 3))
    want = expected_related(rows, 3, 5)
    assert len(want) == 180
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in want], abs=2e-6)


def test_waiting_batches_apply_together(spark):
    """Made-up cases that come, change, return to an older text and arrive late: one step
    leaves what batch after batch leaves."""
    texts = [(1, "a", "Vale Vale"), (1, "b", "Crown"), (1, "d", "land"), (2, "a", "sea"), (2, "b", "Crown of Vale"), (2, "c", None), (2, "d", "land"), (3, "a", "Vale")]
    rows = [(i, b, f"{n}.xml", f"<case><name>{t}</name></case>" if t else "<case>", datetime(2020, 1, b)) for i, (b, n, t) in enumerate(texts)]
    rows.append((99, 3, "e.xml", "<case><name>old</name></case>", datetime(2019, 1, 1)))
    files = spark.createDataFrame(rows, "file_id long, batch_id long, path string, xml string, loaded_at timestamp")
    phrases = spark.createDataFrame([("vale", "PERSON", 1)], "phrase string, label string, entries long")
    requests = spark.createDataFrame([(1, "any", "vale", None, None), (2, "all", "crown", None, None)], "request_id long, kind string, query string, field string, top_k int")
    one, all_ = (CaseStore(spark, tempfile.mkdtemp(prefix="tessera-steps-") + "/store", phrases, requests) for _ in range(2))
    for batch in (3, 1, 2):
        one.apply_batch(batch, files.where(files.batch_id == batch))
    all_.apply_pending(files)
    assert all_.applied().select("attempt").distinct().count() == 1
    for part in ("index_updates", "term_counts", "reports", "rejected", "alerts", "postings", "field_lengths", "current"):
        assert spark_rows(getattr(all_, part)()) == spark_rows(getattr(one, part)()), part
