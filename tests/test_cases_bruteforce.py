"""Case, entity and search jobs against plain-Python versions."""

import os

import pytest

from tessera.plans import cases
from tests import brute
from tests.compare import norm, spark_rows

FOLDERS = ["sf0.01", "odd"]


def rows(df):
    return spark_rows(df)


def srt(items):
    return sorted((tuple(norm(x) for x in r) for r in items), key=repr)


@pytest.fixture(scope="module", params=FOLDERS)
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def ref_store(root):
    return brute.store(root)


def test_scan_and_parse(spark, root):
    want_scan = srt((r["file_id"], r["batch_id"], r["path"].rsplit("/", 1)[-1], brute.selected(r["path"]))
                    for r in brute.table(root, "case_files"))
    assert rows(cases.scan_xml_files(spark, root)) == want_scan
    want = []
    for ld in brute.loads(root):
        p = ld["parsed"]
        if p is None:
            want.append((ld["file_id"], ld["batch_id"], ld["filename"], "rejected", None, None, None, None))
        else:
            want.append((ld["file_id"], ld["batch_id"], ld["filename"], "ok", p["title"], p["austlii"],
                         p["catchphrase"], p["sentence"]))
    assert rows(cases.parse_xml_cases(spark, root)) == srt(want)
    by_line = [(ld["file_id"], ld["parsed"]["by_line"]) for ld in brute.loads(root) if ld["parsed"]]
    assert rows(cases.case_catchphrases_by_line(spark, root)) == srt(by_line)


def test_dictionary_and_tagging(spark, root):
    dic = brute.phrases(root)
    assert rows(cases.entity_dictionary_clean(spark, root)) == srt((p, lab, n) for p, (lab, n) in dic.items())
    maxlen = max(len(p.split(" ")) for p in dic)
    want = []
    for ld in brute.loads(root):
        if ld["parsed"]:
            for sp, s in enumerate(ld["parsed"]["sentence"]):
                for tp, (tok, lab) in enumerate(brute.tag_sentence(s, dic, maxlen)):
                    want.append((ld["file_id"], sp, tp, tok, lab))
    assert rows(cases.tag_entities(spark, root)) == srt(want)


def test_index_cases(spark, root, ref_store):
    want = [(r["filename"], r["title"], r["austlii"], r["catchphrase"], r["sentence"], r["person"], r["location"],
             r["organization"]) for r in ref_store.values()]
    assert rows(cases.index_cases(spark, root)) == srt(want)


def test_ingest_and_upsert(spark, root):
    seen_ok, report, cur, counts = {}, [], {}, {}
    for ld in brute.loads(root):
        fn, ok = ld["filename"], ld["parsed"] is not None
        status = "rejected" if not ok else ("updated" if seen_ok.get(fn) else "created")
        report.append((ld["file_id"], ld["batch_id"], fn, status))
        c = counts.setdefault(fn, [0, 0])
        c[0 if ok else 1] += 1
        if ok:
            seen_ok[fn] = True
            cur[fn] = ld
    assert rows(cases.ingest_report(spark, root)) == srt(report)
    want = [(fn, ld["file_id"], ld["batch_id"], ld["loaded_at"], counts[fn][0], counts[fn][1]) for fn, ld in cur.items()]
    assert rows(cases.upsert_cases(spark, root)) == srt(want)


def test_postings_and_search(spark, root, ref_store):
    post = brute.postings(ref_store)
    want = [(f, t, fn, len(ps), ps) for (f, t, fn), ps in post.items()]
    assert rows(cases.build_postings(spark, root)) == srt(want)
    got = brute.search(root, ref_store, post)
    assert rows(cases.search_terms(spark, root)) == srt(got["terms"])
    assert rows(cases.search_entities(spark, root)) == srt(got["entities"])
    assert rows(cases.search_phrase(spark, root)) == srt(got["phrase"])
    assert rows(cases.search_ranked(spark, root)) == srt(got["ranked"])


def test_tagger_responses(spark, root):
    resp = brute.responses(root)
    flat = [(r["response_id"], r["file_id"], i, t.get("originalText"), t.get("ner"))
            for r in resp if r["valid"] for i, t in enumerate(r["tokens"])]
    assert rows(cases.flatten_annotations(spark, root)) == srt(flat)
    lists = brute.response_lists(root)
    assert rows(cases.case_entities(spark, root)) == srt(
        (f, v["person"], v["organization"], v["location"]) for f, v in lists.items())
    all_lists = brute.response_lists(root, distinct=False)
    assert rows(cases.case_entities_all(spark, root)) == srt(
        (f, v["person"], v["organization"], v["location"]) for f, v in all_lists.items())
    mentions = []
    for fid, r in brute.usable(root).items():
        for i, t in enumerate(r["tokens"]):
            ty = brute.etype(t.get("ner"))
            if ty and t.get("originalText") is not None:
                mentions.append((fid, i, t["originalText"], ty))
    assert rows(cases.entity_mentions(spark, root)) == srt(mentions)
    val = []
    for r in resp:
        later = any(o["file_id"] == r["file_id"] and (o["tagged_at"], o["response_id"]) > (r["tagged_at"], r["response_id"])
                    for o in resp)
        if not r["valid"]:
            val.append((r["response_id"], r["file_id"], None, "unparseable", later))
            continue
        n = len(r["tokens"])
        status = "no_tokens" if n == 0 else ("missing_text" if any(t.get("originalText") is None for t in r["tokens"]) else "ok")
        val.append((r["response_id"], r["file_id"], n, status, later))
    assert rows(cases.tagger_response_validation(spark, root)) == srt(val)


def test_store_analytics(spark, root, ref_store):
    import json

    docs = rows(cases.cases_to_json(spark, root))
    assert sorted(d[0] for d in docs) == sorted(ref_store)
    for fn, doc in docs:
        assert json.loads(doc) == ref_store[fn]
    counts = {}
    for r in ref_store.values():
        for ty in brute.TYPES:
            for e in set(r[ty]):
                counts[(ty, e)] = counts.get((ty, e), 0) + 1
    assert rows(cases.entity_counts(spark, root)) == srt((ty, e, n) for (ty, e), n in counts.items())
    pairs = {}
    for r in ref_store.values():
        for p in set(r["person"]):
            for o in set(r["organization"]):
                pairs[(p, o)] = pairs.get((p, o), 0) + 1
    assert rows(cases.entity_cooccurrence(spark, root)) == srt((p, o, n) for (p, o), n in pairs.items() if n >= 2)
    import re as _re
    cp = {}
    for r in ref_store.values():
        for c in {(_re.sub(r"[ \t\n\x0b\f\r]+", " ", c.lower())).strip(" ") for c in r["catchphrase"]} - {""}:
            cp[c] = cp.get(c, 0) + 1
    assert rows(cases.catchphrase_counts(spark, root)) == srt(cp.items())
