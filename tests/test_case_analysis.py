"""Alerts, search reports, suggestions and citation ranks of cases against plain
Python, and the stored index against one built from scratch."""

import os
import tempfile
from datetime import datetime

import pytest

from tessera.operators import case_store, citations, entities, search, store
from tessera.plans import cases
from tessera.sources import files
from tessera.sources.tables import read_table
from tests import brute
from tests.compare import norm, spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def by_key(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def versions(root):
    """Every well-formed load as a store row, in load order."""
    dic = brute.phrases(root)
    longest = max(len(p.split(" ")) for p in dic)
    fields = ("title", "austlii", "catchphrase", "sentence")
    loads = [x for x in brute.loads(root) if x["parsed"]]
    return [(x, {"filename": x["filename"], **{f: x["parsed"][f] for f in fields}, **brute.entity_lists(x["parsed"]["sentence"], dic, longest)}) for x in loads]


def expected_alerts(root):
    """Alerts from the matches of every version, each held against the one it replaced."""
    rows = {x["file_id"]: row for x, row in versions(root)}
    reqs = [{**r, "kind": "any" if r["kind"] == "ranked" else r["kind"]} for r in brute.table(root, "search_requests")]
    found = brute.search(root, rows, brute.postings(rows), reqs)
    matches = found["terms"] | found["entities"] | found["phrase"]
    last, alerts = {}, []
    for x, _ in versions(root):
        for r in reqs:
            if (r["request_id"], x["file_id"]) in matches and (r["request_id"], last.get(x["filename"])) not in matches:
                alerts.append((r["request_id"], x["file_id"], x["filename"], x["batch_id"], x["loaded_at"]))
        last[x["filename"]] = x["file_id"]
    return alerts


def test_alerts(spark, root):
    assert spark_rows(cases.case_search_alerts(spark, root)) == by_key(expected_alerts(root))


def test_search_report(spark, root):
    rows = brute.store(root)
    post = brute.postings(rows)
    reqs = brute.table(root, "search_requests")
    plain = brute.search(root, rows, post, reqs)
    matches = plain["terms"] | plain["entities"] | plain["phrase"]
    want = []
    as_of = max(x["loaded_at"] for x in brute.table(root, "case_files"))
    for r in reqs:
        fields = [r["field"]] if r["kind"] != "entity" else [f for f in search.ENTITY_FIELDS if r["field"] in (None, f)]
        scores = {}
        for f in fields if r["kind"] in ("any", "all", "phrase", "entity", "ranked") else []:
            for _, _, name, score in brute.search(root, rows, post, [{**r, "kind": "ranked", "field": f, "top_k": 10**9}])["ranked"]:
                if r["kind"] == "ranked" or (r["request_id"], name) in matches:
                    scores[name] = max(score, scores.get(name, 0))
        best = min(scores, key=lambda n: (-scores[n], n.encode()), default=None)
        want.append((r["request_id"], r["kind"], len(scores), best, scores.get(best), as_of))
    got = spark_rows(cases.case_search_report(spark, root))
    assert [r[:4] for r in got] == [r[:4] for r in by_key(want)]
    assert [r[4] for r in got] == pytest.approx([r[4] for r in by_key(want)], abs=2e-6)
    assert {r[5] for r in got} == {norm(as_of)}


def test_suggestions(spark, root):
    rows = brute.store(root)
    # Half of the cases lose their catchphrases here, and others carry the beginning of what those say.
    names = sorted(rows)
    for silent, other in zip(names[1::2], names[::2]):
        said = brute.WORD.findall(" ".join(rows[silent]["sentence"][:1]))
        rows[silent]["catchphrase"] = []
        rows[other]["catchphrase"] = [*rows[other]["catchphrase"], "of  The", "the", "...", ", ".join(said[:7]).upper()]
    known, want = {}, []
    for row in rows.values():
        for phrase in {tuple(brute.WORD.findall(c.lower())) for c in row["catchphrase"]} - {()}:
            known[phrase] = known.get(phrase, 0) + 1
    for name, row in rows.items():
        said = [brute.WORD.findall(s.lower()) for s in row["sentence"]] if not row["catchphrase"] else []
        for phrase, carried in known.items():
            n = sum(tuple(w[i : i + len(phrase)]) == phrase for w in said for i in range(len(w)))
            want += [(name, " ".join(phrase), n, carried)] if n else []
    from tessera.operators.suggestions import suggest_catchphrases

    frame = spark.createDataFrame([tuple(rows[n][f] for f in store.STORE_SCHEMA.names) for n in rows], store.STORE_SCHEMA)
    assert any(phrase.count(" ") == 6 for _, phrase, _, _ in want)
    assert spark_rows(suggest_catchphrases(frame)) == by_key(want)


def test_citation_rank_solves_its_equation(spark):
    """Made-up cases with a cycle, a repeated citation, a self-citation and two that cite none."""
    titles = {n: f"{n} v B [200{i}] FCT {i}" for i, n in enumerate("abcdef")}
    cited = {"a": "bbc", "b": "ca", "c": "c", "d": "abc", "e": "d", "f": ""}
    rows = [(n, titles[n], [f"See {titles[x]} twice: {titles[x]}." for x in cited[n]]) for n in titles]
    rows.append(("g", None, []))
    got = {r.filename: r for r in citations.citation_rank(spark.createDataFrame(rows, "filename string, title string, sentence array<string>")).collect()}
    links = {n: set(cited.get(n, "")) - {n} for n in got}
    idle = sum(got[n].score for n in got if not links[n])
    assert sum(r.score for r in got.values()) == pytest.approx(1, abs=1e-12)
    for n, r in got.items():
        citing = [a for a in links if n in links[a]]
        assert (r.cites, r.cited_by) == (len(links[n]), len(citing))
        want = 0.15 / len(got) + 0.85 * (sum(got[a].score / len(links[a]) for a in citing) + idle / len(got))
        assert r.score == pytest.approx(want, abs=1e-12)


def test_stored_index_and_alerts_of_batches(spark, data_dir):
    """Batches leave the same alerts, index and answers as one load of everything, also
    after a stop, and later batches rewrite nothing."""
    root = os.path.join(data_dir, "sf0.001")
    loads, requests = read_table(spark, root, "case_files"), read_table(spark, root, "search_requests")
    phrases = entities.clean_dictionary(read_table(spark, root, "entity_dictionary"))
    folder = tempfile.mkdtemp(prefix="tessera-index-") + "/store"
    ids = [r.batch_id for r in loads.groupBy("batch_id").agg({"loaded_at": "min"}).orderBy("min(loaded_at)", "batch_id").collect()]
    kept = case_store.CaseStore(spark, folder, phrases, requests)
    kept.apply_pending(loads.where(loads.batch_id.isin(ids[:1])))
    before = {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names}
    kept = case_store.CaseStore(spark, folder, phrases, requests)
    kept.apply_pending(loads)
    assert all(os.path.getmtime(f) == t for f, t in before.items())
    assert spark_rows(kept.alerts()) == by_key(expected_alerts(root))
    assert spark_rows(kept.search(requests)) == spark_rows(cases.answer_search_requests(spark, root))


def test_a_folder_becomes_a_searchable_store(spark):
    """Made-up cases: a good file, a broken one and an empty one, then a new version."""
    folder = tempfile.mkdtemp(prefix="tessera-drop-")
    for batch, name, text in [(1, "good", "<case><name>Vale v Crown</name></case>"), (1, "broken", "<case>"), (1, "empty", ""), (2, "good", "<case><name>Crown</name></case>")]:
        os.makedirs(f"{folder}/{batch}", exist_ok=True)
        with open(f"{folder}/{batch}/{name}.xml", "w") as fh:
            fh.write(text)
    phrases = spark.createDataFrame([("vale", "PERSON", 1)], "phrase string, label string, entries long")
    requests = spark.createDataFrame([(1, "any", "VALE", None, None), (2, "ranked", "crown", "title", 5)], "request_id long, kind string, query string, field string, top_k int")
    kept = case_store.CaseStore(spark, f"{folder}/store", phrases, requests)
    report = {r.filename: r.status for r in kept.load_folder(f"{folder}/1", 1).collect()}
    assert report == {"good.xml": "created", "broken.xml": "rejected", "empty.xml": "rejected"}
    assert [tuple(r)[:3] for r in kept.search(requests).orderBy("request_id").collect()] == [(1, "any", "good.xml"), (2, "ranked", "good.xml")]
    assert {r.filename: r.status for r in kept.load_folder(f"{folder}/2", 2).collect()} == {"good.xml": "updated"}
    assert [tuple(r)[:3] for r in kept.search(requests).collect()] == [(2, "ranked", "good.xml")]
    assert kept.postings().where("field = 'title'").count() == 1 and kept.alerts().count() == 2
    assert kept.rejected().count() == 2
    assert files.read_xml_folder(spark, f"{folder}/1", 1, datetime(2024, 1, 2)).first().loaded_at == datetime(2024, 1, 2)


def test_a_rerun_replaces_its_report(spark, tmp_path):
    """Made-up reports of two days, the second one run twice."""
    schema = "request_id long, matches long, as_of timestamp"
    for day, matches in ((1, [5, 6]), (2, [7, 8]), (2, [7])):
        report = spark.createDataFrame([(i, n, datetime(2024, 1, day)) for i, n in enumerate(matches)], schema)
        search.keep_report(report, f"{tmp_path}/history")
    kept = search.report_history(spark, f"{tmp_path}/history").collect()
    assert sorted((r.as_of.day, r.request_id, r.matches) for r in kept) == [(1, 0, 5), (1, 1, 6), (2, 0, 7)]


def test_phrases_that_begin_alike_share_their_runs(spark):
    """Made-up phrases and one made-up sentence."""
    from tessera.operators.suggestions import candidate_runs

    known = spark.createDataFrame([(f"duty of {x}", 1) for x in ("care", "trust", "candour", "loyalty")] + [("duty", 1), ("trust", 1)], "phrase string, cases long")
    texts = spark.createDataFrame([("a.xml", "a duty of care and a duty of".split())], "filename string, words array<string>")
    assert sorted(r.phrase for r in candidate_runs(texts, known).collect()) == ["duty", "duty", "duty of care"]


def test_case_files_are_parsed_in_small_groups(spark):
    """Arrow would hand a task thousands of whole files at once."""
    from tessera.operators.cases import catchphrases_by_line, parse_cases

    files = spark.createDataFrame([("<case><name>A v B</name></case>",)], "xml string")
    parsed = catchphrases_by_line(parse_cases(files))
    assert [(r.status, r.title, r.catchphrase_lines) for r in parsed.collect()] == [("ok", "A v B", [])]
    assert "ArrowEvalPython" not in parsed._jdf.queryExecution().executedPlan().toString()
