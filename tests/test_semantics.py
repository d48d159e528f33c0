"""Exact semantics on small rows built here, including odd ones."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.logs import arrival_hour, lateness_hours, size_to_bytes
from tessera.functions.text import split_lines, tokenize_legacy, tokenize_whitespace, word_ngrams
from tessera.operators import cases, entities, logs, search, store
from tessera.operators.ngrams import frequent_phrases


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


@pytest.mark.parametrize("line,default,legacy", [
    (" a b ", ["a", "b"], ["", "a", "b"]),
    ("", [], [""]),
    (" ", [], []),
    ("a\tb", ["a", "b"], ["a", "b"]),
    ("a\x0bb\x0cc  d", ["a", "b", "c", "d"], ["a", "b", "c", "d"]),
    ("naïve café", ["naïve café"], ["naïve café"]),
])
def test_tokenisers(spark, line, default, legacy):
    assert one(spark, tokenize_whitespace("v"), line) == default
    assert one(spark, tokenize_legacy("v"), line) == legacy


@pytest.mark.parametrize("content,lines", [
    ("a\r\nb\rc\nd", ["a", "b", "c", "d"]),
    ("a\n", ["a"]),
    ("a\n\n", ["a", ""]),
    ("\n", [""]),
    ("", []),
    ("a\r\n\r\n b", ["a", "", " b"]),
])
def test_split_lines(spark, content, lines):
    assert one(spark, split_lines("v"), content) == lines


def test_ngrams_guard_short_lines(spark):
    assert one(spark, word_ngrams(tokenize_whitespace("v"), 3), "a b") == []
    assert one(spark, word_ngrams(tokenize_whitespace("v"), 3), "a b c d") == ["a b c", "b c d"]
    with pytest.raises(ValueError):
        word_ngrams(F.col("v"), 0)


@pytest.mark.parametrize("size,expected", [
    ("007B", 7), ("2047MB", 2146435072), ("9XB", 0), ("2GB", 2147483648), ("4GB", 4294967296),
    ("1TB", 1099511627776), ("1PB", 1125899906842624), ("8192PB", None), ("8191PB", 8191 * 2**50),
    ("3000000000B", 3000000000), ("3kb", None), ("1.5MB", None), ("12", None), (" 3B", None),
    ("3B ", None), ("+3B", None), ("KB", None), ("00000000000000000000000000000009B", 9),
    ("99999999999999999999999XB", 0), ("9223372036854775807B", 2**63 - 1), ("9223372036854775808B", None),
])
def test_size_to_bytes(spark, size, expected):
    assert one(spark, size_to_bytes("v"), size) == expected


def _stats(spark, sizes):
    rows = [(i, "f", f"h,/e,GET,{s}", None) for i, s in enumerate(sizes)]
    log = spark.createDataFrame(rows, "log_id bigint, source_file string, line string, request_ts timestamp")
    return logs.payload_stats(logs.parsed_requests(log)).first()


@pytest.mark.parametrize("sizes,expected", [
    (["231KB", "21KB"], (21504, 236544, 129024, 11560550400)),
    (["3B", "238B"], (3, 238, 120, 13806)),
    (["431MB", "29MB", "32MB"], (30408704, 451936256, 171966464, 39193191483703296)),
    (["0B", "0B", "2B"], (0, 2, 0, 1)),
    (["1B", "2B", "4B"], (1, 4, 2, 1)),
    (["7B"], (7, 7, 7, 0)),
    (["0B", "1PB"], (0, 1125899906842624, 562949953421312, 316912650057057350374175801344)),
    (["8191PB", "0B", "8191PB"], None),
])
def test_truncated_variance(spark, sizes, expected):
    r = _stats(spark, sizes)
    xs = [int(x) for x in [_py_bytes(s) for s in sizes]]
    n, s = len(xs), sum(xs)
    m = s // n
    want = (min(xs), max(xs), m, sum((x - m) ** 2 for x in xs) // n)
    assert (r.min_bytes, r.max_bytes, r.mean_bytes, int(r.variance)) == want
    if expected:
        assert want == expected


def _py_bytes(s):
    units = {"B": 0, "KB": 1, "MB": 2, "GB": 3, "TB": 4, "PB": 5}
    unit = s.lstrip("0123456789")
    return int(s[: len(s) - len(unit)]) * 1024 ** units[unit]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**62), min_size=1, max_size=12))
def test_variance_matches_python_integers(spark, xs):
    r = _stats(spark, [f"{x}B" for x in xs])
    n, m = len(xs), sum(xs) // len(xs)
    assert (r.mean_bytes, int(r.variance)) == (m, sum((x - m) ** 2 for x in xs) // n)


@pytest.mark.parametrize("line,url,size", [
    ("h,/e,GET,3B,,", "h", "3B"), ("h,/a,b,GET,1KB", "h", "1KB"), ("5KB", "5KB", "5KB"), (" ", " ", " "),
    (",,,", None, None), (",a", "", "a"),
])
def test_field_splitting(spark, line, url, size):
    log = spark.createDataFrame([(1, "f", line, None)], "log_id bigint, source_file string, line string, request_ts timestamp")
    r = logs.parse_access_log(log).first()
    assert (r.base_url, r.size_text) == (url, size)


def test_malformed_and_empty(spark):
    rows = [(1, "f", "", None), (2, "f", ",,", None), (3, "f", "h,/x,GET,3kb", None), (4, "f", "h,/x,GET,3KB", None),
            (4, "f", "h,/x,GET,3KB", None)]
    log = spark.createDataFrame(rows, "log_id bigint, source_file string, line string, request_ts timestamp")
    assert sorted((r.log_id, r.reason) for r in logs.malformed_lines(log).collect()) == [(2, "no_fields"), (3, "bad_size")]
    assert [(r.requests, int(r.total_bytes)) for r in logs.payload_totals(logs.parsed_requests(log)).collect()] == [(1, 3072)]


def test_strict_mode_aborts(spark, tmp_path):
    from tessera.plans import logs as plans

    rows = [(1, "edge-01/2019-06-01/access-00.log", "h,/x,GET,3kb", None)]
    spark.createDataFrame(rows, "log_id bigint, source_file string, line string, request_ts timestamp") \
        .write.parquet(str(tmp_path / "access_log.parquet"))
    with pytest.raises(Exception, match="malformed"):
        plans.payload_stats_strict(spark, str(tmp_path)).collect()


def test_lateness(spark):
    df = spark.createDataFrame(
        [("edge-01/2019-06-02/access-03.log", dt.datetime(2019, 6, 2, 0, 59)), ("odd-name.log", dt.datetime(2019, 6, 2))],
        "f string, ts timestamp")
    got = df.select(arrival_hour("f").alias("a"), lateness_hours("ts", "f").alias("l")).collect()
    assert got[0].a == dt.datetime(2019, 6, 2, 3) and got[0].l == 3
    assert got[1].a is None and got[1].l is None


K1 = """<?xml version="1.0"?>
<case>
<name>Vale &amp; Sons v "Orbit"</name>
<AustLII>http://cases.example/1</AustLII>
<catchphrases>
<catchphrase>late delivery</catchphrase>
<catchphrase>carrier's duty</catchphrase>
</catchphrases>
<sentences>
<sentence id="s0">
Mira Vale sued Orbit in Northport.</sentence>
<sentence id="s1">Vale won.</sentence>
</sentences>
</case>
"""


def test_worked_case(spark):
    # Made-up case file, dictionary and searches.
    files = spark.createDataFrame(
        [(1, 1, "k1.xml", K1, dt.datetime(2019, 7, 1)), (2, 1, "bad.xml", "<case><name>A & B</name></case>", dt.datetime(2019, 7, 1)),
         (3, 1, "empty.xml", "<case></case>", dt.datetime(2019, 7, 1)), (4, 1, "k1.txt", K1, dt.datetime(2019, 7, 1)),
         (5, 2, "k1.xml", K1, dt.datetime(2019, 7, 2)), (6, 2, "junk.xml", "<case/>\nPAGE 2", dt.datetime(2019, 7, 2))],
        "file_id bigint, batch_id bigint, path string, xml string, loaded_at timestamp")
    dic = spark.createDataFrame(
        [(1, "mira vale", "PERSON"), (2, "Vale", " person "), (3, "orbit", "ORGANIZATION"), (4, "northport", "LOCATION"),
         (5, "  ", "PERSON"), (6, "thing", "MISC"), (7, "ORBIT", "LOCATION")],
        "entry_id bigint, phrase string, label string")
    phrases = entities.clean_dictionary(dic)
    assert sorted((r.phrase, r.label, r.entries) for r in phrases.collect()) == [
        ("mira vale", "PERSON", 1), ("northport", "LOCATION", 1), ("orbit", "ORGANIZATION", 2), ("vale", "PERSON", 1)]
    parsed = {r.file_id: r for r in cases.parse_cases(cases.select_case_files(files).where("selected")).collect()}
    assert parsed[2].status == "rejected" and parsed[6].status == "rejected" and 4 not in parsed
    k1 = parsed[1]
    assert k1.title == 'Vale & Sons v "Orbit"'
    assert k1.catchphrase == ["late delivery", "carrier's duty"]
    assert k1.sentence == ["Mira Vale sued Orbit in Northport.", "Vale won."]
    assert "".join(k1.sentence) == "Mira Vale sued Orbit in Northport.Vale won."
    assert (parsed[3].catchphrase, parsed[3].sentence, parsed[3].title) == ([], [], "")
    st_rows = {r.filename: r for r in store.build_store(files, phrases).collect()}
    assert set(st_rows) == {"k1.xml", "empty.xml"}
    assert (st_rows["k1.xml"].person, st_rows["k1.xml"].organization, st_rows["k1.xml"].location) == (
        ["Mira", "Vale"], ["Orbit"], ["Northport"])
    report = {r.file_id: r.status for r in store.ingest_report(store.loads(files)).collect()}
    assert report == {1: "created", 2: "rejected", 3: "created", 5: "updated", 6: "rejected"}
    changes = store.change_log(files, phrases).collect()
    assert [(r.file_id, r.replaced_file_id, r.changed_fields) for r in changes] == [(5, 1, [])]
    post = search.postings(spark.createDataFrame(list(st_rows.values())))
    reqs = spark.createDataFrame(
        [(1, "phrase", "Sued  ORBIT", None, None), (2, "phrase", "orbit sued", None, None),
         (3, "phrase", "northport vale", "sentence", None), (4, "entity", "vale", "person", None),
         (5, "entity", "vale", "location", None), (6, "all", "mira northport", None, None), (7, "any", "", None, None),
         (8, "ranked", "vale", None, 5), (9, "any", "vale", "nosuchfield", None)],
        "request_id bigint, kind string, query string, field string, top_k int")
    got = sorted((r.request_id, r.filename) for r in search.answer_requests(post, spark.createDataFrame(list(st_rows.values())), reqs).collect())
    assert got == [(1, "k1.xml"), (4, "k1.xml"), (6, "k1.xml"), (8, "k1.xml")]


def test_tagger_response_pairs_text_and_label(spark):
    # A made-up tagger response; entitymentions must be ignored.
    resp = ('{"sentences": [{"entitymentions": [{"text": "Vale", "ner": "PERSON"}],'
            ' "tokens": [{"originalText": "Vale", "ner": "PERSON"}, {"originalText": "won", "ner": "O"}]}]}')
    df = spark.createDataFrame([(1, 10, resp, dt.datetime(2019, 7, 1)), (2, 10, '{"sentences": [', dt.datetime(2019, 7, 2))],
                               "response_id bigint, file_id bigint, response string, tagged_at timestamp")
    parsed = entities.parse_responses(df)
    assert [(r.pos, r.token, r.label) for r in entities.flatten_annotations(parsed).collect()] == [(0, "Vale", "PERSON"), (1, "won", "O")]
    usable = entities.usable_responses(parsed).first()
    assert usable.response_id == 1


def test_frequent_phrases_law(spark):
    lines = spark.createDataFrame([("p", i, "a b c a b c x") for i in range(3)], "path string, line_no bigint, line string")
    got = {(r.n, r.ngram): r.occurrences for r in frequent_phrases(lines, 6).collect()}
    assert got == {(1, "a"): 6, (1, "b"): 6, (1, "c"): 6, (2, "a b"): 6, (2, "b c"): 6, (3, "a b c"): 6}


def test_model_hook_labels_per_batch(spark):
    sentences = spark.createDataFrame([(1, 0, "Mira Vale sued Orbit."), (1, 1, "")], "file_id bigint, sentence_pos int, sentence string")

    def capitalised(batch):
        return [["PERSON" if t[:1].isupper() else "O" for t in toks] for toks in batch]

    got = [(r.sentence_pos, r.token_pos, r.token, r.label) for r in entities.tag_with_model(sentences, capitalised).orderBy("token_pos").collect()]
    assert got == [(0, 0, "Mira", "PERSON"), (0, 1, "Vale", "PERSON"), (0, 2, "sued", "O"), (0, 3, "Orbit", "PERSON")]


def test_payload_stats_of_the_largest_sizes(spark):
    top = 2**63 - 1
    groups = {"same": [top] * 7, "ends": [0, top], "uneven": [0, top, top], "near": [top - i for i in range(50)]}
    rows = [(url, x) for url, sizes in groups.items() for x in sizes] + [("malformed", None)]
    got = {r[0]: (r[3], int(r[4])) for r in logs.payload_stats(spark.createDataFrame(rows, "base_url string, bytes long")).collect()}
    means = {url: sum(sizes) // len(sizes) for url, sizes in groups.items()}
    assert got == {url: (m, sum((x - m) ** 2 for x in groups[url]) // len(groups[url])) for url, m in means.items()}


def test_outliers_are_exact_near_the_largest_sizes(spark):
    """Made-up sizes on both sides of three deviations, where nine variances exceed 38 digits."""
    from tessera.operators.logs import payload_outliers

    top = 2**63 - 1
    sizes = {"big": [0] * 5 + [top] * 5, "far": [0] * 30 + [top], "edge": [0] * 9 + [10], "over": [0] * 10 + [11], "same": [7] * 4, "low": [top] * 40 + [3]}
    rows = [(100 * i + j, url, None, b) for i, (url, group) in enumerate(sizes.items()) for j, b in enumerate(group)]
    got = payload_outliers(spark.createDataFrame(rows, "log_id long, base_url string, request_ts timestamp, bytes long"))
    want = set()
    for log_id, url, _, b in rows:
        mean = sum(sizes[url]) // len(sizes[url])
        variance = sum((x - mean) ** 2 for x in sizes[url]) // len(sizes[url])
        if (b - mean) ** 2 > 9 * variance:
            want.add((log_id, mean, variance))
    assert {(r.log_id, r.mean_bytes, int(r.variance)) for r in got.collect()} == want
    assert len(want) >= 3
