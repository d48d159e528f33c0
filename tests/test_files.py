"""Folder readers and report writers, on small files the tests create."""

import os
import tempfile

import pytest

from tessera.operators import cases, logs, ngrams
from tessera.sources import files


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="tessera-files-test-")


def write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_ngram_report_from_text_folder(spark, folder):
    corpus = os.path.join(folder, "corpus")
    os.makedirs(corpus)
    write(f"{corpus}/a.txt", "red fox red fox\nruns far")
    write(f"{corpus}/b.txt", "red fox runs")
    write(f"{corpus}/c.txt", "Red fox.\n\nsolo")
    lines = ngrams.corpus_lines(files.read_text_files(spark, corpus))
    out = os.path.join(folder, "report")
    files.write_ngram_report(ngrams.ngram_index(lines, 2, 1), out)
    part = [f for f in os.listdir(out) if f.startswith("part-")]
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read() for f in sorted(part))
    assert text == (
        "Red fox.\t1  c.txt\n"
        "fox red\t1  a.txt\n"
        "fox runs\t1  b.txt\n"
        "red fox\t3  a.txt b.txt\n"
        "runs far\t1  a.txt\n"
    )
    with pytest.raises(Exception):
        files.write_ngram_report(ngrams.ngram_index(lines, 2, 1), out)
    assert [r.ngram for r in ngrams.ngram_index(lines, 2, 3).collect()] == ["red fox"]
    assert ngrams.ngram_index(lines, 2, 4).count() == 0
    os.makedirs(f"{corpus}/more + more")
    write(f"{corpus}/more + more/a.txt", "red fox")
    paths = [r.path for r in files.read_text_files(spark, corpus, recursive=True).where("path like '%/a.txt'").collect()]
    assert sorted(p.split("/corpus/")[1] for p in paths) == ["a.txt", "more + more/a.txt"]
    by_line = files.read_text_lines(spark, corpus)
    assert by_line.where("source = 'c.txt'").count() == 3


@pytest.fixture()
def small_partitions(spark):
    """Keeps small partitions apart that Spark would otherwise merge."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_ngram_report_in_many_files(spark, folder, small_partitions):
    index = spark.range(500).selectExpr("concat('w', id) ngram", "id occurrences", "array('a.txt') sources")
    files.write_ngram_report(index, f"{folder}/report", single_file=False)
    parts = sorted(f for f in os.listdir(f"{folder}/report") if f.startswith("part-"))
    found = [line.split("\t")[0] for f in parts for line in open(f"{folder}/report/{f}", encoding="utf-8")]
    assert len(parts) > 1 and found == sorted(f"w{i}" for i in range(500))


def test_many_tasks_write_one_field(spark, folder, small_partitions):
    from tessera.operators import search

    post = spark.range(500).selectExpr("'sentence' field", "'the' term", "concat(id, '.xml') filename", "1L tf", "array(0) positions")
    search.write_postings(post, f"{folder}/postings")
    assert len([f for f in os.listdir(f"{folder}/postings/field=sentence") if f.startswith("part-")]) > 1
    assert spark.read.parquet(f"{folder}/postings").count() == 500


def test_stats_report_from_log_folder(spark, folder):
    logdir = os.path.join(folder, "logs")
    os.makedirs(logdir)
    # Made-up log lines with mixed line endings and blank lines, as raw files may hold them.
    sizes = {"http://north.test": [5, 7, 7, 900], "http://south.test": [64 << 10, 3 << 20]}
    named = ["5B", "7B", "7B", "900B"], ["64KB", "3MB"]
    lines = [f"{url},/page,GET,{size}" for url, group in zip(sizes, named) for size in group]
    write(f"{logdir}/access.log", lines[0] + "\n\r\n" + "\r\n".join(lines[1:4]) + "\n" + "\r\n\r\n".join(lines[4:]))
    stats = logs.payload_stats(logs.parsed_requests(files.read_log_lines(spark, logdir)))
    out = os.path.join(folder, "report")
    files.write_stats_report(stats, out)
    part = [f for f in os.listdir(out) if f.startswith("part-")]
    got = sorted("".join(open(os.path.join(out, f)).read() for f in part).splitlines())
    want = []
    for url, s in sizes.items():
        mean = sum(s) // len(s)
        want.append(f"{url},{min(s)}B,{max(s)}B,{mean}B,{sum((x - mean) ** 2 for x in s) // len(s)}B")
    assert got == want


def test_xml_folder_selection(spark, folder):
    batch = os.path.join(folder, "batch")
    os.makedirs(f"{batch}/archive")
    doc = "<case><name>A</name></case>"
    for name in ["k1.xml", "k2.XML", "k3.txt", "_k4.xml", ".k5.xml", "archive/k6.xml"]:
        write(f"{batch}/{name}", doc)
    rows = files.read_xml_folder(spark, batch, 7)
    assert sorted(r.path for r in rows.collect()) == ["k1.xml"]
    parsed = cases.parse_cases(cases.select_case_files(rows)).collect()
    assert [(r.status, r.title, r.batch_id) for r in parsed] == [("ok", "A", 7)]


def test_postings_and_answers_writers(spark, folder):
    from tessera.operators import search

    rows = spark.createDataFrame(
        [("a.xml", "Vale won", "u", ["x y"], ["Vale won."], ["Vale"], [], [])],
        "filename string, title string, austlii string, catchphrase array<string>, sentence array<string>, "
        "person array<string>, location array<string>, organization array<string>")
    post = search.postings(rows)
    search.write_postings(post, f"{folder}/postings")
    assert {f"field={f}" for f in search.FIELDS if f not in ("location", "organization")} == {d for d in os.listdir(f"{folder}/postings") if d.startswith("field=")}
    back = spark.read.parquet(f"{folder}/postings")
    assert back.where("field = 'sentence' AND term = 'vale'").first().positions == [0]
    reqs = spark.createDataFrame([(1, "any", "vale", None, None)], "request_id bigint, kind string, query string, field string, top_k int")
    search.write_answers(search.answer_requests(post, rows, reqs), f"{folder}/answers")
    assert [r.filename for r in spark.read.parquet(f"{folder}/answers").collect()] == ["a.xml"]


def test_xml_text_as_a_standard_parser_reads_it(spark):
    """Cases made up to hold markup, entities and structure that are easy to misread."""
    def case(body):
        return f"<case>{body}</case>"

    good = {
        case("<sentences><sentence>if a &lt; b and c &gt; d then</sentence></sentences>"): ("", "if a < b and c > d then"),
        case("<name>A <i>v</i> B</name><sentences><sentence><![CDATA[x <y> z]]></sentence></sentences>"): ("A v B", "x <y> z"),
        case("<name>N</name>") + "\n" * 100_000: ("N", None),
        "\ufeff" + case("<name>N</name>"): ("N", None),
        case("<!-- <case x --><name>N</name><case/>"): ("N", None),
        '<!DOCTYPE case [<!ENTITY co "Co &amp; Sons">]>' + case("<name>&co;</name>"): ("Co & Sons", None),
    }
    bad = ["", None, case("a & b"), case("") + " junk </case>", "<cases/>", "<case>"]
    rows = [(i, x) for i, x in enumerate([*good, *bad])]
    parsed = cases.parse_cases(spark.createDataFrame(rows, "file_id long, xml string")).orderBy("file_id").collect()
    assert [(r.title, r.sentence[0] if r.sentence else None) for r in parsed[: len(good)]] == list(good.values())
    assert {r.status for r in parsed[: len(good)]} == {"ok"}
    assert {r.status for r in parsed[len(good) :]} == {"rejected"}
    first = case("<catchphrases>a &lt;b&gt;\n<catchphrase>c</catchphrase></catchphrases><catchphrases>z</catchphrases>")
    by_line = cases.catchphrases_by_line(spark.createDataFrame([(first,)], "xml string")).first()
    assert by_line.catchphrase_lines == ["a <b>", "c"]


def test_json_validity(spark):
    from tessera.operators.entities import parse_responses

    valid = ['{"sentences":[]}', "[]", "42", '{"sentences":{}}', " {} "]
    invalid = ["", '{"a":1} junk', "{'a':1}", '{"a":NaN}', '{"a":', "1,2", None]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(valid + invalid)], "response_id int, response string")
    got = parse_responses(rows).orderBy("response_id").collect()
    assert [r.valid for r in got] == [True] * len(valid) + [False] * len(invalid)
    assert [r.tokens for r in got] == [[]] * len(valid) + [None] * len(invalid)


def test_xml_case_of_many_lines_is_one_row(spark, folder):
    drop = os.path.join(folder, "xml-drop")
    os.makedirs(drop)
    xml = "<case>\n<name>A v B</name>\n<sentences>\n<sentence id='s0'>One\nline.</sentence>\n</sentences>\n</case>\n"
    write(f"{drop}/1.xml", xml)
    assert [(r.path, r.xml) for r in files.read_xml_folder(spark, drop).collect()] == [("1.xml", xml)]
