"""Physical plans: the shape the jobs are meant to have."""

import os
import re

import pytest

from tessera.operators import entities, search
from tessera.operators.cases import case_sentences
from tessera.operators.store import enrich
from tessera.plans import cases, corpus, logs
from tessera.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_ngram_index_has_one_aggregate_exchange(spark, root):
    p = plan(corpus.ngram_index(spark, root))
    assert len(re.findall(r"Exchange hashpartitioning\(ngram", p)) == 1
    assert "partial_collect_set" in p and "partial_count" in p
    assert "ReadSchema: struct<path:string,content:string>" in p


def test_default_paths_stay_in_the_jvm(spark, root):
    for job in (corpus.ngram_index, corpus.frequent_phrases, logs.payload_stats, logs.access_log_quality):
        assert not any(n in plan(job(spark, root)) for n in PYTHON_NODES), job.__name__


def test_cases_are_parsed_once_and_python_does_nothing_else(spark, root):
    tagged = cases.tag_entities(spark, root)
    tagged.collect()
    p = plan(tagged).split("== Initial Plan ==")[0]
    assert sum(p.count(n) for n in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas")) == 1 and "parse(xml" in p
    parsed = spark.createDataFrame([], "file_id long, filename string, title string, austlii string, catchphrase array<string>, sentence array<string>")
    phrases = entities.clean_dictionary(read_table(spark, root, "entity_dictionary"))
    store = enrich(parsed, phrases)
    tags = entities.tag_sentences(case_sentences(parsed).withColumnRenamed("pos", "sentence_pos"), phrases)
    for made in (tags, store, search.postings(store), search.term_statistics(search.postings(store))):
        assert not any(n in plan(made) for n in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, root):
    p = plan(logs.payload_stats(spark, root))
    assert "request_ts" not in re.search(r"ReadSchema: (struct<[^>]*>)", p).group(1)
    p = plan(cases.scan_xml_files(spark, root))
    assert "ReadSchema: struct<file_id:bigint,batch_id:bigint,path:string>" in p


def test_payload_stats_is_one_partial_aggregate(spark, root):
    p = plan(logs.payload_stats(spark, root))
    assert "Join" not in p and "Window" not in p
    assert "partial_sum" in p
    assert len(re.findall(r"Exchange hashpartitioning\(base_url", p)) == 1


def test_lengths_of_ngrams_take_no_part_in_the_exchange(spark):
    """Made-up lines; the length of an n-gram follows from its words."""
    from tessera.operators.ngrams import ngram_index_multi

    lines = spark.createDataFrame([("a.txt", "to be or"), ("b.txt", "to be")], "source string, line string")
    found = ngram_index_multi(lines, (1, 2, 3), 2)
    assert sorted((r.n, r.ngram, r.occurrences, r.sources) for r in found.collect()) == [
        (1, "be", 2, ["a.txt", "b.txt"]), (1, "to", 2, ["a.txt", "b.txt"]), (2, "to be", 2, ["a.txt", "b.txt"])]
    assert "hashpartitioning(ngram#" in found._jdf.queryExecution().executedPlan().toString()
