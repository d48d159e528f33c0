"""Pairs of near-duplicate files against a comparison of all pairs."""

import os
import random
import re
from itertools import combinations
from pathlib import Path

import pytest
from tessera.plans import corpus
from tests.compare import spark_rows


def all_pairs(files):
    sets = {}
    for name, text in files:
        lines = [re.findall("[^ \\t\\n\\x0b\\x0c\\r]+", line) for line in re.split("\\r\\n|\\r|\\n", text or "")]
        sets[name] = {pair for words in lines for pair in zip(words, words[1:])}
    out = []
    for a, b in combinations(sorted((n for n in sets if sets[n]), key=str.encode), 2):
        shared = len(sets[a] & sets[b])
        if shared * 2 >= len(sets[a] | sets[b]):
            out.append((a, b, shared, round(shared / len(sets[a] | sets[b]), 6)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    files = [(f"corpus_files/{r.path}", r.content) for r in spark.read.parquet(f"{root}/corpus_files.parquet").collect()]
    files += [(f"documents/{r.doc_id}", r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    assert spark_rows(corpus.ngram_source_cooccurrence(spark, root)) == all_pairs(files)
