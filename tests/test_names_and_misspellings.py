"""Whole names and misspellings against plain Python."""

import json
import os
from collections import Counter
from itertools import groupby

import pytest

from tessera.operators import entities, misspellings, names
from tessera.plans import cases, corpus
from tests import brute
from tests.compare import spark_rows


def neighbours(a, b):
    """Whether one slip turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) < len(b):
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    differ = [i for i in range(len(a)) if a[i] != b[i]]
    return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]])


def expected_misspellings(texts):
    n = Counter(w for t in texts for w in brute.WORD.findall((t or "").lower()) if len(w) >= 5 and w.isalpha())
    frequent, out = [w for w in n if n[w] >= 10], []
    for w in n:
        near = [v for v in frequent if n[v] >= 10 * n[w] and abs(len(v) - len(w)) < 2 and neighbours(w, v)]
        if near:
            best = min(near, key=lambda v: (-n[v], v.encode()))
            out.append((w, n[w], best, n[best]))
    return sorted(out, key=repr)


def test_misspellings_of_made_up_texts(spark):
    """Made-up slips of every kind, an accent, a tie, words that are too short or hold digits."""
    texts = ["Receive " * 100, "recieve receve receiive receide reecive recceive receivee, eceive", "their " * 30 + "theer " * 3 + "thier", "cafés " * 10 + "cafes",
             "planet " * 20 + "planes " * 20 + "planer plane", "word " * 50 + "wird word5 wor'd", "𝒳abcd " * 10 + "𝒴abcd 𝒳abdc", None, "", "abcde " * 9 + "abcdf"]
    frame = spark.createDataFrame([(t,) for t in texts], "content string")
    want = expected_misspellings(texts)
    assert ("planer", 1, "planes", 20) in want and ("cafes", 1, "cafés", 10) in want and len(want) >= 14
    assert spark_rows(misspellings.misspellings(misspellings.letter_words(frame))) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_misspellings_of_tables(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want = expected_misspellings([r["content"] for r in brute.table(root, "corpus_files")])
    assert spark_rows(corpus.corpus_misspellings(spark, root)) == want


def expected_names(responses):
    out = []
    for file_id, response in responses.items():
        runs, pos = [], 0
        for sentence in json.loads(response).get("sentences") or []:
            tokens = []
            for t in sentence.get("tokens") or []:
                kind = brute.etype(t.get("ner")) if t.get("originalText") is not None else None
                tokens.append((kind, pos, t.get("originalText")))
                pos += 1
            for kind, run in groupby(tokens, key=lambda t: t[0]):
                if kind:
                    run = list(run)
                    runs.append((kind, [t[2] for t in run], run[0][1]))
        found = {}
        for kind, words, first in runs:
            name = " ".join(words)
            full = {" ".join(w) for k, w, _ in runs if k == "person" and len(w) > 1 and w[-1] == name} if kind == "person" and len(words) == 1 else set()
            short = len(full) == 1
            found.setdefault((kind, full.pop() if short else name), []).append((first, short))
        out += [(file_id, k, name, len(m), sum(s for _, s in m), min(f for f, _ in m)) for (k, name), m in found.items()]
    return sorted(out, key=repr)


def test_names_of_made_up_responses(spark):
    """Made-up people: a surname before its full name, one that two people share, names broken by a sentence, a type or a missing text."""
    def response(*sentences):
        return json.dumps({"sentences": [{"tokens": [{"originalText": w or None, "ner": n} for w, _, n in (t.partition("/") for t in s.split())]} for s in sentences]})

    made = {
        1: response("Vale/PERSON sued/O Mira/PERSON Vale/PERSON", "Vale/PERSON Sydney/LOCATION Vale/LOCATION", "Mira/PERSON", "Vale/PERSON"),
        2: response("Ann/PERSON Lee/PERSON and/O Bo/PERSON Lee/PERSON", "Lee/PERSON /PERSON Lee/PERSON Acme/ORGANIZATION Pty/ORGANIZATION"),
        3: response(), 4: response("no/O names/O"),
    }
    rows = [(i, i, r, None) for i, r in made.items()]
    parsed = entities.parse_responses(spark.createDataFrame(rows, "response_id long, file_id long, response string, tagged_at timestamp"))
    got = spark_rows(names.entity_names(entities.usable_responses(parsed, "sentences")))
    assert (1, "person", "Mira Vale", 4, 3, 0) in got and (2, "person", "Lee", 2, 0, 5) in got
    assert got == expected_names(made)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_names_of_tables(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert spark_rows(cases.entity_names(spark, root)) == expected_names({f: r["response"] for f, r in brute.usable(root).items()})
