"""The corpus pipeline by stage and as a whole, on made-up documents."""

import random

import pytest

import corpus_pipeline
from tessera.llm.common import durable

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def rows():
    """Plain texts, invented insults, copies, near copies, a passage that recurs, and odd rows."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    plain = [" ".join(rng.choices(words, k=rng.randint(60, 90))) for _ in range(120)]
    toxic = [" ".join(rng.sample([*rng.choices(words, k=30), "zzgrub", "you", "qqslop", "zzgrub"], k=34)) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=50))
    texts = [*plain, *toxic, plain[0], plain[1], passage, passage + " ", f"{plain[2]} {passage} end", None, "", " \n"]
    made = [(i, t, "en", ("a", "b", None)[i % 3], None if t is None else len(t)) for i, t in enumerate(texts)]
    return [*made, made[5], made[5], (None, "a text without an id", None, None, None)]


@pytest.fixture(scope="module")
def root(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(120 <= i < 180)) for i in range(180)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage(spark, rows, root):
    docs, seen = spark.createDataFrame(rows, SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES:
        made = durable(stage(spark, docs, root))
        if name != "packing":
            assert made.schema.names == docs.schema.names
        docs = seen[name] = made
    ids = {n: [r.doc_id for r in d.select("doc_id").collect()] for n, d in seen.items()}
    left = set(ids["toxicity"])
    assert len(left & set(range(120))) == 120 and len(left & set(range(120, 180))) <= 6
    once = ids["near_duplicates"]
    assert len(once) == len(set(once)) and len({0, 180} & set(once)) == 1 and len({182, 183} & set(once)) == 1
    cut = {r.doc_id: r.text for r in seen["repeated_passages"].collect()}
    assert not {182, 183} & set(cut)
    assert cut[184] == f"{rows[2][1]} end" or cut[184] == "end"
    assert all(cut[i] == rows[i][1] for i in range(3, 120) if i in cut)
    assert set(ids["source_mix"]) <= set(cut)
    assert set(ids["packing"]) == set(ids["source_mix"])


def test_whole_and_empty(spark, rows, root, tmp_path):
    assert corpus_pipeline.run(spark, root).select("doc_id").distinct().count() > 80
    folder = str(tmp_path)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
